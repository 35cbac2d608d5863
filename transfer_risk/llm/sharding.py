"""Deterministic shuffling and sharding via a seeded permutation of global row numbers. Uses SQL functions only."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from transfer_risk.llm.corpus import evaluate_once, compute_range_offsets, with_range_id
from transfer_risk.operators.slicing import SLICE, Slicing
from transfer_risk.sources.scratch import materialize

SHARD_COLUMNS = ("row_number", "shard", "slot")


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1`` that can be evaluated independently for each value.

    The Feistel network permutes ``0 .. side**2 - 1``, the smallest square domain that covers the range,
    using addition modulo ``side`` (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    Out-of-range results are fed back in until they are in range (cycle walking). Each step visits a
    different out-of-range value, so ``side**2 - size`` bounds both the length of a walk and the number
    of rows that need one. That bound is on the order of ``sqrt(size)``.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    @property
    def side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, number: Column) -> Column:
        return self._walk(number, undo=False)

    def backward(self, position: Column) -> Column:
        """Invert ``forward``: return the number that maps to ``position``."""
        return self._walk(position, undo=True)

    def _walk(self, number: Column, undo: bool) -> Column:
        def cycle_walk(initial: Column) -> Column:
            steps = array_repeat(
                lit(0), when(initial < self.size, 0).otherwise(self.side**2 - self.size)
            )
            return aggregate(
                steps,
                initial,
                lambda acc, _: when(acc < self.size, acc).otherwise(
                    self._pass(acc, undo)
                ),
            )

        return evaluate_once(self._pass(number.cast("bigint"), undo), cycle_walk)

    def _pass(self, number: Column, undo: bool) -> Column:
        side = lit(self.side).cast("bigint")

        def make_pair(left: Column, right: Column) -> Column:
            return struct(
                pmod(left, side).alias("left"), pmod(right, side).alias("right")
            )

        def apply_round(pair: Column, round_id: Column) -> Column:
            mask = pmod(
                xxhash64(lit(self.seed), round_id, pair["left" if undo else "right"]),
                side,
            )
            return (
                make_pair(pair["right"] - mask, pair["left"])
                if undo
                else make_pair(pair["right"], pair["left"] + mask)
            )

        round_ids = lit(sorted(range(self.rounds), reverse=undo))
        initial_pair = make_pair(call_function("div", number, side), number)
        return aggregate(
            round_ids,
            initial_pair,
            apply_round,
            lambda pair: pair["left"] * side + pair["right"],
        )


def assign_shards(
    df: DataFrame, order_by: Sequence[str], shards: int = 16, seed: int = 0
) -> DataFrame:
    """Add a global ``row_number`` ordered by ``order_by``, plus each row's shuffled ``shard`` and contiguous ``slot``.

    A row's position is its permuted row number and equals ``slot * shards + shard``, so shard sizes differ
    by at most one row and a data loader can compute which row is in any slot. The result depends on the
    seed but not on the input partitioning.

    Nulls sort last. Tied rows, including duplicates, get distinct positions in arbitrary order. Text is
    passed through unchanged, empty input produces empty output, and existing columns with the same names
    as the three output columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in SHARD_COLUMNS
    ]
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    numbered_df, row_count = _number_rows(
        renamed_df, [f"column_{df.columns.index(name)}" for name in order_by]
    )
    return (
        numbered_df.withColumn(
            "position", FeistelPermutation(row_count, seed).forward(col("number"))
        )
        .selectExpr(
            *(f"column_{i}" for i in passthrough_indices),
            "number",
            f"int(position % {shards})",
            f"position DIV {shards}",
        )
        .toDF(*(df.columns[i] for i in passthrough_indices), *SHARD_COLUMNS)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. A shard can span many tasks; reading its files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _number_rows(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Assign zero-based global row numbers using range partitions. Return the numbered rows and the row count."""
    # A materialized unique ID lets even duplicate rows be split across ranges, consistently across task retries.
    materialized_df = materialize(
        df.withColumn("serial", monotonically_increasing_id())
    )
    slicing = Slicing.plan(materialized_df, [], [*order_by, "serial"])
    ranged_df = with_range_id(slicing, materialized_df)
    range_offset, row_count = compute_range_offsets(slicing, ranged_df)
    local_row_number = row_number().over(
        Window.partitionBy(SLICE).orderBy(*map(asc_nulls_last, slicing.order))
    )
    return (
        slicing.shuffle(ranged_df).withColumn(
            "number", range_offset + local_row_number - 1
        ),
        row_count,
    )
