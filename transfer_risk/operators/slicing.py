"""Mitigate data skew in windows and joins by range-partitioning hot keys into ordered slices.

A bounded sample identifies keys that are too large for one task and determines their slice boundaries.
Other keys are not split. Sampling only affects how work is distributed: every row is processed, and
the result is the same for any set of boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transfer_risk.functions.values import text
from transfer_risk.operators.sizes import is_small
from transfer_risk.sources.scratch import materialize

SLICE = "_slice"
UNSLICED = -1

MIN_SLICE_ROWS_SETTING = "spark.transferRisk.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_SHUFFLE_PARTITION = 16
MAX_SLICES = 1 << 15
SAMPLE_ROWS_PER_SLICE = 32
MIN_SAMPLE_ROWS = 2000

_MICROSECOND_JSON_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', 'timeZone', 'UTC')"
)


class SliceBoundary(NamedTuple):
    """The hash of a hot key and the inclusive lower bound of one of its slices, serialized as JSON."""

    key_hash: int
    position: str


@dataclass(frozen=True)
class Slicing:
    """A slicing plan for rows grouped by ``keys`` and sorted by ``order``, ascending with nulls last.

    Rows that tie on ``order`` share a slice, so its last column should be a tiebreaker.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[SliceBoundary, ...] = ()
    position_type: str = ""

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Slicing:
        """Compute slice boundaries. Key and order columns are scanned twice, so ``df`` should be cheap to evaluate."""
        return cls.plan_together(df, [cls(tuple(keys), tuple(order_by))])[0]

    @staticmethod
    def plan_together(df: DataFrame, slicings: Sequence[Slicing]) -> list[Slicing]:
        """Compute slice boundaries for several groupings of ``df``, sharing one count and one sample."""
        # Without keys, the whole input is a single group and is sliced regardless of size.
        all_keyed = all(slicing.keys for slicing in slicings)
        if all_keyed and is_small(df):
            return list(slicings)
        conf = df.sparkSession.conf
        row_count = df.count()
        num_slices = int(conf.get("spark.sql.shuffle.partitions"))
        if all_keyed:
            # Keyed slices are hash-partitioned, which only balances well with many slices per task.
            min_rows = int(
                conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
            )
            num_slices = min(
                num_slices * SLICES_PER_SHUFFLE_PARTITION, row_count // min_rows
            )
        num_slices = min(num_slices, row_count, MAX_SLICES)
        if num_slices < 2:
            return list(slicings)

        sample_size = min(
            row_count, max(num_slices * SAMPLE_ROWS_PER_SLICE, MIN_SAMPLE_ROWS)
        )
        sample_df = df.sample(fraction=sample_size / row_count, seed=0)
        if len(slicings) > 1:
            sample_df = materialize(
                sample_df.select(
                    *{
                        name
                        for slicing in slicings
                        for name in (*slicing.keys, *slicing.order)
                    }
                )
            )
        return [
            slicing._cut(sample_df, every=sample_size // num_slices)
            for slicing in slicings
        ]

    def _cut(self, sample_df: DataFrame, every: int) -> Slicing:
        positions_df = sample_df.selectExpr(f"{self.position} AS position")
        boundary_rows = (
            positions_df.selectExpr(
                "position",
                "row_number() OVER (PARTITION BY position.key ORDER BY position) AS place",
            )
            .filter(f"place > 1 AND (place - 1) % {every} = 0")
            .selectExpr(
                "position.key",
                "place",
                f"to_json(position, {_MICROSECOND_JSON_OPTIONS})",
            )
            .collect()
        )
        boundaries = dict.fromkeys(
            SliceBoundary(key_hash, position)
            for key_hash, _, position in sorted(boundary_rows)
        )
        return replace(
            self, cuts=tuple(boundaries), position_type=positions_df.dtypes[0][1]
        )

    @property
    def key_hash(self) -> str:
        return f"xxhash64({', '.join(['0', *self.keys])})"

    @property
    def position(self) -> str:
        """SQL struct used as the sort key: the key hash, then the order columns with nulls last."""
        fields = [
            f"isnull({name}) AS null_{i}, {name} AS value_{i}"
            for i, name in enumerate(self.order)
        ]
        return f"struct({self.key_hash} AS key, {', '.join(fields)})"

    @property
    def is_hot(self) -> str:
        """SQL predicate matching rows whose key is sliced."""
        hashes = sorted({boundary.key_hash for boundary in self.cuts})
        return f"{self.key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"

    @property
    def partition(self) -> list[str]:
        """The columns to partition by after ``assign``."""
        return [*self.keys, SLICE] if self.cuts else list(self.keys)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a slice ID column that increases with the sort order within each hot key.

        Uses a binary search over the boundaries, with one projection per step to stay within
        codegen. Each step embeds only the boundaries reachable at that level.
        """
        if not self.cuts:
            return df
        df = df.selectExpr(
            "*", f"IF({self.is_hot}, {self.position}, NULL) AS _position"
        )
        df = df.selectExpr("*", f"IF(_position IS NULL, {UNSLICED}, 0) AS {SLICE}")
        for level in reversed(range(len(self.cuts).bit_length())):
            step = 1 << level
            midpoints_json = f"[{','.join(boundary.position for boundary in self.cuts[step - 1 :: 2 * step])}]"
            midpoint_expr = f"get({_json_literal_sql(midpoints_json, f'array<{self.position_type}>')}, shiftright({SLICE}, {level + 1}))"
            df = df.withColumn(
                SLICE, expr(f"{SLICE} + IF({midpoint_expr} <= _position, {step}, 0)")
            )
        return df.drop("_position")

    def shuffle(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by slice. Without keys, slice ``n`` maps to partition ``n``, so partitions are ordered."""
        if self.keys:
            return sliced_df.repartition(*self.partition)
        return (
            sliced_df.repartitionById(len(self.cuts) + 1, SLICE)
            if self.cuts
            else sliced_df
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows across its slices so that ``df`` can be joined on ``partition``."""
        if not self.cuts:
            return df
        slice_ranges, first_slice = {}, 0
        for key_hash, num_boundaries in Counter(
            boundary.key_hash for boundary in self.cuts
        ).items():
            slice_ranges[key_hash] = [first_slice, first_slice + num_boundaries]
            first_slice += num_boundaries
        range_expr = f"{_json_literal_sql(json.dumps(slice_ranges), 'map<string, array<int>>')}[string({self.key_hash})]"
        slice_ids_expr = f"IF({self.is_hot}, sequence({range_expr}[0], {range_expr}[1]), array({UNSLICED}))"
        return df.selectExpr("*", f"explode({slice_ids_expr}) AS {SLICE}")

    def fold_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows and add a ``copies`` count, since identical rows cannot be split across slices."""
        unit_count_df = df.selectExpr("*", "1L AS copies")
        if not self.cuts:
            return unit_count_df
        deduplicated_df = (
            df.filter(self.is_hot).groupBy(*df.columns).agg(expr("count(*) AS copies"))
        )
        return unit_count_df.filter(f"NOT ({self.is_hot})").unionByName(deduplicated_df)


def materialize_hot_key_rows(df: DataFrame, *slicings: Slicing) -> DataFrame:
    """Materialize hot-key rows, since their filter cannot be pushed down. Return ``df`` if there are no hot keys."""
    conditions = [slicing.is_hot for slicing in slicings if slicing.cuts]
    return materialize(df.filter(" OR ".join(conditions))) if conditions else df


def _json_literal_sql(json_str: str, data_type: str) -> str:
    """Build SQL for a complex-typed literal, which Spark parses once at planning time."""
    return f"from_json({text(json_str)}, '{data_type}', map('mode', 'FAILFAST'))"
