"""Base class and helpers for streaming jobs with idempotent writes and one directory for checkpoints and results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import is_small
from transfer_risk.sources.scratch import (
    intermediates,
    materialize,
    materialize_with_metrics,
)


class StreamingJob(ABC):
    """A streaming job that persists its result. A new instance on the same ``path`` resumes from the checkpoint.

    After a failure, Spark replays the last micro-batch with the same batch ID. Every table tracks
    its committed batches, so each row is applied exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on the job's input streams, with an optional trigger such as ``availableNow=True``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(self._process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _process(self, batch_df: DataFrame, epoch_id: int) -> None:
        with intermediates():
            self.apply(batch_df, f"batch-{epoch_id}")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the stored tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""


def prefilter_affected_rows(
    stored_df: DataFrame, keys_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``stored_df`` rows matching ``keys_df``, whose columns are an account and a time block.

    The block range predicate is pushed down to the scan, so files from old batches are skipped.
    """
    if is_small(stored_df):
        return stored_df
    _, block_col = keys_df.columns
    distinct_keys_df, min_block, max_block = materialize_with_metrics(
        keys_df.distinct(), f"min({block_col})", f"max({block_col})"
    )
    return lookup_join(
        stored_df.filter(stored_df[block_col].between(min_block, max_block)),
        distinct_keys_df,
        keys_df.columns,
        spread_by,
        "left_semi",
    )


def union_with_nearby_history(
    new_df: DataFrame,
    history_df: DataFrame,
    account_col: str,
    block_col: str,
    reach: int,
) -> DataFrame:
    """Union ``new_df`` with a superset of the ``history_df`` rows for the same accounts within ``reach`` blocks.

    Adds an ``is_new`` flag and an ``account_hash``, which allows filtering rows without shuffling their IDs.
    """
    if not is_small(history_df):
        min_block, max_block = new_df.selectExpr(
            f"min({block_col}) - {reach}", f"max({block_col}) + {reach}"
        ).first()
        history_df = history_df.filter(
            history_df[block_col].between(min_block, max_block)
        )
        if is_small(new_df):
            history_df = history_df.join(
                broadcast(new_df.select(account_col)), account_col, "left_semi"
            )
    combined_df = union_by_name(
        [
            new_df.selectExpr("*", "true AS is_new"),
            history_df.selectExpr("*", "false AS is_new"),
        ]
    )
    return combined_df.selectExpr("*", f"hash({account_col}) AS account_hash")


def prefilter_by_window_total(
    combined_df: DataFrame,
    block_col: str,
    reach: int,
    weight_expr: str,
    min_total: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return a superset of the new rows whose account's total weight within ``reach`` blocks is at least ``min_total``.

    Account hash collisions can only add false positives. Window partition size is bounded by the number of time blocks.
    """
    new_df = combined_df.filter("is_new")
    join_keys = ["account_hash", block_col]
    if not is_small(combined_df):
        window_spec = f"PARTITION BY account_hash ORDER BY {block_col} RANGE BETWEEN {reach} PRECEDING AND {reach} FOLLOWING"
        candidate_blocks_df = (
            combined_df.groupBy(*join_keys)
            .agg(*aliased_columns(weight=f"sum({weight_expr})", has_new="any(is_new)"))
            .selectExpr("*", f"sum(weight) OVER ({window_spec}) AS nearby")
            .filter(f"has_new AND nearby >= {min_total}")
        )
        new_df = materialize(
            lookup_join(
                new_df,
                materialize(candidate_blocks_df.select(*join_keys)),
                join_keys,
                spread_by,
                "left_semi",
            )
        )
    return new_df.drop("is_new", "account_hash")
