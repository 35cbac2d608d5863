"""Match the transfer and card streams to find transfers sent shortly after the sender's card was declined.

A stream-stream join would pair every transfer of a high-volume account with each of its declines. Instead,
both sides are stored, and each micro-batch recomputes only the time buckets (``block``) it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.functions.calendar import HOUR, time_bucket
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.trailing import aggregate_trailing_window
from transfer_risk.sources.batch_tables import AppendTable, KeyedTable
from transfer_risk.streaming.job import (
    StreamingJob,
    prefilter_affected_rows,
    union_with_nearby_history,
)

# Each event is either one transfer or all of an account's declines with the same timestamp.
_EVENTS_SCHEMA = "user_id string, block bigint, event_time timestamp, transfer_id bigint, declines bigint"
_MATCHES_SCHEMA = "transfer_id bigint, user_id string, decline_count bigint, last_decline_time timestamp"


class DeclinesBeforeTransfer(StreamingJob):
    """Finds transfers with a card decline in the preceding ``span`` microseconds. Either side may arrive first."""

    def __init__(self, spark: SparkSession, path: str, span: int = HOUR):
        super().__init__(spark, path)
        self.span = span
        self.events = AppendTable(spark, f"{path}/events", _EVENTS_SCHEMA)
        self.matches = KeyedTable(
            spark, f"{path}/matches", _MATCHES_SCHEMA, ["transfer_id"]
        )

    def transform(self, transfers_df: DataFrame, cards_df: DataFrame) -> DataFrame:
        declines_df = cards_df.filter("NOT transaction_successful").select(
            "user_id", "event_time"
        )
        events_df = union_by_name(
            [transfers_df.select("user_id", "event_time", "transfer_id"), declines_df]
        )
        return events_df.filter("user_id IS NOT NULL AND event_time IS NOT NULL")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.events.append(
            batch_df.groupBy("user_id", "event_time", "transfer_id")
            .agg(*aliased_columns(declines="count_if(transfer_id IS NULL)"))
            .selectExpr(
                "*", f"{time_bucket('unix_micros(event_time)', self.span)} AS block"
            ),
            batch_id,
        )
        # A new decline affects transfers in its own bucket and the next, and each transfer looks back one bucket.
        events_df = union_with_nearby_history(
            new_df, self.events.read(without=batch_id), "user_id", "block", reach=1
        )
        changed_buckets_df = materialize_if_large(_find_changed_blocks(events_df))
        lookback_buckets_df = changed_buckets_df.selectExpr(
            "account_hash", "explode(array(block - 1, block)) AS block"
        )
        spread_by = ["event_time", "transfer_id"]
        transfers_df = materialize_if_large(
            prefilter_affected_rows(
                events_df.filter("declines = 0"), changed_buckets_df, spread_by
            )
        )
        declines_df = materialize_if_large(
            prefilter_affected_rows(
                events_df.filter("declines > 0"), lookback_buckets_df, spread_by
            )
        )
        aggregations = {
            "decline_count": ("sum", "declines"),
            "last_decline_time": ("max", "event_time"),
        }
        probe_df = transfers_df.select("user_id", *spread_by)
        decline_stats_df = aggregate_trailing_window(
            probe_df, declines_df, ["user_id"], self.span, "transfer_id", aggregations
        )
        self.matches.upsert(decline_stats_df.filter("decline_count > 0"), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


def _find_changed_blocks(events_df: DataFrame) -> DataFrame:
    """Return buckets with a transfer and a decline in the same or previous bucket, where at least one event is new."""
    affected_buckets_expr = (
        "explode(sequence(block, block + int(declines > 0))) AS block"
    )
    return (
        events_df.selectExpr(
            "account_hash", affected_buckets_expr, "declines", "is_new"
        )
        .groupBy("account_hash", "block")
        .agg(
            *aliased_columns(
                changed="any(declines = 0) AND any(declines > 0) AND any(is_new)"
            )
        )
        .filter("changed")
        .drop("changed")
    )
