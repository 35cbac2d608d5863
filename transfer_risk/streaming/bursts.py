"""Sessionize each sender's transfers into bursts, handling arbitrarily late data.

Spark's session windows require a watermark and send all of a sender's rows to one task. Instead, transfers
are pre-aggregated into time buckets (``cell``) as wide as the maximum gap. A bucket never spans two sessions,
so a burst is a sequence of buckets, and a sender's bucket count is bounded by time range rather than volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.features.history import filter_dated_transfers
from transfer_risk.functions.aggregates import AMOUNT_SUM
from transfer_risk.functions.calendar import MINUTE, time_bucket
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.sources.batch_tables import AppendTable, KeyedTable
from transfer_risk.streaming.job import (
    StreamingJob,
    prefilter_by_window_total,
    prefilter_affected_rows,
    union_with_nearby_history,
)

_CONTACTS_SCHEMA = """user_id string, cell bigint, recipient_id string, first bigint, last bigint, transfers bigint,
               amount double"""
_BURSTS_SCHEMA = """user_id string, cell bigint, burst_start timestamp, burst_end timestamp, transfer_count bigint,
             unique_recipients bigint, amount_sum double"""


class SenderBursts(StreamingJob):
    """Detects sessions of at least ``min_transfers`` transfers with gaps of at most ``max_gap`` microseconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: int = 10 * MINUTE,
        min_transfers: int = 3,
    ):
        super().__init__(spark, path)
        self.max_gap = max_gap
        self.min_transfers = min_transfers
        self.margin = max(min_transfers - 1, 1)
        self.contacts = AppendTable(spark, f"{path}/contacts", _CONTACTS_SCHEMA)
        self.bursts = KeyedTable(
            spark, f"{path}/bursts", _BURSTS_SCHEMA, ["user_id", "cell"]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.contacts.append(self._contacts(batch_df), batch_id)
        history_df = self.contacts.read(without=batch_id)
        # Skip transfers with too few neighbours to belong to a burst, since they cannot change one.
        combined_df = union_with_nearby_history(
            new_df, history_df, "user_id", "cell", self.margin
        )
        new_df = prefilter_by_window_total(
            combined_df,
            "cell",
            self.margin,
            "transfers",
            self.min_transfers,
            ["recipient_id"],
        )
        affected_df = prefilter_affected_rows(
            history_df, self._reach(new_df, batch_id), spread_by=["recipient_id"]
        )
        contacts_df = union_by_name(
            [
                new_df.selectExpr("*", "true AS is_new"),
                materialize_if_large(affected_df).selectExpr("*", "false AS is_new"),
            ]
        )
        buckets_df = self._cells_of_changed_bursts(contacts_df)
        bursts_df = (
            lookup_join(
                contacts_df, buckets_df, ["user_id", "cell"], ["recipient_id"], "inner"
            )
            .groupBy("user_id", *aliased_columns(cell="first_cell"))
            .agg(
                *aliased_columns(
                    burst_start="timestamp_micros(min(first))",
                    burst_end="timestamp_micros(max(last))",
                    transfer_count="sum(transfers)",
                    unique_recipients="count(DISTINCT recipient_id)",
                    amount_sum=AMOUNT_SUM,
                )
            )
        )
        # Bursts are keyed by their first bucket, so a backward extension or a merge leaves a stale key to delete.
        stale_keys_df = buckets_df.filter("cell > first_cell AND had_transfers").select(
            "user_id", "cell"
        )
        self.bursts.upsert(
            union_by_name([bursts_df, stale_keys_df]),
            batch_id,
            remove_where="burst_start IS NULL",
        )

    def result(self) -> DataFrame:
        return self.bursts.read().drop("cell")

    def _contacts(self, transfers_df: DataFrame) -> DataFrame:
        return (
            filter_dated_transfers(transfers_df)
            .filter("user_id IS NOT NULL")
            .selectExpr("*", "unix_micros(event_time) AS micros")
            .groupBy(
                "user_id",
                *aliased_columns(cell=time_bucket("micros", self.max_gap)),
                "recipient_id",
            )
            .agg(
                *aliased_columns(
                    first="min(micros)",
                    last="max(micros)",
                    transfers="count(*)",
                    amount="sum(amount)",
                )
            )
        )

    def _reach(self, new_df: DataFrame, batch_id: str) -> DataFrame:
        """Return the buckets of every existing session that the contacts in ``new_df`` could merge with.

        Sessions too short to be stored lie within ``margin`` buckets; stored bursts record their own time range.
        """
        margin = self.margin
        nearby_df = new_df.selectExpr(
            "user_id", f"explode(sequence(cell - {margin}, cell + {margin})) AS cell"
        ).distinct()
        sender_ranges_df = new_df.groupBy("user_id").agg(
            *aliased_columns(
                earliest=f"min(cell) - {margin}", latest=f"max(cell) + {margin}"
            )
        )
        last_bucket_expr = time_bucket("unix_micros(burst_end)", self.max_gap)
        burst_ranges_df = (
            self.bursts.read_for(new_df, without=batch_id)
            .join(sender_ranges_df, "user_id")
            .filter(f"cell <= latest AND {last_bucket_expr} >= earliest")
            .selectExpr(
                "user_id", "cell AS first_cell", f"{last_bucket_expr} AS last_cell"
            )
        )
        explode_expr = "explode(sequence(first_cell, last_cell)) AS cell"
        overlapping_df = (
            burst_ranges_df.selectExpr("*", explode_expr)
            .join(nearby_df, nearby_df.columns, "left_semi")
            .drop("cell")
            .distinct()
        )
        return nearby_df.union(overlapping_df.selectExpr("user_id", explode_expr))

    def _cells_of_changed_bursts(self, contacts_df: DataFrame) -> DataFrame:
        """Return the buckets of qualifying bursts that contain a new transfer, each with its burst's ``first_cell``."""
        sender_window = "OVER (PARTITION BY user_id ORDER BY cell)"
        burst_window = "OVER (PARTITION BY user_id, first_cell)"
        return materialize_if_large(
            contacts_df.groupBy("user_id", "cell")
            .agg(
                *aliased_columns(
                    first="min(first)",
                    last="max(last)",
                    transfers="sum(transfers)",
                    has_new="any(is_new)",
                    had_transfers="any(NOT is_new)",
                )
            )
            .selectExpr(
                "*", f"first - lag(last) {sender_window} <= {self.max_gap} AS continues"
            )
            .selectExpr(
                "*", f"max(IF(continues, NULL, cell)) {sender_window} AS first_cell"
            )
            .selectExpr(
                "*",
                f"any(has_new) {burst_window} AS changed",
                f"sum(transfers) {burst_window} AS burst_size",
            )
            .filter(f"changed AND burst_size >= {self.min_transfers}")
            .select("user_id", "cell", "first_cell", "had_transfers")
        )
