"""Detect recipients paid by many distinct senders within a sliding window.

A streaming aggregation cannot compute exact distinct counts, and without a watermark it would keep
every window in memory. Instead, each sender's payments are pre-aggregated and stored per slide interval,
and each micro-batch recomputes only the windows it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.features.history import filter_dated_transfers
from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL
from transfer_risk.functions.aggregates import AMOUNT_SUM
from transfer_risk.functions.calendar import MINUTE, time_bucket
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.sources.batch_tables import AppendTable, KeyedTable
from transfer_risk.streaming.job import (
    StreamingJob,
    prefilter_by_window_total,
    prefilter_affected_rows,
    union_with_nearby_history,
)

_PAYMENTS_SCHEMA = (
    "recipient_id string, step bigint, user_id string, transfers bigint, amount double"
)
_WINDOWS_SCHEMA = "recipient_id string, span_start timestamp, sender_count bigint, transfer_count bigint, amount_sum double"


class RecipientFanIn(StreamingJob):
    """Finds windows with at least ``min_senders`` senders. Each spans ``steps`` slides of ``slide`` microseconds."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_senders: int = 5,
        slide: int = 15 * MINUTE,
        steps: int = 4,
    ):
        super().__init__(spark, path)
        self.min_senders = min_senders
        self.slide = slide
        self.steps = steps
        self.payments = AppendTable(spark, f"{path}/payments", _PAYMENTS_SCHEMA)
        self.spans = KeyedTable(
            spark, f"{path}/spans", _WINDOWS_SCHEMA, ["recipient_id", "span_start"]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = self.payments.append(
            filter_dated_transfers(batch_df)
            .filter(BOTH_PARTIES_NOT_NULL)
            .groupBy(
                "recipient_id",
                *aliased_columns(
                    step=time_bucket("unix_micros(event_time)", self.slide)
                ),
                "user_id",
            )
            .agg(*aliased_columns(transfers="count(*)", amount="sum(amount)")),
            batch_id,
        )
        margin = self.steps - 1
        history_df = self.payments.read(without=batch_id)
        # Skip payments with too few neighbours for any of their windows to reach the sender threshold.
        combined_df = union_with_nearby_history(
            new_df, history_df, "recipient_id", "step", margin
        )
        new_df = prefilter_by_window_total(
            combined_df, "step", margin, "1", self.min_senders, spread_by=["user_id"]
        )
        nearby_df = new_df.selectExpr(
            "recipient_id",
            f"explode(sequence(step - {margin}, step + {margin})) AS step",
        )
        affected_df = prefilter_affected_rows(
            history_df, nearby_df, spread_by=["user_id"]
        )
        windows_df = (
            union_by_name([new_df.selectExpr("*", "true AS is_new"), affected_df])
            .selectExpr("*", f"explode(sequence(step - {margin}, step)) AS first_step")
            .groupBy(
                "recipient_id",
                *aliased_columns(
                    span_start=f"timestamp_micros(first_step * {self.slide})"
                ),
            )
            .agg(
                *aliased_columns(
                    sender_count="count(DISTINCT user_id)",
                    transfer_count="sum(transfers)",
                    amount_sum=AMOUNT_SUM,
                    changed="any(is_new)",
                )
            )
        )
        self.spans.upsert(
            windows_df.filter(f"changed AND sender_count >= {self.min_senders}"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.spans.read()
