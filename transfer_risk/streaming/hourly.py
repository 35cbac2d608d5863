"""Streaming hourly aggregates, updated whenever a late transfer arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from transfer_risk.features.history import filter_dated_transfers
from transfer_risk.functions.aggregates import AMOUNT_SUM, FRAUD_COUNT, FRAUD_RATE
from transfer_risk.functions.values import aliased_columns
from transfer_risk.sources.batch_tables import KeyedTable
from transfer_risk.streaming.job import StreamingJob

_HOURLY_SCHEMA = "hour_start timestamp, row_count bigint, fraud_count bigint, fraud_rate double, amount_sum double"


class HourlyFraudRate(StreamingJob):
    """Aggregates row count, fraud and amount by clock hour. State is one row per hour, so no watermark is needed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.hours = KeyedTable(spark, f"{path}/hours", _HOURLY_SCHEMA, ["hour_start"])

    def transform(self, transfers_df: DataFrame) -> DataFrame:
        return (
            filter_dated_transfers(transfers_df)
            .groupBy(window("event_time", "1 hour"))
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    fraud_count=FRAUD_COUNT,
                    fraud_rate=FRAUD_RATE,
                    amount_sum=AMOUNT_SUM,
                )
            )
            .selectExpr("window.start AS hour_start", "*")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if self.hours.has(batch_id):
            # The batch is already written, but Spark commits its state store only when the rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
