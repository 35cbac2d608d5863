"""The stored output of exploration: one JSON summary and five chart tables."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.exploration import charts
from transfer_risk.exploration.summary import OVERVIEW_TYPES, overview
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.session import run_concurrently
from transfer_risk.settings import Periods
from transfer_risk.sources.files import read_json, store, write_json

SUMMARY_SCHEMA = ", ".join(
    f"{name} {kind}"
    for name, kind in {
        **OVERVIEW_TYPES,
        "top_merchant_types": "map<string, bigint>",
    }.items()
)


def write_exploration(
    transfers: DataFrame, cards: DataFrame, folder: str, zone: str = Periods.zone
) -> None:
    """Write ``summary.json`` and the tables under ``charts/`` into a new folder."""
    spark = transfers.sparkSession

    def write(name: str, table: DataFrame) -> DataFrame:
        return store(table, f"{folder}/charts/{name}")

    def write_label_charts() -> None:
        counts = materialize_if_large(charts.label_counts(transfers, zone))
        drawn = (
            charts.class_distribution,
            charts.fraud_rate_by_hour,
            charts.fraud_rate_by_weekday,
        )
        run_concurrently(
            spark, *[partial(write, chart.__name__, chart(counts)) for chart in drawn]
        )

    figures, top_types, *_ = run_concurrently(
        spark,
        partial(overview, transfers, cards),
        partial(write, "top_merchant_types", charts.top_merchant_types(cards)),
        partial(write, "log_amount_histogram", charts.log_amount_histogram(transfers)),
        write_label_charts,
    )
    figures["top_merchant_types"] = {
        row.merchant_type: row.txn_count for row in sorted(top_types.collect())
    }
    write_json(spark, f"{folder}/summary.json", figures)


def read_summary(spark: SparkSession, folder: str) -> dict[str, Any]:
    return read_json(spark, f"{folder}/summary.json")


def read_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary as one row."""
    return spark.read.json(
        f"{folder}/summary.json", SUMMARY_SCHEMA, multiLine=True, mode="FAILFAST"
    )
