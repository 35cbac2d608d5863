"""Exploration reports over the ``transfers`` and ``card_txns`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.exploration import (
    audit,
    charts,
    ordering,
    report,
    sketches,
    spending,
    summary,
)
from transfer_risk.functions.calendar import with_split
from transfer_risk.sources.scratch import new_scratch_path
from transfer_risk.sources.tables import read_cards, read_transfers
from transfer_risk.sources.versions import VersionedOutput, publish


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration summary and chart tables, and return the summary statistics."""
    with VersionedOutput(
        spark, new_scratch_path(spark, "exploration")
    ).writing() as version:
        report.write_exploration(
            read_transfers(spark, data_dir), read_cards(spark, data_dir), version.path
        )
    return report.read_summary_table(spark, version.path).drop("top_merchant_types")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate transfers."""
    return charts.class_distribution(
        charts.label_counts(read_transfers(spark, data_dir))
    )


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of log-scaled amounts for each class."""
    return charts.log_amount_histogram(read_transfers(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by local hour of day."""
    return charts.fraud_rate_by_hour(
        charts.label_counts(read_transfers(spark, data_dir))
    )


def fraud_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by day of week (Monday = 0)."""
    return charts.fraud_rate_by_weekday(
        charts.label_counts(read_transfers(spark, data_dir))
    )


def top_merchant_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchant types by card transaction count."""
    return charts.top_merchant_types(read_cards(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and fraud statistics for the training, validation and test splits."""
    return summary.split_summary(with_split(read_transfers(spark, data_dir)))


def chronological_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs sorted by event time and return each transfer's position in the sorted log."""
    stored_transfers = ordering.export_sorted_logs(
        read_transfers(spark, data_dir),
        read_cards(spark, data_dir),
        new_scratch_path(spark, "ordered-logs"),
    )
    return stored_transfers.selectExpr(
        "transfer_id", "log_position", "event_time", "user_id", "recipient_id", "split"
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and late-arriving rows in the logs."""
    return audit.audit_logs(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )


def category_spending_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly card spending by merchant type, with per-type subtotals and a grand total."""
    return spending.category_totals(read_cards(spark, data_dir))


def fraud_party_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the card spending of fraud senders, fraud recipients and all other accounts."""
    return spending.fraud_party_spending(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per log and currency."""
    return sketches.estimate_amount_quantiles(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day distinct senders, recipients and pairs by merging stored daily sketches."""
    daily_sketches = publish(
        sketches.build_daily_sketches(read_transfers(spark, data_dir)),
        new_scratch_path(spark, "daily-activity"),
    )
    return sketches.estimate_rolling_activity(daily_sketches)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts and merchants that appear in about 1% or more of a log's rows."""
    return sketches.find_heavy_hitters(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )
