"""Detection and alert reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.detection import alerts, leaks, rules
from transfer_risk.features.table import build_features
from transfer_risk.sources.tables import (
    read_cards,
    read_saved_model,
    read_scores,
    read_transfers,
)


def largest_relative_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest transfers relative to the sender's historical mean amount."""
    return rules.find_largest_relative_transfers(read_transfers(spark, data_dir))


def unusual_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card payments more than three standard deviations above the cardholder's warm-up mean."""
    return rules.find_unusual_card_payments(read_cards(spark, data_dir))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible money mule transfers, which forward 80% to 100% of an incoming transfer within an hour."""
    return rules.find_pass_through_transfers(read_transfers(spark, data_dir))


def daily_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a review queue of the 20 top-scoring recipients for each model and day."""
    return alerts.build_daily_alert_queue(
        read_scores(spark, data_dir), read_transfers(spark, data_dir)
    )


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potentially compromised merchants that victims used in the two weeks before the fraud."""
    return leaks.find_common_points_of_purchase(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )
