"""Maintenance jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.maintenance import corrections
from transfer_risk.maintenance.restatement import RestatableFeatures
from transfer_risk.sources.scratch import new_scratch_path
from transfer_risk.sources.tables import read_cards, read_corrections, read_transfers


def restate_features_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table from the original logs, then restate it with all corrections."""
    transfers = read_transfers(spark, data_dir)
    cards = read_cards(spark, data_dir)
    features = RestatableFeatures(spark, new_scratch_path(spark, "restated-features"))
    features.create(transfers, cards)
    features.restate(transfers, cards, read_corrections(spark, data_dir), "corrections")
    return features.read()


def fraud_label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting delay distribution for initially missed fraud, showing how long labels take to mature."""
    return corrections.fraud_label_delay(
        read_transfers(spark, data_dir), read_corrections(spark, data_dir)
    )
