"""Training, scoring and model experiments on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from transfer_risk.features.profiles import build_behaviour_table, filter_warmup_rows
from transfer_risk.features.table import build_features
from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.models import card_anomalies, forest, segments
from transfer_risk.models.release import ModelRegistry
from transfer_risk.session import run_concurrently
from transfer_risk.sources.files import store
from transfer_risk.sources.scratch import materialize, new_scratch_path
from transfer_risk.sources.tables import read_cards, read_saved_model, read_transfers
from transfer_risk.sources.versions import VersionedOutput, publish

FIRST_BACKTEST_WEEK = date(2021, 2, 15)
BACKTEST_WEEKS = 7


def spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster card holders into five segments by merchant type mix."""
    return segments.spending_segments(read_cards(spark, data_dir))


def card_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each card payment is for its holder, and report the main reason."""
    return card_anomalies.score_card_anomalies(read_cards(spark, data_dir))
