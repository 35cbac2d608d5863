"""Graph queries over the ``transfers`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.functions.calendar import timestamp_literal
from transfer_risk.graph import communities, flows, lookalikes, proximity, rings
from transfer_risk.settings import Periods
from transfer_risk.sources.tables import read_transfers


def _read_pre_validation_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transfers before the validation period, so results can be used as features without label leakage."""
    return read_transfers(spark, data_dir).filter(
        f"event_time < {timestamp_literal(Periods.train_end)}"
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by fraudulent transfers, so each group can be handled as a single case."""
    return rings.find_fraud_rings(read_transfers(spark, data_dir))


def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops from each account to the nearest fraud recipient."""
    return proximity.hops_to_known_fraud(
        _read_pre_validation_transfers(spark, data_dir)
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by propagating risk downstream from fraud recipients."""
    return proximity.propagate_risk(_read_pre_validation_transfers(spark, data_dir))


def trace_stolen_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible flows of stolen funds for up to five hops, with at most one day between hops."""
    return flows.trace_stolen_funds(read_transfers(spark, data_dir))


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account transfer cycles that complete within 24 hours."""
    return flows.find_circular_flows(read_transfers(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's community of regular counterparties and how often it transacts outside it."""
    return communities.detect_communities(read_transfers(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with at least three shared contacts and a Jaccard similarity of at least 0.5."""
    return lookalikes.find_similar_accounts(read_transfers(spark, data_dir))
