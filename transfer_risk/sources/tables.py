"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSFER_VALUES_SCHEMA = "user_id string, event_time timestamp, recipient_id string, amount double, currency string, is_fraud int"
TRANSFERS_SCHEMA = f"transfer_id bigint, {TRANSFER_VALUES_SCHEMA}"
TRANSFER_COLUMNS = (
    "transfer_id",
    "user_id",
    "event_time",
    "recipient_id",
    "amount",
    "currency",
    "is_fraud",
)
CARD_TXNS_SCHEMA = (
    "user_id string, event_time timestamp, card_id string, merchant_id bigint, merchant_type string, "
    "amount double, currency string, country string, transaction_successful boolean"
)
TRANSFER_SCORES_SCHEMA = "transfer_id bigint, model_name string, event_time timestamp, is_fraud int, score double"
TRANSFER_CORRECTIONS_SCHEMA = f"correction_id bigint, transfer_id bigint, corrected_at timestamp, is_void boolean, {TRANSFER_VALUES_SCHEMA}"
SAVED_MODEL_SCHEMA = (
    "feature string, feature_mean double, feature_scale double, coefficient double"
)


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transfers between accounts. ``transfer_id`` is unique and increases in arrival order."""
    return spark.read.schema(TRANSFERS_SCHEMA).parquet(f"{data_dir}/transfers.parquet")


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read card payments and withdrawals. The table has no primary key or fraud label."""
    return spark.read.schema(CARD_TXNS_SCHEMA).parquet(f"{data_dir}/card_txns.parquet")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read model scores for transfers, one row per ``model_name`` and ``transfer_id``."""
    return spark.read.schema(TRANSFER_SCORES_SCHEMA).parquet(
        f"{data_dir}/transfer_scores.parquet"
    )


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections that update or void previously delivered transfers."""
    return spark.read.schema(TRANSFER_CORRECTIONS_SCHEMA).parquet(
        f"{data_dir}/transfer_corrections.parquet"
    )


def read_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a deployed linear model's parameters, one row per feature and one for the intercept."""
    return spark.read.schema(SAVED_MODEL_SCHEMA).parquet(
        f"{data_dir}/saved_model.parquet"
    )
