"""Queries that build feature tables, account profiles and feature reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.features import (
    attempts,
    diagnostics,
    point_in_time,
    profiles,
    scaling,
    table,
    velocity,
)
from transfer_risk.features.profiles import filter_warmup_rows
from transfer_risk.features.roles import RECIPIENT, SENDER
from transfer_risk.functions.values import IS_LABELLED
from transfer_risk.sources.scratch import new_scratch_path
from transfer_risk.sources.tables import read_cards, read_transfers
from transfer_risk.sources.versions import VersionedOutput


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the 30 model features for every transfer after the warm-up."""
    features = table.build_features(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )
    with VersionedOutput(
        spark, new_scratch_path(spark, "features")
    ).writing() as version:
        table.write_features(features, version.path)
    return table.read_features(spark, version.path)


def user_card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card profile used by the model: six features per account over the warm-up."""
    return profiles.card_profile(filter_warmup_rows(read_cards(spark, data_dir)))


def card_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and sum of each account's warm-up card amounts."""
    return profiles.card_amount_stats(filter_warmup_rows(read_cards(spark, data_dir)))


def merchant_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant type distribution of each account's warm-up card transactions."""
    return profiles.merchant_type_mix(filter_warmup_rows(read_cards(spark, data_dir)))


def merchant_type_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warm-up card amount statistics per account and merchant type."""
    return profiles.merchant_type_amounts(
        filter_warmup_rows(read_cards(spark, data_dir))
    )


def sending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's amount statistics and distinct recipient count over the warm-up."""
    return profiles.transfer_profile(
        filter_warmup_rows(read_transfers(spark, data_dir)), SENDER
    )


def receiving_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's amount statistics and distinct sender count over the warm-up."""
    return profiles.transfer_profile(
        filter_warmup_rows(read_transfers(spark, data_dir)), RECIPIENT
    )


def user_behaviour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the warm-up card, sender and recipient profiles into one row per account."""
    transfers = read_transfers(spark, data_dir)
    cards = read_cards(spark, data_dir)
    return profiles.build_behaviour_table(
        filter_warmup_rows(transfers), filter_warmup_rows(cards)
    )


def authentication_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's attempts per card payment, inferred from retries after declines."""
    return attempts.compute_step_statistics(read_cards(spark, data_dir))


def first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first transfer for each sender-recipient pair."""
    return profiles.get_first_transfer_per_pair(read_transfers(spark, data_dir))


def fraud_rate_by_acquaintance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by number of prior transfers from the sender to the same recipient."""
    return diagnostics.fraud_rate_by_prior_transfers(read_transfers(spark, data_dir))


def transfer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity features over the 1-hour and 24-hour windows before each transfer."""
    return velocity.transfer_velocity(read_transfers(spark, data_dir))


def point_in_time_card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time card profiles for both parties of each transfer."""
    return point_in_time.card_profile_at_transfers(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the modelled transfers whose sender or recipient has no warm-up card profile."""
    return diagnostics.profile_coverage(
        read_transfers(spark, data_dir), read_cards(spark, data_dir)
    )
