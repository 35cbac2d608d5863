"""Profiles with one row per account, or per account and merchant type.

Each profile aggregates all of its input rows; apply ``filter_warmup_rows`` first to get a snapshot
as of the end of the warm-up. All profiles use map-side partial aggregation to reduce hot keys
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL, RECIPIENT, SENDER, Role
from transfer_risk.functions.aggregates import AMOUNT_STATISTICS, AMOUNT_SUM
from transfer_risk.functions.calendar import in_warmup
from transfer_risk.functions.values import aliased_columns, with_finite_amount
from transfer_risk.operators.sizes import is_small
from transfer_risk.operators.slicing import Slicing
from transfer_risk.settings import Periods

# Partial aggregates per account, merchant and merchant type, which CARD_PROFILE rolls up per account.
_MERCHANT_AGGREGATES = {
    "txns": "count(*)",
    "amounts": "count(amount)",
    "amount": "sum(amount)",
    "outcomes": "count(transaction_successful)",
    "successes": "count_if(transaction_successful)",
}
CARD_PROFILE = {
    "trans_count": "sum(txns)",
    "trans_amount_mean": "try_divide(sum(amount), sum(amounts))",
    "trans_amount_sum": AMOUNT_SUM,
    "trans_unique_merchants": "count(DISTINCT merchant_id)",
    "trans_unique_merchant_types": "count(DISTINCT merchant_type)",
    "trans_success_rate": "try_divide(sum(successes), sum(outcomes))",
}
_SET_BASED_DISTINCT_COUNTS = {
    "trans_unique_merchants": "bigint(size(collect_set(merchant_id)))",
    "trans_unique_merchant_types": "bigint(size(collect_set(merchant_type)))",
}


def filter_warmup_rows(df: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Return the transfers or card transactions dated before the end of the warm-up."""
    return df.filter(in_warmup(periods))


def _aggregate_by(df: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    """Aggregate by ``keys``, treating non-finite amounts as null and dropping rows with a null key."""
    return (
        with_finite_amount(df)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*aliased_columns(**aggregates))
    )


def card_profile(cards: DataFrame) -> DataFrame:
    """Compute the six per-account card features that the model uses for both parties of a transfer.

    Two distinct counts make Spark triple the input and add two shuffles, so on large inputs they are used
    only for hot keys too big for one task. Other accounts are shuffled once and counted with ``collect_set``.
    """

    def aggregate_profile(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        per_merchant = df.groupBy("user_id", "merchant_id", "merchant_type").agg(
            *aliased_columns(**_MERCHANT_AGGREGATES)
        )
        return per_merchant.groupBy("user_id").agg(*aliased_columns(**aggregates))

    valid_cards = with_finite_amount(cards).filter("user_id IS NOT NULL")
    if is_small(valid_cards):
        return aggregate_profile(valid_cards, CARD_PROFILE)
    slicing = Slicing.plan(valid_cards, ["user_id"], ["merchant_id"])
    non_hot_key_rows = (
        valid_cards.filter(f"NOT ({slicing.is_hot})") if slicing.cuts else valid_cards
    )
    profiles = aggregate_profile(
        non_hot_key_rows.repartition("user_id"),
        {**CARD_PROFILE, **_SET_BASED_DISTINCT_COUNTS},
    )
    return (
        profiles.union(
            aggregate_profile(valid_cards.filter(slicing.is_hot), CARD_PROFILE)
        )
        if slicing.cuts
        else profiles
    )


def card_amount_stats(cards: DataFrame) -> DataFrame:
    return _aggregate_by(cards, ["user_id"], txn_count="count(*)", **AMOUNT_STATISTICS)


def merchant_type_amounts(cards: DataFrame) -> DataFrame:
    return _aggregate_by(
        cards, ["user_id", "merchant_type"], txn_count="count(*)", **AMOUNT_STATISTICS
    )


def merchant_type_mix(cards: DataFrame) -> DataFrame:
    """Compute each account's transaction count and share per merchant type, excluding null types."""
    counts = _aggregate_by(cards, ["user_id", "merchant_type"], txn_count="count(*)")
    return counts.selectExpr(
        "*", "txn_count / sum(txn_count) OVER (PARTITION BY user_id) AS share"
    )


def favourite_merchant_type(cards: DataFrame) -> DataFrame:
    """Return each account's most frequent merchant type and its share, breaking ties in code point order."""
    counts = _aggregate_by(cards, ["user_id", "merchant_type"], txn_count="count(*)")
    return counts.groupBy("user_id").agg(
        *aliased_columns(
            top_merchant_type="min(struct(-txn_count, merchant_type)).merchant_type",
            top_type_share="max(txn_count) / sum(txn_count)",
        )
    )


def transfer_profile(transfers: DataFrame, role: Role) -> DataFrame:
    """Compute amount statistics and the distinct counterparty count for each account in the given role."""
    counterparty_agg = {
        f"unique_{role.counterparties}": f"count(DISTINCT {role.counterparty})"
    }
    return _aggregate_by(
        transfers,
        [role.account],
        transfer_count="count(*)",
        **AMOUNT_STATISTICS,
        **counterparty_agg,
    )


def build_behaviour_table(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    """Join the card, sender and recipient profiles into one row for every account seen in any role."""

    def prefix_columns(profile: DataFrame, prefix: str) -> DataFrame:
        extra_columns = profile.columns[2 + len(AMOUNT_STATISTICS) :]
        return profile.toDF(
            "account_id",
            *[f"{prefix}_{name}" for name in ("count", *AMOUNT_STATISTICS)],
            *extra_columns,
        )

    card_stats = card_amount_stats(cards).join(
        favourite_merchant_type(cards), "user_id", "left"
    )
    joined_profiles = (
        prefix_columns(card_stats, "card")
        .join(
            prefix_columns(transfer_profile(transfers, SENDER), "sent"),
            "account_id",
            "full",
        )
        .join(
            prefix_columns(transfer_profile(transfers, RECIPIENT), "received"),
            "account_id",
            "full",
        )
    )
    zero_fill_columns = [
        name
        for name in joined_profiles.columns
        if name.endswith(("_count", "_sum")) or name.startswith("unique_")
    ]
    return joined_profiles.fillna(0, zero_fill_columns)


def get_first_transfer_per_pair(transfers: DataFrame) -> DataFrame:
    """Return the earliest transfer and the transfer count per sender-recipient pair. Null timestamps sort last."""
    earliest_expr = "min(struct(isnull(event_time), event_time, transfer_id, is_fraud))"
    return (
        transfers.filter(BOTH_PARTIES_NOT_NULL)
        .groupBy("user_id", "recipient_id")
        .agg(*aliased_columns(earliest=earliest_expr, transfer_count="count(*)"))
        .selectExpr(
            "user_id",
            "recipient_id",
            "earliest.transfer_id AS first_transfer_id",
            "earliest.event_time AS first_time",
            "earliest.is_fraud AS first_is_fraud",
            "transfer_count",
        )
    )
