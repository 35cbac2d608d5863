"""The feature table: 30 model features for every transfer after the warm-up, with no leakage of future data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transfer_risk.features.extras import with_extra_features
from transfer_risk.features.history import (
    RUNNING_TOTAL_COLUMNS,
    filter_dated_transfers,
    history_feature_exprs,
    plan_history_slicings,
    with_history,
)
from transfer_risk.features.profiles import (
    CARD_PROFILE,
    card_profile,
    filter_warmup_rows,
)
from transfer_risk.features.roles import ROLES, Role
from transfer_risk.functions.calendar import (
    after_warmup,
    local_date,
    local_hour,
    local_weekday,
    split_expr,
)
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import SLICE, materialize_hot_key_rows
from transfer_risk.session import run_concurrently
from transfer_risk.settings import Periods
from transfer_risk.sources.files import read_json, write_json

METADATA_TYPES = {
    "transfer_id": "bigint",
    "user_id": "string",
    "event_time": "timestamp",
    "recipient_id": "string",
    "currency": "string",
    "is_fraud": "int",
    "split": "string",
}

# The model's features. Saved models and reports rely on these names and their order.
FEATURE_TYPES = {
    "amount": "double",
    "event_hour": "int",
    "event_dayofweek": "int",
    "event_day": "int",
    "is_weekend": "int",
    "amount_log1p": "double",
    "sender_prev_count": "bigint",
    "sender_prev_amount_sum": "double",
    "sender_prev_amount_mean": "double",
    "recipient_prev_count": "bigint",
    "recipient_prev_amount_sum": "double",
    "recipient_prev_amount_mean": "double",
    "sender_hours_since_prev": "double",
    "recipient_hours_since_prev": "double",
    "sender_prev_unique_recipients": "bigint",
    "recipient_prev_unique_senders": "bigint",
    "sender_trans_trans_count": "bigint",
    "sender_trans_trans_amount_mean": "double",
    "sender_trans_trans_amount_sum": "double",
    "sender_trans_trans_unique_merchants": "bigint",
    "sender_trans_trans_unique_merchant_types": "bigint",
    "sender_trans_trans_success_rate": "double",
    "recipient_trans_trans_count": "bigint",
    "recipient_trans_trans_amount_mean": "double",
    "recipient_trans_trans_amount_sum": "double",
    "recipient_trans_trans_unique_merchants": "bigint",
    "recipient_trans_trans_unique_merchant_types": "bigint",
    "recipient_trans_trans_success_rate": "double",
    "amount_to_sender_mean_ratio": "double",
    "amount_to_recipient_mean_ratio": "double",
}

FEATURES = tuple(FEATURE_TYPES)
COLUMNS = (*METADATA_TYPES, *FEATURES)
SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {**METADATA_TYPES, **FEATURE_TYPES}.items()
)


def build_features(
    transfers: DataFrame, cards: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Build the feature table from transfers and card transactions.

    Warm-up transfers count as history but are excluded from the output. Extra numeric transfer columns
    also become features, placed after ``amount``.
    """
    df = with_extra_features(transfers, taken=(*COLUMNS, *RUNNING_TOTAL_COLUMNS))
    extra_columns = [name for name in df.columns if name not in COLUMNS]
    return finalize_features(
        with_party_features(filter_dated_transfers(df), cards, periods),
        periods,
        extra_columns,
    )


def with_party_features(
    dated_transfers: DataFrame,
    cards: DataFrame,
    periods: Periods,
    attached: Mapping[Role, DataFrame] | None = None,
) -> DataFrame:
    """Add both parties' history features and warm-up card profiles to transfers from ``filter_dated_transfers``.

    The transfers are shuffled once per role, and that shuffle is shared by the role's history and its
    profile join. All six profile features are null for a party with no card transactions in the warm-up.
    A role's ``attached`` lookup table, with one row per account, is joined using the same shuffle.
    """
    profile, slicings = run_concurrently(
        dated_transfers.sparkSession,
        lambda: materialize_if_large(card_profile(filter_warmup_rows(cards, periods))),
        lambda: plan_history_slicings(dated_transfers, ROLES),
    )
    df = dated_transfers
    hot_key_rows = materialize_hot_key_rows(dated_transfers, *slicings)
    for role, slicing in zip(ROLES, slicings):
        party_profile = slicing.replicate(
            profile.toDF(role.account, *profile_feature_names(role))
        )
        df = with_history(df, hot_key_rows, role, slicing).join(
            party_profile, slicing.partition, "left"
        )
        if attached:
            df = df.join(slicing.replicate(attached[role]), slicing.partition, "left")
        df = df.drop(SLICE)
    return df


def profile_feature_names(role: Role) -> list[str]:
    return [f"{role.name}_trans_{name}" for name in CARD_PROFILE]


def party_feature_names(role: Role) -> list[str]:
    """Return the names of the role's history and card profile features."""
    return [*history_feature_exprs(role), *profile_feature_names(role)]


def feature_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the names of all non-metadata columns of a feature table, in order."""
    return tuple(name for name in df.columns if name not in METADATA_TYPES)


def amount_ratio(role: Role) -> str:
    """Return SQL for the ratio of the amount to the party's prior mean, or null when that mean is 0."""
    return f"try_divide(amount, {role.name}_prev_amount_mean)"


def finalize_features(
    df: DataFrame, periods: Periods, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop warm-up transfers and add row-level features. ``df`` must already have both parties' features."""
    weekday = local_weekday("event_time", periods.zone)
    derived_exprs = {
        "split": split_expr(periods),
        "event_hour": local_hour("event_time", periods.zone),
        "event_dayofweek": weekday,
        "event_day": f"day({local_date('event_time', periods.zone)})",
        "is_weekend": f"int({weekday} >= 5)",
        "amount_log1p": "log1p(amount)",
        **{f"amount_to_{role.name}_mean_ratio": amount_ratio(role) for role in ROLES},
    }
    columns = [
        f"{derived_exprs[name]} AS {name}" if name in derived_exprs else name
        for name in COLUMNS
    ]
    insert_index = COLUMNS.index("amount") + 1
    return df.filter(after_warmup(periods)).selectExpr(
        *columns[:insert_index], *extra_columns, *columns[insert_index:]
    )


def write_features(df: DataFrame, path: str) -> None:
    """Write the feature table, partitioned by split, with its schema and ordered feature list to a new directory.

    Extra columns are also written and listed as features, so training picks them up.
    """
    df.write.partitionBy("split").parquet(f"{path}/table")
    write_json(df.sparkSession, f"{path}/schema.json", df.schema.jsonValue())
    write_json(
        df.sparkSession,
        f"{path}/feature_columns.json",
        {"feature_columns": feature_columns(df)},
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromJson(read_json(spark, f"{path}/schema.json"))
    return spark.read.schema(schema).parquet(f"{path}/table").selectExpr(*schema.names)
