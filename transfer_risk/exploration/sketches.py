"""Estimates from mergeable sketches. Each needs one scan and shuffles only summaries of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL
from transfer_risk.functions.calendar import local_date
from transfer_risk.functions.values import double, is_finite, aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.settings import Periods

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

# The count error is at most about 3.5 / MAX_TRACKED_KEYS of the total row count.
MAX_TRACKED_KEYS = 4096

# Hash IDs first because the sketch ignores empty strings.
_DISTINCT_KEYS = {
    "senders": "IF(user_id IS NULL, NULL, xxhash64(user_id))",
    "recipients": "IF(recipient_id IS NULL, NULL, xxhash64(recipient_id))",
    "pairs": f"IF({BOTH_PARTIES_NOT_NULL}, xxhash64(user_id, recipient_id), NULL)",
}


def estimate_amount_quantiles(
    transfers: DataFrame,
    cards: DataFrame,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of finite amounts per log and currency. Each estimate is an observed value."""
    amounts = union_by_name(
        [
            transfers.selectExpr("'transfers' AS log_name", "currency", "amount"),
            cards.selectExpr("'cards' AS log_name", "currency", "amount"),
        ]
    )
    probabilities = ", ".join(double(level / 1000) for level in per_mille)
    quantiles_expr = (
        f"percentile_approx(amount, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        amounts.filter(f"currency IS NOT NULL AND {is_finite('amount')}")
        .groupBy("log_name", "currency")
        .agg(*aliased_columns(row_count="count(*)", estimates=quantiles_expr))
        .withColumn("levels", lit(list(per_mille)))
        .selectExpr(
            "*", "inline(arrays_zip(levels, estimates)) AS (per_mille, amount_estimate)"
        )
        .selectExpr("log_name", "currency", "per_mille", "row_count", "amount_estimate")
    )


def build_daily_sketches(
    transfers: DataFrame, time_zone: str = Periods.zone
) -> DataFrame:
    """Compute the row count and HLL sketches of senders, recipients and directed pairs per local date."""
    sketches = {
        name: f"hll_sketch_agg({key}, {DISTINCT_SKETCH_BITS})"
        for name, key in _DISTINCT_KEYS.items()
    }
    return (
        transfers.filter("event_time IS NOT NULL")
        .groupBy(*aliased_columns(event_date=local_date("event_time", time_zone)))
        .agg(*aliased_columns(row_count="count(*)", **sketches))
    )


def estimate_rolling_activity(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate trailing-window distinct counts for each active day from ``build_daily_sketches`` output."""
    estimates = {
        f"{name}_estimate": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_KEYS
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age"
        )
        .groupBy(*aliased_columns(event_date="date_add(event_date, age)"))
        .agg(
            *aliased_columns(
                row_count="sum(row_count)", **estimates, is_active="min(age) = 0"
            )
        )
        .filter("is_active")
        .drop("is_active")
    )


def find_heavy_hitters(
    transfers: DataFrame, cards: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find senders, recipients, cardholders and merchants with at least ``min_share`` of their log's rows.

    There are no false negatives, but keys slightly below ``min_share`` may also be returned.
    """
    if min_share < 16 / MAX_TRACKED_KEYS:
        raise ValueError(
            f"the sketch cannot resolve shares below {16 / MAX_TRACKED_KEYS}"
        )
    share_cutoff = 0.75 * min_share

    def estimate_top_keys(df: DataFrame, **key_cols: str) -> DataFrame:
        summaries = ", ".join(
            f"""struct('{kind}' AS key_kind, count({key}) AS total_rows,
                       approx_top_k(string({key}), {int(2 / min_share)}, {MAX_TRACKED_KEYS}) AS top)"""
            for kind, key in key_cols.items()
        )
        return df.agg(*aliased_columns(summaries=f"array({summaries})")).selectExpr(
            "inline(summaries)"
        )

    return (
        estimate_top_keys(transfers, sender="user_id", recipient="recipient_id")
        .unionByName(
            estimate_top_keys(cards, card_user="user_id", merchant="merchant_id")
        )
        .selectExpr(
            "key_kind", "inline(top) AS (key_value, rows_estimate)", "total_rows"
        )
        .filter(
            f"key_value IS NOT NULL AND rows_estimate >= {double(share_cutoff)} * total_rows"
        )
    )
