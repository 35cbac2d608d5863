"""Unsupervised anomaly detection that scores each card payment against its holder's usual behaviour.

Each holder is modelled by a log-normal amount and categorical distributions over time of day, merchant,
merchant type and country. All are shrunk towards the population prior to avoid overfitting short
histories. Scoring is leave-one-out: a payment is excluded from the model that scores it.

A surprise score is the log-likelihood ratio of the holder's typical value to the observed one. A holder
who uses many merchants is therefore not flagged for a new one, and several small deviations add up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from transfer_risk.functions.calendar import local_hour
from transfer_risk.functions.values import double, finite_or_null, aliased_columns
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import estimate_num_partitions, materialize_if_large
from transfer_risk.operators.slicing import Slicing
from transfer_risk.settings import Periods
from transfer_risk.sources.scratch import materialize

# Weight of the population prior in each holder's model, as a pseudo-count of payments.
PRIOR_PAYMENTS = 5

# Without this floor, the score of a first payment to a merchant would grow with the number of merchants.
MIN_MERCHANT_POPULARITY = 0.02

HOURS_PER_DAYPART = 4

# Variance floor for log amounts, for holders who always pay the same amount.
MIN_VARIANCE = 0.01

# Where a payment was made. Unlike dayparts, these columns have unbounded cardinality per holder.
_MERCHANT_COLUMNS = ("merchant", "merchant_type", "country")
_CATEGORICAL_FEATURES = ("daypart", *_MERCHANT_COLUMNS)

# Safe to broadcast: only a bounded number of merchants can exceed the popularity floor.
_FEW_POPULAR_VALUES = ("daypart", "merchant")

_AMOUNT_SUMS = {
    "amounts": "count(log_amount)",
    "log_sum": "sum(log_amount)",
    "log_squares": "sum(log_amount * log_amount)",
}


def score_card_anomalies(
    cards: DataFrame, odds_threshold: float = 10_000.0, zone: str = Periods.zone
) -> DataFrame:
    """Score each payment that has a holder, adding per-aspect surprise scores, their sum and the top contributor.

    ``is_anomaly`` flags rows at least ``odds_threshold`` times less likely than the holder's typical payment.
    Missing values score zero.

    Payments are shuffled once, by holder. Hot-key holders, too large for one task, use joins instead of windows.
    """
    valid_cards = cards.filter("user_id IS NOT NULL")
    payments = _with_behaviour_features(valid_cards, zone)
    population = payments.agg(
        *aliased_columns(
            mean="coalesce(avg(log_amount), 0D)",
            variance="coalesce(var_pop(log_amount), 0D)",
            rows="count(*)",
        )
    ).first()
    popularity = materialize(_compute_popularity(payments, population.rows))

    slicing = Slicing.plan(valid_cards, ["user_id"], ["event_time"])
    non_hot_cards = (
        valid_cards.filter(f"NOT ({slicing.is_hot})") if slicing.cuts else valid_cards
    )
    by_holder = _with_behaviour_features(
        non_hot_cards.repartition(estimate_num_partitions(valid_cards), "user_id"), zone
    )
    enriched_dfs = [
        _add_holder_stats_by_window(by_holder, popularity, sample_from=payments)
    ]
    if slicing.cuts:
        enriched_dfs.append(
            _add_holder_stats_by_join(payments.filter(slicing.is_hot), popularity)
        )
    enriched = union_by_name(enriched_dfs)

    def categorical_surprise_sql(feature: str) -> str:
        return f"coalesce(typical_{feature} - familiar_{feature}, 0D)"

    surprise_exprs = {
        "amount": _amount_surprise(population.mean, population.variance),
        "time": categorical_surprise_sql("daypart"),
        "merchant": f"greatest({categorical_surprise_sql('merchant')}, {categorical_surprise_sql('merchant_type')})",
        "country": categorical_surprise_sql("country"),
    }
    total_score = " + ".join(f"{aspect}_surprise" for aspect in surprise_exprs)
    aspect_structs = ", ".join(
        f"struct({aspect}_surprise AS surprise, '{aspect}' AS aspect)"
        for aspect in surprise_exprs
    )
    scored = enriched.selectExpr(
        *cards.columns,
        *[f"{sql} AS {aspect}_surprise" for aspect, sql in surprise_exprs.items()],
    )
    return scored.selectExpr(
        "*",
        f"{total_score} AS anomaly_score",
        f"greatest({aspect_structs}).aspect AS main_reason",
        f"{total_score} >= {double(math.log(odds_threshold))} AS is_anomaly",
    )


def _with_behaviour_features(cards: DataFrame, zone: str) -> DataFrame:
    return cards.selectExpr(
        "*",
        f"string({local_hour('event_time', zone)} div {HOURS_PER_DAYPART}) AS daypart",
        "string(merchant_id) AS merchant",
        f"signum(amount) * log1p(abs({finite_or_null('amount')})) AS log_amount",
    )


def _unpivot_categorical_features(df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{feature}', {feature}" for feature in _CATEGORICAL_FEATURES
    )
    unpivoted = df.selectExpr(
        "user_id",
        f"stack({len(_CATEGORICAL_FEATURES)}, {stack_args}) AS (habit, value)",
    )
    return unpivoted.filter("value IS NOT NULL")


def _compute_popularity(df: DataFrame, total_rows: int) -> DataFrame:
    """Compute each categorical value's share of all payments, omitting merchants at or below the floor."""
    shares = (
        _unpivot_categorical_features(df)
        .groupBy("habit", "value")
        .agg(*aliased_columns(popularity=f"count(*) / {total_rows}"))
    )
    return shares.filter(
        f"habit <> 'merchant' OR popularity > {double(MIN_MERCHANT_POPULARITY)}"
    )


def _log_smoothed_count(count_col: str) -> str:
    """Return SQL for the log of a holder's leave-one-out count of a value, smoothed by the prior."""
    return f"ln({count_col} - 1 + {PRIOR_PAYMENTS} * coalesce(popularity, {double(MIN_MERCHANT_POPULARITY)}))"


def _add_holder_stats_by_window(
    df: DataFrame, popularity: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Add smoothed log counts and per-holder aggregates to payments already partitioned by holder."""
    for feature in _CATEGORICAL_FEATURES:
        value_window = f"OVER (PARTITION BY user_id, {feature} ORDER BY {feature})"
        df = df.selectExpr(
            "*",
            f"count({feature}) {value_window} AS uses_{feature}",
            f"row_number() {value_window} = 1 AS first_{feature}",
        )
    agg_exprs = dict(_AMOUNT_SUMS)
    for feature in _CATEGORICAL_FEATURES:
        shares = popularity.filter(f"habit = '{feature}'").selectExpr(
            f"value AS {feature}", "popularity"
        )
        log_count_expr = f"IF({feature} IS NULL, NULL, {_log_smoothed_count(f'uses_{feature}')}) AS familiar_{feature}"
        if feature in _FEW_POPULAR_VALUES:
            df = df.join(broadcast(shares), feature, "left")
        else:
            df = lookup_join(
                df,
                shares,
                [feature],
                ["user_id", "event_time"],
                sample_from=sample_from,
            )
        df = df.selectExpr("* EXCEPT (popularity)", log_count_expr)
        agg_exprs[f"total_{feature}"] = (
            f"sum(IF(first_{feature}, uses_{feature} * familiar_{feature}, NULL))"
        )
        agg_exprs[f"known_{feature}"] = f"count({feature})"
    with_totals = df.selectExpr(
        "*",
        *[
            f"{sql} OVER (PARTITION BY user_id) AS {name}"
            for name, sql in agg_exprs.items()
        ],
    )
    return with_totals.selectExpr(
        "*",
        *[
            f"try_divide(total_{name}, known_{name}) AS typical_{name}"
            for name in _CATEGORICAL_FEATURES
        ],
    )


def _add_holder_stats_by_join(df: DataFrame, popularity: DataFrame) -> DataFrame:
    """Add the same statistics as ``_add_holder_stats_by_window`` using joins, so a holder can span many tasks."""
    value_counts = materialize_if_large(
        _unpivot_categorical_features(df)
        .groupBy("user_id", "habit", "value")
        .agg(*aliased_columns(uses="count(*)"))
    )
    value_stats = materialize(
        lookup_join(
            value_counts, popularity, ["habit", "value"], ["user_id"]
        ).selectExpr(
            "user_id",
            "habit",
            "value",
            "uses",
            f"{_log_smoothed_count('uses')} AS familiarity",
        )
    )
    # Salt with the input partition ID, the only thing that distinguishes duplicate rows.
    payments = df.selectExpr(
        "*",
        f"struct({', '.join(_MERCHANT_COLUMNS)}) AS place",
        "spark_partition_id() AS source",
    )
    joined = payments
    for stats, keys in (
        (_aggregate_merchant_stats(payments, value_stats), ["user_id", "place"]),
        (_aggregate_holder_stats(df, value_stats), ["user_id"]),
    ):
        joined = lookup_join(
            joined, stats, keys, ["event_time", "source"], sample_from=payments
        )
    return joined.selectExpr(
        "* EXCEPT (familiar_daypart)", "familiar_daypart[daypart] AS familiar_daypart"
    )


def _aggregate_merchant_stats(payments: DataFrame, value_stats: DataFrame) -> DataFrame:
    """Pivot the merchant columns' smoothed log counts per holder and ``place``, so one join adds all three."""
    stack_args = ", ".join(
        f"'{feature}', place.{feature}" for feature in _MERCHANT_COLUMNS
    )
    pivot_exprs = {
        f"familiar_{feature}": f"max(familiarity) FILTER (WHERE habit = '{feature}')"
        for feature in _MERCHANT_COLUMNS
    }
    places = materialize(payments.select("user_id", "place").distinct())
    unpivoted = places.selectExpr(
        "*", f"stack({len(_MERCHANT_COLUMNS)}, {stack_args}) AS (habit, value)"
    )
    matched = lookup_join(
        unpivoted,
        value_stats.drop("uses"),
        ["user_id", "habit", "value"],
        ["place"],
        "inner",
    )
    return materialize(
        matched.groupBy("user_id", "place").agg(*aliased_columns(**pivot_exprs))
    )


def _aggregate_holder_stats(df: DataFrame, value_stats: DataFrame) -> DataFrame:
    """Return one bounded-size row per holder: amount sums, mean smoothed log counts and a map keyed by daypart."""
    agg_exprs = {}
    for feature in _CATEGORICAL_FEATURES:
        filter_clause = f"FILTER (WHERE habit = '{feature}')"
        agg_exprs[f"typical_{feature}"] = (
            f"sum(uses * familiarity) {filter_clause} / sum(uses) {filter_clause}"
        )
        if feature not in _MERCHANT_COLUMNS:
            agg_exprs[f"familiar_{feature}"] = (
                f"map_from_entries(collect_list(struct(value, familiarity)) {filter_clause})"
            )
    amount_stats = df.groupBy("user_id").agg(*aliased_columns(**_AMOUNT_SUMS))
    return materialize(
        amount_stats.join(
            value_stats.groupBy("user_id").agg(*aliased_columns(**agg_exprs)),
            "user_id",
            "left",
        )
    )


def _amount_surprise(prior_mean: float, prior_variance: float) -> str:
    weight = f"(amounts - 1 + {PRIOR_PAYMENTS})"
    mean = f"(log_sum - log_amount + {double(PRIOR_PAYMENTS * prior_mean)}) / {weight}"
    prior_sum_squares = double(PRIOR_PAYMENTS * (prior_variance + prior_mean**2))
    variance = f"(log_squares - log_amount * log_amount + {prior_sum_squares}) / {weight} - pow({mean}, 2)"
    return f"coalesce((pow(log_amount - {mean}, 2) / greatest({variance}, {double(MIN_VARIANCE)}) - 1) / 2, 0D)"
