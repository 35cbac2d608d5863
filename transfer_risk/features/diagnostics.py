"""Feature diagnostics: coverage, drift, class separation and correlation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transfer_risk.evaluation.metrics import ranking_metrics
from transfer_risk.evaluation.sweep import sweep_thresholds
from transfer_risk.features.profiles import filter_warmup_rows
from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL, UNPIVOT_PARTIES
from transfer_risk.features.scaling import fit_scaling
from transfer_risk.features.table import FEATURES
from transfer_risk.functions.aggregates import FRAUD_COUNT, FRAUD_RATE
from transfer_risk.functions.calendar import MODELLED_SPLITS, after_warmup, split_expr
from transfer_risk.functions.values import IS_LABELLED, double, aliased_columns
from transfer_risk.operators.ranks import coarsen_for_quantiles
from transfer_risk.operators.running import (
    agg_preceding,
    agg_overall,
    with_running_aggregates,
)
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import Slicing
from transfer_risk.session import records_to_df
from transfer_risk.settings import Periods

# Round values to this many decimals before comparing them, so that float summation order cannot break a tie.
DECIMALS = 6

# Lower bound on bin shares, which keeps the PSI finite when a bin is empty.
MIN_BIN_SHARE = 0.0001


def profile_coverage(
    transfers: DataFrame, cards: DataFrame, periods: Periods = Periods()
) -> DataFrame:
    """Count the transfers, fraud cases and accounts without a warm-up card profile, per split and role."""
    profiled_accounts = (
        filter_warmup_rows(cards, periods)
        .selectExpr("user_id AS account_id", "true AS profiled")
        .distinct()
    )
    account_counts = (
        transfers.filter(after_warmup(periods))
        .selectExpr(f"{split_expr(periods)} AS split", UNPIVOT_PARTIES, "is_fraud")
        .groupBy("split", "party_role", "account_id")
        .agg(*aliased_columns(transfers="count(*)", fraud=FRAUD_COUNT))
    )
    return (
        account_counts.join(profiled_accounts, "account_id", "left")
        .groupBy("split", "party_role")
        .agg(
            *aliased_columns(
                row_count="sum(transfers)",
                fraud_count="sum(fraud)",
                unprofiled_rows="sum(IF(profiled, 0, transfers))",
                unprofiled_fraud="sum(IF(profiled, 0, fraud))",
                unprofiled_accounts="count_if(profiled IS NULL AND account_id IS NOT NULL)",
            )
        )
    )


def fraud_rate_by_prior_transfers(
    transfers: DataFrame, well_known_from: int = 5
) -> DataFrame:
    """Compute the fraud rate by number of prior transfers from the sender to the same recipient.

    Counts are capped at ``well_known_from``, so the last bucket includes all higher counts. Transfers with a
    null timestamp, sender or recipient are excluded.
    """
    valid_transfers = transfers.filter(
        f"event_time IS NOT NULL AND {BOTH_PARTIES_NOT_NULL}"
    )
    slicing = Slicing.plan(
        valid_transfers, ["user_id", "recipient_id"], ["event_time", "transfer_id"]
    )
    return (
        with_running_aggregates(
            valid_transfers, slicing, earlier=agg_preceding("sum", "1")
        )
        .groupBy(
            *aliased_columns(
                earlier_transfers=f"int(least(earlier, {well_known_from}))"
            )
        )
        .agg(
            *aliased_columns(
                row_count="count(*)", fraud_count=FRAUD_COUNT, fraud_rate=FRAUD_RATE
            )
        )
    )


def _unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the features, identifying each by index because integers shuffle and sort faster than names."""
    values_sql = ", ".join(f"double({feature})" for feature in features)
    return df.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (feature_no, value)"
    )


def _round_expr(value: str) -> str:
    """Return SQL that rounds in floating point, which is many times faster than Spark's decimal ``round``."""
    return (
        f"IF(abs({value}) < 1e15, rint({value} * 1e{DECIMALS}) / 1e{DECIMALS}, {value})"
    )


def _feature_names_expr(features: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, features))})"


def compute_feature_drift(
    df: DataFrame, features: Sequence[str] = FEATURES, num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) from train to val and from train to test.

    Bin edges are the exact quantiles of the training values, with an extra bin for nulls. A value's bin
    is derived from the number of training values below it, so no quantile lookup is needed.
    """
    feature_values = _unpivot_features(df, features, "split").withColumn(
        "value", expr(_round_expr("value"))
    )
    value_counts = materialize_if_large(
        coarsen_for_quantiles(
            feature_values,
            ["feature_no"],
            "value",
            [edge / num_bins for edge in range(1, num_bins)],
            among="split = 'train'",
        )
        .groupBy("feature_no", "value")
        .agg(
            *aliased_columns(
                **{split: f"count_if(split = '{split}')" for split in MODELLED_SPLITS}
            )
        )
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        Slicing.plan(value_counts, ["feature_no"], ["value"]),
        train_below=agg_preceding("sum", "train"),
        train_values=agg_overall("sum", "IF(value IS NULL, 0, train)"),
    )
    bin_expr = f"IF(value IS NULL, NULL, least({num_bins} * train_below div greatest(train_values, 1), {num_bins - 1}))"
    bin_shares = (
        cumulative_counts.groupBy("feature_no", *aliased_columns(bin_no=bin_expr))
        .agg(*aliased_columns(**{split: f"sum({split})" for split in MODELLED_SPLITS}))
        .selectExpr(
            "feature_no",
            "bin_no",
            *[
                f"try_divide({split}, sum({split}) OVER (PARTITION BY feature_no)) AS {split}"
                for split in MODELLED_SPLITS
            ],
        )
        .selectExpr(
            "feature_no",
            "bin_no",
            "train",
            "stack(2, 'val', val, 'test', test) AS (split, later)",
        )
        .filter("train IS NOT NULL AND later IS NOT NULL")
    )
    expected, actual = (
        f"greatest({column}, {double(MIN_BIN_SHARE)})" for column in ("train", "later")
    )
    return (
        bin_shares.groupBy("feature_no", "split")
        .agg(
            *aliased_columns(
                psi=f"sum(({actual} - {expected}) * ln({actual} / {expected}))",
                train_null_share="sum(IF(bin_no IS NULL, train, 0D))",
                null_share="sum(IF(bin_no IS NULL, later, 0D))",
            )
        )
        .selectExpr(
            f"{_feature_names_expr(features)}[feature_no] AS feature",
            "* EXCEPT (feature_no)",
        )
    )


def compute_class_separation(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's class means and univariate ROC-AUC, treating nulls as 0.

    The ROC-AUC is not flipped: a result below 0.5 means that fraud tends to have lower values.
    """
    feature_values = _unpivot_features(df.filter(IS_LABELLED), features, "is_fraud")
    class_means = feature_values.groupBy("feature_no").agg(
        *aliased_columns(
            null_count="count_if(value IS NULL)",
            fraud_mean="avg(IF(is_fraud = 1, coalesce(value, 0D), NULL))",
            legit_mean="avg(IF(is_fraud = 0, coalesce(value, 0D), NULL))",
        )
    )
    scores = feature_values.selectExpr(
        "feature_no", "is_fraud", f"coalesce({_round_expr('value')}, 0D) AS score"
    )
    metrics = ranking_metrics(sweep_thresholds(scores, ["feature_no"]), ["feature_no"])
    return (
        df.sparkSession.sql(
            f"SELECT posexplode({_feature_names_expr(features)}) AS (feature_no, feature)"
        )
        .join(class_means, "feature_no", "left")
        .join(metrics, "feature_no", "left")
        .selectExpr(
            "feature",
            "coalesce(null_count, 0) AS null_count",
            "fraud_mean",
            "legit_mean",
            "roc_auc",
        )
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations, treating nulls as 0. Pairs with a constant feature yield null."""
    scaling = fit_scaling(df, features)
    non_constant = sorted(
        name for name in features if not scaling.features[name].is_constant
    )
    correlations = {}
    if len(non_constant) > 1:
        # Standardise first so that features on a very small scale are not treated as constant.
        vectors = df.select(
            array_to_vector(expr(scaling.standardised(non_constant))).alias("values")
        )
        matrix = Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
        correlations = {
            (non_constant[i], non_constant[j]): float(matrix[i, j])
            for i, j in combinations(range(len(non_constant)), 2)
        }
    return records_to_df(
        df.sparkSession,
        (
            {
                "feature_a": a,
                "feature_b": b,
                "row_count": scaling.rows,
                "correlation": correlations.get((a, b)),
            }
            for a, b in combinations(sorted(features), 2)
        ),
        "feature_a string, feature_b string, row_count bigint, correlation double",
    )
