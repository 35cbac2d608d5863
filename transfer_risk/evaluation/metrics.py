"""Ranking metrics and threshold-based classification metrics."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from transfer_risk.evaluation.sweep import PRECISION, filter_valid_scores
from transfer_risk.functions.values import double, aliased_columns, safe_divide

# Aggregates over sweep_thresholds output. Counts are multiplied as doubles to avoid integer overflow.
RANKING_METRICS = {
    "row_count": "coalesce(sum(pos + neg), 0)",
    "fraud_count": "coalesce(sum(pos), 0)",
    "roc_auc": "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))",
    "average_precision": safe_divide(f"sum(pos * ({PRECISION}))", "sum(pos)"),
}

# Expressions over a confusion matrix.
THRESHOLD_METRICS = {
    "precision_at_threshold": safe_divide("tp", "tp + fp"),
    "recall_at_threshold": safe_divide("tp", "tp + fn"),
    "f1_at_threshold": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "positive_rate_at_threshold": safe_divide("tp + fp", "tp + fp + fn + tn"),
}


def ranking_metrics(
    points: DataFrame, group_cols: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute exact ROC-AUC, average precision and any ``extra_aggs`` per group from ``sweep_thresholds`` output.

    ROC-AUC gives half credit to tied scores and is null unless both classes are present. Average
    precision is step-wise, without interpolation, and is 0 when there are no fraudulent rows.
    """
    return points.groupBy(*group_cols).agg(
        *aliased_columns(**RANKING_METRICS, **extra_aggs)
    )


def roc_auc_intervals(
    points: DataFrame, group_cols: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute ROC-AUC with its standard error and normal confidence interval (DeLong et al., 1988).

    ``points`` is the output of ``sweep_thresholds``. The interval is wide when fraud is rare and helps
    assess whether two AUCs differ significantly. The standard error is null unless each class has at
    least two rows.
    """
    # Placement values: the fraction of negatives ranked below a positive, and of positives ranked above a negative.
    placements = {
        "pos": "1 - try_divide(fp - neg / 2, total_neg)",
        "neg": "try_divide(tp - pos / 2, total_pos)",
    }
    second_moments = {
        f"{count_col}_square": f"try_divide(sum({count_col} * pow({sql}, 2)), sum({count_col}))"
        for count_col, sql in placements.items()
    }
    variance = """try_divide(pos_square - pow(roc_auc, 2), fraud_count - 1)
                  + try_divide(neg_square - pow(roc_auc, 2), row_count - fraud_count - 1)"""
    margin = f"{double(NormalDist().inv_cdf((1 + confidence) / 2))} * standard_error"
    return (
        ranking_metrics(points, group_cols, **second_moments)
        .selectExpr(
            *group_cols,
            "row_count",
            "fraud_count",
            "roc_auc",
            f"sqrt(abs({variance})) AS standard_error",
        )
        .selectExpr(
            "*",
            f"IF(roc_auc - {margin} < 0, 0D, roc_auc - {margin}) AS lower_bound",
            f"IF(roc_auc + {margin} > 1, 1D, roc_auc + {margin}) AS upper_bound",
        )
    )


def confusion_matrix(
    class_counts: DataFrame, group_cols: Sequence[str], is_flagged: str
) -> DataFrame:
    """Compute the confusion matrix and derived rates from ``pos`` and ``neg`` transfer counts.

    ``is_flagged`` is the SQL predicate for an alert. Rates with a zero denominator are 0.
    """
    agg_exprs = {
        "tp": f"sum(IF({is_flagged}, pos, 0))",
        "fp": f"sum(IF({is_flagged}, neg, 0))",
        "fn": f"sum(IF({is_flagged}, 0, pos))",
        "tn": f"sum(IF({is_flagged}, 0, neg))",
    }
    matrix = class_counts.groupBy(*group_cols).agg(
        *aliased_columns(
            **{name: f"coalesce({sql}, 0)" for name, sql in agg_exprs.items()}
        )
    )
    return matrix.select("*", *aliased_columns(**THRESHOLD_METRICS))


def with_class_counts(scores: DataFrame) -> DataFrame:
    """Filter to valid scored rows and add the ``pos`` and ``neg`` columns that ``confusion_matrix`` expects."""
    return filter_valid_scores(scores).selectExpr(
        "*", "is_fraud AS pos", "1 - is_fraud AS neg"
    )


def metrics_at_thresholds(
    scores: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``confusion_matrix`` for each group and threshold. Scores at or above the threshold are flagged."""
    threshold_expr = (
        f"explode(array({', '.join(map(double, thresholds))})) AS threshold"
    )
    class_counts = with_class_counts(scores).selectExpr("*", threshold_expr)
    return confusion_matrix(
        class_counts, [*group_cols, "threshold"], "score >= threshold"
    )
