"""Exact precision-recall and ROC curves computed from ``sweep_thresholds`` output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from transfer_risk.evaluation.sweep import PRECISION, RECALL

_IS_HIGHEST_SCORE = "tp = pos AND fp = neg"


def precision_recall_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one point per distinct score, plus an endpoint with a null threshold, precision 1 and recall 0."""
    return _with_origin(points, group_cols).selectExpr(
        "* EXCEPT (total_pos, total_neg)",
        f"IF(threshold IS NULL, 1D, {PRECISION}) AS precision_at_threshold",
        f"IF(threshold IS NULL, 0D, {RECALL}) AS recall_at_threshold",
    )


def roc_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ROC curve, including the origin and dropping intermediate points between identical steps.

    A rate is null when its class is absent.
    """
    corner_points = points.filter(
        f"({_IS_HIGHEST_SCORE}) OR NOT (pos <=> next_pos AND neg <=> next_neg)"
    )
    return _with_origin(corner_points, group_cols).selectExpr(
        "* EXCEPT (total_pos, total_neg)",
        "try_divide(fp, total_neg) AS fpr",
        "try_divide(tp, total_pos) AS tpr",
    )


def _with_origin(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add an origin point (no rows flagged) to each group, emitted from its highest-score row."""
    point_expr = "struct(threshold, tp, fp)"
    origin_expr = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    return points.selectExpr(
        *group_cols,
        "total_pos",
        "total_neg",
        f"inline(IF({_IS_HIGHEST_SCORE}, array({origin_expr}, {point_expr}), array({point_expr})))",
    )
