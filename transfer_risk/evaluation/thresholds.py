"""Alert threshold selection from the precision-recall curve.

``max_precision_at_recall``
    Maximises precision subject to a minimum recall. Falls back to the highest recall if no
    qualifying threshold has positive precision.
``distance_to_line``
    Selects the knee: the point farthest from the line precision + recall = 1, on either side. If only
    legitimate rows have the top score, that point has precision and recall 0 and the maximum possible
    distance, so check the recall of the selected threshold.
``distance_to_ideal``
    Selects the point nearest to precision 1 and recall 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from transfer_risk.evaluation.metrics import (
    THRESHOLD_METRICS,
    confusion_matrix,
    with_class_counts,
)
from transfer_risk.evaluation.sweep import (
    PRECISION,
    RECALL,
    sweep_thresholds,
    filter_valid_scores,
)
from transfer_risk.functions.aggregates import AMOUNT_SUM
from transfer_risk.functions.values import double, aliased_columns, with_finite_amount
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.running import agg_preceding, with_running_aggregates
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import Slicing
from transfer_risk.settings import MIN_RECALL, THRESHOLD_METHODS, check_threshold_method
from transfer_risk.sources.scratch import materialize

# Distances within this tolerance of the best count as ties, to allow for floating-point error.
DISTANCE_TOLERANCE = 1e-12


def choose_thresholds(
    points: DataFrame,
    group_cols: Sequence[str],
    methods: Sequence[str],
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Select the best ``sweep_thresholds`` point per group and method. Ties go to the lowest threshold.

    Each row contains the threshold, its precision and recall, and either ``distance`` or
    ``min_recall_constraint`` depending on the method; the other column is null.
    """
    candidates = points.selectExpr(
        *group_cols,
        "threshold",
        "total_pos",
        f"{PRECISION} AS precision",
        f"{RECALL} AS recall",
    ).selectExpr(
        "*",
        f"inline(array({', '.join(_criterion_expr(method, min_recall) for method in methods)}))",
    )

    # Bin ``merit`` using the tolerance as the bin width, so all ties with the best fall in the top two bins.
    # Spark applies this rank filter within each task, so only a few rows per task are shuffled. The number
    # of exact ties is unbounded, so those use the threshold as a tie-breaker.
    partition_clause = f"PARTITION BY {', '.join([*group_cols, 'method'])}"
    exact_ties = "tolerance = 0 OR total_pos = 0"
    rank_order = f"IF({exact_ties}, merit, double(floor(merit / tolerance))) DESC, IF({exact_ties}, threshold, NULL)"
    ranked = candidates.selectExpr(
        "*", f"dense_rank() OVER ({partition_clause} ORDER BY {rank_order}) AS band"
    )
    top_candidates = ranked.filter("band <= 2")
    min_threshold_expr = """min(struct(threshold, precision AS precision_at_threshold, recall AS recall_at_threshold,
                           distance, min_recall_constraint))"""
    return (
        top_candidates.selectExpr("*", f"max(merit) OVER ({partition_clause}) AS best")
        .filter("best - merit <= tolerance")
        .groupBy(*group_cols, "method")
        .agg(*aliased_columns(lowest=min_threshold_expr))
        .selectExpr(*group_cols, "method", "lowest.*")
    )


def _criterion_expr(method: str, min_recall: float) -> str:
    """Build a SQL struct with the method's objective to maximise (``merit``), tolerance and output fields."""
    check_threshold_method(method)
    tolerance = DISTANCE_TOLERANCE
    distance = "double(NULL)"
    constraint = "double(NULL)"
    if method == "distance_to_line":
        objective = distance = "abs(recall + precision - 1) / sqrt(2)"
    elif method == "distance_to_ideal":
        distance = "hypot(1 - recall, 1 - precision)"
        objective = f"-{distance}"
    else:
        tolerance, constraint = 0, double(min_recall)
        # recall - 1 is never positive, so this fallback only matters when no threshold qualifies.
        objective = (
            f"IF(recall >= {constraint} AND precision > 0, precision, recall - 1)"
        )
    return f"""struct('{method}' AS method, {objective} AS merit, {double(tolerance)} AS tolerance,
                      {distance} AS distance, {constraint} AS min_recall_constraint)"""


def choose_max_savings_threshold(
    scores: DataFrame, transfers: DataFrame, review_cost: float
) -> DataFrame:
    """Select the threshold per model that maximises net savings: detected fraud amount minus review costs.

    Unlike the curve-based methods, this weights fraud by amount. ``review_cost`` is per alert, in the
    same unit as the amounts; currencies are not converted. Ties go to the lowest threshold. If every
    threshold has negative savings, return an infinite threshold with no alerts and zero savings.
    """
    amounts = with_finite_amount(transfers).select("transfer_id", "amount")
    valid_scores = filter_valid_scores(scores)
    fraud_with_amounts = valid_scores.filter("is_fraud = 1").join(
        amounts, "transfer_id", "left"
    )
    score_totals = materialize_if_large(
        union_by_name([fraud_with_amounts, valid_scores.filter("is_fraud = 0")])
        .groupBy("model_name", *aliased_columns(descending="-score"))
        .agg(
            *aliased_columns(
                alerts="count(*)", fraud="sum(is_fraud)", amount=AMOUNT_SUM
            )
        )
    )
    running_sums = {
        f"{name}_above": agg_preceding("sum", name)
        for name in ("alerts", "fraud", "amount")
    }
    candidates = with_running_aggregates(
        score_totals,
        Slicing.plan(score_totals, ["model_name"], ["descending"]),
        **running_sums,
    ).selectExpr(
        "model_name",
        "descending",
        "alerts_above + alerts AS alert_count",
        "fraud_above + fraud AS fraud_caught",
        "amount_above + amount AS amount_caught",
    )
    net_saving = f"amount_caught - {double(review_cost)} * alert_count"
    result_fields = f"0 - descending AS threshold, alert_count, fraud_caught, amount_caught, {net_saving} AS net_saving"
    no_alert_fields = """double('inf') AS threshold, 0L AS alert_count, 0L AS fraud_caught,
                  0D AS amount_caught, 0D AS net_saving"""
    best_expr = f"IF(max({net_saving}) < 0, struct({no_alert_fields}), max_by(struct({result_fields}), struct({net_saving}, descending)))"
    return (
        candidates.groupBy("model_name")
        .agg(*aliased_columns(best=best_expr))
        .selectExpr("model_name", "best.*")
    )


def compare_methods_on_holdout(
    scores: DataFrame, group_cols: Sequence[str], min_recall: float = MIN_RECALL
) -> DataFrame:
    """Select each method's threshold on the validation split and evaluate it on validation and test."""
    best_thresholds = choose_thresholds(
        sweep_thresholds(scores.filter("split = 'val'"), group_cols),
        group_cols,
        THRESHOLD_METHODS,
        min_recall,
    )
    best_thresholds = materialize(
        best_thresholds.selectExpr(*group_cols, "method", "threshold")
    )
    holdout = with_class_counts(scores).filter("split IN ('val', 'test')")
    split_placeholders = best_thresholds.selectExpr(
        "*", "explode(array('val', 'test')) AS split"
    )
    eval_rows = union_by_name(
        [
            lookup_join(holdout, best_thresholds, group_cols, ["transfer_id"], "inner"),
            split_placeholders,
        ]
    )
    keys = [*group_cols, "method", "split", "threshold"]
    return confusion_matrix(eval_rows, keys, "score >= threshold").selectExpr(
        *keys, "tp + fp + fn + tn AS row_count", *THRESHOLD_METRICS
    )
