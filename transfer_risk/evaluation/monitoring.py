"""Production model monitoring reports: performance drift, review capacity and model comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from transfer_risk.evaluation.metrics import ranking_metrics
from transfer_risk.evaluation.sweep import sweep_thresholds, filter_valid_scores
from transfer_risk.functions.calendar import local_date
from transfer_risk.functions.values import double, finite_or_null, aliased_columns
from transfer_risk.operators.running import (
    agg_preceding,
    agg_overall,
    with_running_aggregates,
)
from transfer_risk.operators.slicing import Slicing
from transfer_risk.settings import ALERT_THRESHOLD, Periods

REVIEW_BUDGETS_PER_MILLE = (1, 5, 10, 20, 50, 100)


def daily_metrics(
    scores: DataFrame, threshold: float = ALERT_THRESHOLD, time_zone: str = Periods.zone
) -> DataFrame:
    """Compute alert volume and ranking metrics for each model and local date, using only that date's rows."""
    group_cols = ["model_name", "event_date"]
    dated_scores = scores.filter("event_time IS NOT NULL").selectExpr(
        "*", f"{local_date('event_time', time_zone)} AS event_date"
    )
    is_flagged = f"threshold >= {double(threshold)}"
    return ranking_metrics(
        sweep_thresholds(dated_scores, group_cols),
        group_cols,
        flagged_count=f"sum(IF({is_flagged}, pos + neg, 0))",
        flagged_fraud=f"sum(IF({is_flagged}, pos, 0))",
    ).selectExpr(
        *group_cols,
        "row_count",
        "fraud_count",
        "flagged_count",
        "flagged_fraud",
        "roc_auc",
        "average_precision",
    )


def compute_review_gains(
    scores: DataFrame,
    transfers: DataFrame,
    budgets_per_mille: Sequence[int] = REVIEW_BUDGETS_PER_MILLE,
) -> DataFrame:
    """Compute the fraud count and amount captured in each model's top-scoring transfers at each review budget.

    Budgets are rounded up to whole rows. Ties are broken by ascending ``transfer_id``.
    """
    valid_scores = filter_valid_scores(scores).selectExpr(
        "model_name", "-score AS descending", "transfer_id", "is_fraud"
    )
    ranked = with_running_aggregates(
        valid_scores,
        Slicing.plan(valid_scores, ["model_name"], ["descending", "transfer_id"]),
        ahead=agg_preceding("sum", "1"),
        total_rows=agg_overall("sum", "1"),
        total_fraud=agg_overall("sum", "is_fraud"),
    )
    amounts = transfers.selectExpr(
        "transfer_id", f"{finite_or_null('amount')} AS amount"
    )
    return (
        ranked.filter(f"ahead * 1000 < total_rows * {max(budgets_per_mille)}")
        .join(amounts, "transfer_id", "left")
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, budgets_per_mille))})) AS budget_per_mille",
        )
        .filter("ahead * 1000 < total_rows * budget_per_mille")
        .groupBy("model_name", "budget_per_mille")
        .agg(
            *aliased_columns(
                reviewed_rows="count(*)",
                lowest_score="-max(descending)",
                fraud_caught="sum(is_fraud)",
                fraud_recall="try_divide(sum(is_fraud), max(total_fraud))",
                amount_caught="coalesce(sum(IF(is_fraud = 1, amount, NULL)), 0D)",
            )
        )
    )


def compute_model_disagreement(
    scores: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """For each model pair, count the transfers scored by both, by label and by which models flagged them.

    Transfers are first aggregated by prediction pattern (one entry per model), so model pairs are
    generated only for the few distinct patterns rather than per transfer. The label comes from ``model_a``.
    """
    prediction_expr = (
        f"struct(model_name, is_fraud, score >= {double(threshold)} AS flagged)"
    )
    pattern_counts = (
        filter_valid_scores(scores)
        .groupBy("transfer_id")
        .agg(*aliased_columns(verdicts=f"sort_array(collect_list({prediction_expr}))"))
        .groupBy("verdicts")
        .agg(*aliased_columns(transfers="count(*)"))
    )
    return (
        pattern_counts.selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr(
            "transfers", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
        )
        .groupBy(
            *aliased_columns(
                model_a="a.model_name", model_b="b.model_name", is_fraud="a.is_fraud"
            )
        )
        .agg(
            *aliased_columns(
                both_flagged="sum(IF(a.flagged AND b.flagged, transfers, 0))",
                only_a="sum(IF(a.flagged AND NOT b.flagged, transfers, 0))",
                only_b="sum(IF(b.flagged AND NOT a.flagged, transfers, 0))",
                neither="sum(IF(a.flagged OR b.flagged, 0, transfers))",
            )
        )
    )
