"""Alert explanations and prioritized review queues built from model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.calendar import local_date
from transfer_risk.functions.values import (
    double,
    finite_or_null,
    is_finite,
    aliased_columns,
)
from transfer_risk.models.linear import LinearModel
from transfer_risk.settings import ALERT_THRESHOLD, Periods

_REASON_TYPE = "struct<descending: double, feature: string, feature_value: double>"


def explain_alerts(
    features: DataFrame, model: LinearModel, num_reasons: int = 3
) -> DataFrame:
    """Return each flagged transfer's top features by log-odds contribution, ranked from 1."""
    contributions_sql = ", ".join(
        f"struct(-({model.contribution(t)}), '{t.feature}', {model.value(t)})"
        for t in model.terms
    )
    top_reasons_expr = f"slice(sort_array(CAST(array({contributions_sql}) AS array<{_REASON_TYPE}>)), 1, {num_reasons})"
    return (
        model.score(features)
        .filter("flagged = 1")
        .selectExpr("transfer_id", f"posexplode({top_reasons_expr}) AS (place, reason)")
        .selectExpr(
            "transfer_id",
            "place + 1 AS reason_no",
            "reason.feature",
            "reason.feature_value",
            "-reason.descending AS contribution",
        )
    )


def build_daily_alert_queue(
    scores: DataFrame,
    transfers: DataFrame,
    queue_length: int = 20,
    threshold: float = ALERT_THRESHOLD,
    time_zone: str = Periods.zone,
) -> DataFrame:
    """Return the top-scoring recipients and their alert summaries for each model and local date.

    Ties are broken by descending alert count, then by ``recipient_id`` in code point order.
    """
    valid_transfers = transfers.filter(
        "recipient_id IS NOT NULL AND event_time IS NOT NULL"
    ).selectExpr(
        "transfer_id",
        "user_id",
        "recipient_id",
        f"{local_date('event_time', time_zone)} AS event_date",
        f"{finite_or_null('amount')} AS amount",
    )
    is_alert = f"score >= {double(threshold)}"
    agg_exprs = {
        "top_score": "max(score)",
        "alert_count": f"count_if({is_alert})",
        "alert_senders": f"count(DISTINCT IF({is_alert}, user_id, NULL))",
        "alert_amount": f"coalesce(sum(IF({is_alert}, amount, NULL)), 0D)",
    }
    # Spark applies the rank limit in each task before the shuffle, so no single task has to sort a full day.
    rank_expr = """row_number() OVER (PARTITION BY model_name, event_date
                                 ORDER BY top_score DESC, alert_count DESC, recipient_id)"""
    return (
        scores.filter(is_finite("score"))
        .join(valid_transfers, "transfer_id")
        .groupBy("model_name", "event_date", "recipient_id")
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr(
            "model_name",
            "event_date",
            f"{rank_expr} AS rank_no",
            "recipient_id",
            *agg_exprs,
        )
        .filter(f"rank_no <= {queue_length}")
    )
