"""Features based on the number of attempts per card payment.

The card log records every attempt, but no explicit authentication steps. An attempt that follows a
decline on the same card at the same merchant within the retry window is treated as the next step of
the same payment; any other attempt starts a new payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.calendar import MINUTE
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.running import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import Slicing

_PAYMENT_KEYS = ["user_id", "card_id", "merchant_id"]


def sessionize_payments(cards: DataFrame, retry_window: int = 10 * MINUTE) -> DataFrame:
    """Return one row per payment with its attempt count (``steps``) and final outcome (``approved``).

    Attempts are deduplicated by user, card, merchant, event time and outcome. Rows with a null
    ``event_time`` or ``user_id`` are dropped.
    """
    attempts = cards.filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    ).selectExpr(
        *_PAYMENT_KEYS,
        "unix_micros(event_time) AS micros",
        "transaction_successful AS approved",
    )
    slicing = Slicing.plan(attempts, _PAYMENT_KEYS, ["micros", "approved"])
    numbered_attempts = with_running_aggregates(
        attempts.distinct(),
        slicing,
        earlier_tries=agg_preceding("sum", "1"),
        next_try=agg_following("nearest", "micros"),
    )
    final_attempts = numbered_attempts.filter(
        f"(NOT approved AND next_try - micros <= {retry_window}) IS NOT TRUE"
    )
    payments = with_running_aggregates(
        materialize_if_large(final_attempts),
        slicing,
        used_tries=agg_preceding("max", "earlier_tries + 1"),
    )
    return payments.selectExpr(
        *_PAYMENT_KEYS,
        "approved",
        "earlier_tries + 1 - coalesce(used_tries, 0) AS steps",
    )


def compute_step_statistics(
    cards: DataFrame, retry_window: int = 10 * MINUTE
) -> DataFrame:
    """Compute per-account attempt statistics and counts of retried, recovered and abandoned payments."""
    return (
        sessionize_payments(cards, retry_window)
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                payment_count="count(*)",
                steps_mean="avg(steps)",
                steps_std="stddev_samp(steps)",
                steps_min="min(steps)",
                steps_max="max(steps)",
                steps_sum="sum(steps)",
                retried_payments="count_if(steps > 1)",
                recovered_payments="count_if(steps > 1 AND approved)",
                abandoned_payments="count_if(NOT approved)",
            )
        )
    )
