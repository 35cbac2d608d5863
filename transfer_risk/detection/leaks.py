"""Common points of purchase: the merchants where victims paid shortly before they were defrauded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.roles import UNPIVOT_PARTIES
from transfer_risk.functions.calendar import DAY
from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.operators.joins import lookup_join
from transfer_risk.sources.scratch import materialize_with_metrics

_HAS_USER_AND_TIME = "user_id IS NOT NULL AND event_time IS NOT NULL"


def find_common_points_of_purchase(
    transfers: DataFrame, cards: DataFrame, lookback_micros: int = 14 * DAY
) -> DataFrame:
    """Return merchants where a victim used a card within ``lookback_micros`` before their first fraudulent transfer.

    Victims are accounts that sent fraudulent transfers but received none, which excludes money mules.
    ``lift`` is the victim rate among the merchant's customers divided by the rate across all merchants.
    """
    victims = (
        transfers.filter(f"{_HAS_USER_AND_TIME} AND is_fraud = 1")
        .selectExpr(UNPIVOT_PARTIES, "event_time")
        .groupBy(*aliased_columns(user_id="account_id"))
        .agg(
            *aliased_columns(
                defrauded="min(event_time)", only_sent="every(party_role = 'sender')"
            )
        )
        .filter("only_sent")
    )
    exposure_expr = f"IF(unix_micros(defrauded) - unix_micros(event_time) BETWEEN 1 AND {lookback_micros}, event_time, NULL)"
    merchant_stats, baseline_victim_rate = materialize_with_metrics(
        lookup_join(
            cards.filter(f"{_HAS_USER_AND_TIME} AND merchant_id IS NOT NULL"),
            victims,
            ["user_id"],
            ["merchant_id", "event_time"],
        )
        .groupBy("merchant_id", "user_id")
        .agg(
            *aliased_columns(
                first_exposure=f"min({exposure_expr})",
                last_exposure=f"max({exposure_expr})",
            )
        )
        .groupBy("merchant_id")
        .agg(
            *aliased_columns(
                customer_count="count(*)",
                victim_count="count(first_exposure)",
                first_exposure="min(first_exposure)",
                last_exposure="max(last_exposure)",
            )
        ),
        "coalesce(sum(victim_count) / sum(customer_count), 0D)",
    )
    lift_expr = (
        f"victim_count / customer_count / {double(baseline_victim_rate)} AS lift"
    )
    return merchant_stats.filter("victim_count > 0").selectExpr("*", lift_expr)
