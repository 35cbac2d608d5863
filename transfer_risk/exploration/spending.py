"""Card spending per merchant type, aggregated by week and by fraud cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.roles import UNPIVOT_PARTIES
from transfer_risk.functions.aggregates import AMOUNT_SUM, SUCCESS_RATE
from transfer_risk.functions.calendar import local_week_start
from transfer_risk.functions.values import aliased_columns, with_finite_amount
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.ranks import exact_median
from transfer_risk.settings import Periods


def category_totals(cards: DataFrame, time_zone: str = Periods.zone) -> DataFrame:
    """Roll up spending by merchant type and week, by type, and overall; ``grain`` identifies the level.

    Medians and account counts are exact at every grain. The grand total is returned even for empty input.
    """
    # Rolled-up keys use sentinel values instead of null until the final step, so they work as join keys.
    group_cols = ["grain", "merchant_type", "week_start"]
    grains_expr = f"""stack(3, 'type_week', merchant_type, {local_week_start("event_time", time_zone)},
                          'type', merchant_type, DATE '1970-01-01',
                          'all', '', DATE '1970-01-01') AS ({", ".join(group_cols)})"""
    stacked_txns = (
        with_finite_amount(cards)
        .filter("merchant_type IS NOT NULL AND event_time IS NOT NULL")
        .selectExpr(grains_expr, "user_id", "amount", "transaction_successful")
    )
    totals = stacked_txns.groupBy(*group_cols).agg(
        *aliased_columns(
            txn_count="count(*)",
            amount_sum=AMOUNT_SUM,
            user_count="count(DISTINCT user_id)",
            success_rate=SUCCESS_RATE,
        )
    )
    medians = exact_median(stacked_txns, group_cols, "amount", "median_amount")
    total_placeholder = cards.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS txn_count, 0D AS amount_sum, 0L AS user_count"
    )
    measures = [
        "txn_count",
        "amount_sum",
        "median_amount",
        "user_count",
        "success_rate",
    ]
    nullable_keys = aliased_columns(
        merchant_type="IF(grain = 'all', NULL, merchant_type)",
        week_start="IF(grain = 'type_week', week_start, NULL)",
    )
    return (
        union_by_name([totals, medians, total_placeholder])
        .groupBy("grain", *nullable_keys)
        .agg(*aliased_columns(**{name: f"sum({name})" for name in measures}))
    )


def fraud_party_spending(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate spending by merchant type and cohort: fraud recipients, fraud senders and other accounts.

    An account that both sent and received fraud counts as a recipient. Card transactions are
    pre-aggregated by account and merchant type before the cohort join.
    """
    cohorts = (
        transfers.filter("is_fraud = 1")
        .selectExpr(UNPIVOT_PARTIES)
        .groupBy(*aliased_columns(user_id="account_id"))
        .agg(
            *aliased_columns(
                cohort="IF(any(party_role = 'recipient'), 'fraud_recipient', 'fraud_sender')"
            )
        )
    )
    spending = (
        with_finite_amount(cards)
        .filter("user_id IS NOT NULL AND merchant_type IS NOT NULL")
        .groupBy("user_id", "merchant_type")
        .agg(
            *aliased_columns(
                txns="count(*)",
                amounts="count(amount)",
                amount_sum="sum(amount)",
                outcomes="count(transaction_successful)",
                successes="count_if(transaction_successful)",
            )
        )
    )
    return (
        spending.join(cohorts, "user_id", "left")
        .groupBy(*aliased_columns(cohort="coalesce(cohort, 'other')"), "merchant_type")
        .agg(
            *aliased_columns(
                user_count="count(*)",
                txn_count="sum(txns)",
                amount_mean="try_divide(sum(amount_sum), sum(amounts))",
                success_rate="try_divide(sum(successes), sum(outcomes))",
            )
        )
        .selectExpr(
            "* EXCEPT (amount_mean, success_rate)",
            "txn_count / sum(txn_count) OVER (PARTITION BY cohort) AS txn_share",
            "amount_mean",
            "success_rate",
        )
    )
