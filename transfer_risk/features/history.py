"""History features: running aggregates over each party's prior transfers in the same role.

Transfers are ordered by time, sender, recipient, then ``transfer_id``, so a transfer with the same
timestamp counts as history if it sorts earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from transfer_risk.features.roles import Role
from transfer_risk.functions.calendar import hours_between
from transfer_risk.functions.values import with_finite_amount
from transfer_risk.operators.running import (
    WindowAggregate,
    agg_preceding,
    with_sliced_running_aggregates,
)
from transfer_risk.operators.slicing import Slicing

LOG_ORDER = ("event_time", "user_id", "recipient_id", "transfer_id")
RUNNING_TOTAL_COLUMNS = (
    "past_count",
    "past_amount",
    "past_time",
    "past_counterparties",
)


def filter_dated_transfers(transfers: DataFrame) -> DataFrame:
    """Drop transfers without a timestamp and replace non-finite amounts with null."""
    return with_finite_amount(transfers.filter("event_time IS NOT NULL"))


def plan_history_slicings(
    transfers: DataFrame, roles: Sequence[Role], order_by: Sequence[str] = LOG_ORDER
) -> list[Slicing]:
    base_slicings = [
        Slicing(
            (role.account,),
            tuple(column for column in order_by if column != role.account),
        )
        for role in roles
    ]
    return Slicing.plan_together(transfers, base_slicings)


def running_total_measures(role: Role) -> dict[str, WindowAggregate]:
    """Return the four running aggregates from which all history features are derived."""
    return {
        "past_count": agg_preceding("sum", "1"),
        "past_amount": agg_preceding("sum", "amount"),
        "past_time": agg_preceding("max", "event_time"),
        "past_counterparties": agg_preceding("count_distinct", role.counterparty),
    }


def history_feature_exprs(role: Role) -> dict[str, str]:
    """Return a role's five history features as SQL expressions over ``RUNNING_TOTAL_COLUMNS``.

    A prior transfer with a null amount adds nothing to the sum but still counts in the mean's denominator.
    If the current transfer's amount is null, both the sum and the mean are null.
    """
    amount_sum = "IF(amount IS NULL, NULL, past_amount)"
    return {
        f"{role.name}_prev_count": "past_count",
        f"{role.name}_prev_amount_sum": amount_sum,
        f"{role.name}_prev_amount_mean": f"try_divide({amount_sum}, past_count)",
        f"{role.name}_hours_since_prev": hours_between("past_time", "event_time"),
        role.unique_counterparties: "past_counterparties",
    }


def totals_to_features(rows: DataFrame, role: Role) -> DataFrame:
    """Replace ``RUNNING_TOTAL_COLUMNS`` with the role's history features, which are null for a null account."""
    feature_exprs = [
        f"IF({role.account} IS NULL, NULL, {sql}) AS {name}"
        for name, sql in history_feature_exprs(role).items()
    ]
    return rows.selectExpr(
        f"* EXCEPT ({', '.join(RUNNING_TOTAL_COLUMNS)})", *feature_exprs
    )


def with_history(
    rows: DataFrame, hot_key_rows: DataFrame, role: Role, slicing: Slicing
) -> DataFrame:
    """Add the role's history features to transfers from ``filter_dated_transfers``.

    ``rows`` may have more columns than ``hot_key_rows``. The result stays partitioned by
    ``slicing.partition``, so a join on the account needs no extra shuffle.
    """
    return totals_to_features(
        with_sliced_running_aggregates(
            rows, hot_key_rows, slicing, running_total_measures(role)
        ),
        role,
    )
