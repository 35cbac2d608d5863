"""Point-in-time card profiles for the sender and recipient of each transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.roles import UNPIVOT_PARTIES
from transfer_risk.functions.calendar import hours_between
from transfer_risk.functions.values import finite_or_null, aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.running import agg_preceding, with_running_aggregates
from transfer_risk.operators.slicing import Slicing


def card_profile_at_transfers(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate each party's strictly earlier card transactions, with one row per dated transfer and ``party_role``.

    Transfers and card transactions are unioned into one timeline per account, so running aggregates replace
    a join between them. All features are null if the party has no earlier card transactions.
    """
    transfer_events = transfers.filter("event_time IS NOT NULL").selectExpr(
        UNPIVOT_PARTIES, "event_time", "false AS is_card", "transfer_id AS tie_break"
    )
    card_events = cards.filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    ).selectExpr(
        "user_id AS account_id",
        "event_time",
        "true AS is_card",
        "xxhash64(merchant_id, merchant_type, amount) AS tie_break",
        "merchant_id",
        "merchant_type",
        f"{finite_or_null('amount')} AS amount",
        "transaction_successful",
    )
    timeline = union_by_name([transfer_events, card_events])
    slicing = Slicing.plan(
        timeline, ["account_id"], ["event_time", "is_card", "tie_break"]
    )
    running_totals = with_running_aggregates(
        slicing.fold_copies(timeline),
        slicing,
        txns=agg_preceding("sum", "IF(is_card, copies, 0)"),
        amounts=agg_preceding("sum", "IF(amount IS NULL, 0, copies)"),
        amount_sum=agg_preceding("sum", "amount * copies"),
        merchants=agg_preceding("count_distinct", "merchant_id"),
        merchant_types=agg_preceding("count_distinct", "merchant_type"),
        outcomes=agg_preceding("sum", "IF(transaction_successful IS NULL, 0, copies)"),
        successes=agg_preceding("sum", "IF(transaction_successful, copies, 0)"),
        latest=agg_preceding("max", "IF(is_card, event_time, NULL)"),
    )
    profile_exprs = {
        "trans_count": "txns",
        "trans_amount_mean": "try_divide(amount_sum, amounts)",
        "trans_amount_sum": "amount_sum",
        "trans_unique_merchants": "merchants",
        "trans_unique_merchant_types": "merchant_types",
        "trans_success_rate": "try_divide(successes, outcomes)",
        "hours_since_card": hours_between("latest", "event_time"),
    }
    feature_exprs = {
        name: f"IF(txns > 0, {sql}, NULL)" for name, sql in profile_exprs.items()
    }
    return running_totals.filter("NOT is_card").select(
        *aliased_columns(
            transfer_id="tie_break", party_role="party_role", **feature_exprs
        )
    )
