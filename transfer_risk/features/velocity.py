"""Velocity features: account activity in the 1-hour and 24-hour windows before a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.history import filter_dated_transfers
from transfer_risk.functions.calendar import DAY, HOUR
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.trailing import aggregate_trailing_window

# Aggregates keyed by account column and window duration.
VELOCITY_FEATURES = {
    ("user_id", HOUR): {"sender_count_1h": ("sum", "1")},
    ("user_id", DAY): {
        "sender_count_24h": ("sum", "1"),
        "sender_amount_24h": ("sum", "amount"),
    },
    ("recipient_id", DAY): {
        "recipient_count_24h": ("sum", "1"),
        "recipient_amount_24h": ("sum", "amount"),
        "recipient_senders_24h": ("count_distinct", "user_id"),
    },
}


def transfer_velocity(transfers: DataFrame) -> DataFrame:
    """Compute ``VELOCITY_FEATURES`` for every dated transfer. A party's features are null if its account is null.

    Each window ends just before the transfer, so transfers with the same timestamp are excluded.
    """
    dated_transfers = filter_dated_transfers(transfers)
    feature_dfs = [
        dated_transfers.filter("user_id IS NULL AND recipient_id IS NULL").selectExpr(
            "transfer_id"
        )
    ]
    for (account_column, window_micros), aggregates in VELOCITY_FEATURES.items():
        events = dated_transfers.filter(f"{account_column} IS NOT NULL")
        probes = events.selectExpr("transfer_id", account_column, "event_time")
        window_df = aggregate_trailing_window(
            probes, events, [account_column], window_micros, "transfer_id", aggregates
        )
        feature_dfs.append(window_df.selectExpr("transfer_id", *aggregates))
    merge_exprs = {
        name: f"max({name})"
        for aggregates in VELOCITY_FEATURES.values()
        for name in aggregates
    }
    return (
        union_by_name(feature_dfs)
        .groupBy("transfer_id")
        .agg(*aliased_columns(**merge_exprs))
    )
