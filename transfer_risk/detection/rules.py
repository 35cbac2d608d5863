"""Fraud detection rules that do not require a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.history import (
    filter_dated_transfers,
    plan_history_slicings,
    with_history,
)
from transfer_risk.features.roles import SENDER
from transfer_risk.features.table import amount_ratio
from transfer_risk.functions.calendar import HOUR, SECOND, after_warmup, in_warmup
from transfer_risk.functions.values import double, is_finite, aliased_columns
from transfer_risk.operators.joins import as_of_join, lookup_join
from transfer_risk.operators.ranks import top_n_rows
from transfer_risk.operators.slicing import materialize_hot_key_rows
from transfer_risk.settings import Periods


def find_largest_relative_transfers(
    transfers: DataFrame, limit: int = 100, periods: Periods = Periods()
) -> DataFrame:
    """Return the largest post-warm-up transfers relative to the sender's historical mean amount.

    Ties are broken by ascending ``transfer_id``.
    """
    valid_transfers = filter_dated_transfers(transfers).filter("user_id IS NOT NULL")
    (slicing,) = plan_history_slicings(valid_transfers, [SENDER])
    ratios = (
        with_history(
            valid_transfers,
            materialize_hot_key_rows(valid_transfers, slicing),
            SENDER,
            slicing,
        )
        .selectExpr("*", f"{amount_ratio(SENDER)} AS amount_to_sender_mean_ratio")
        .filter(f"{after_warmup(periods)} AND amount_to_sender_mean_ratio IS NOT NULL")
    )
    return top_n_rows(
        ratios, ["-amount_to_sender_mean_ratio", "transfer_id"], limit
    ).selectExpr(
        "transfer_id",
        "rank_no",
        "user_id",
        "amount",
        "sender_prev_count",
        "sender_prev_amount_mean",
        "amount_to_sender_mean_ratio",
    )


def find_unusual_card_payments(
    cards: DataFrame,
    min_z_score: float = 3.0,
    min_baseline_rows: int = 5,
    periods: Periods = Periods(),
) -> DataFrame:
    """Return post-warm-up payments whose z-score against the cardholder's warm-up baseline exceeds ``min_z_score``.

    Cardholders with too few warm-up rows or a constant warm-up amount have no baseline and are excluded.
    """
    payments = cards.filter(
        f"user_id IS NOT NULL AND {is_finite('amount')}"
    ).selectExpr("user_id", "event_time", "merchant_id", "amount")
    baselines = (
        payments.filter(in_warmup(periods))
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                baseline_rows="count(*)",
                mean="avg(amount)",
                deviation="stddev_samp(amount)",
                varies="min(amount) < max(amount)",
            )
        )
        .filter(f"baseline_rows >= {min_baseline_rows} AND varies")
    )
    # Duplicate rows can only be distinguished by their input partition ID.
    post_warmup_payments = payments.filter(after_warmup(periods)).selectExpr(
        "*", "spark_partition_id() AS source"
    )
    return (
        lookup_join(
            post_warmup_payments,
            baselines,
            ["user_id"],
            ["event_time", "source"],
            "inner",
        )
        .selectExpr(
            *payments.columns,
            "baseline_rows",
            "try_divide(amount - mean, deviation) AS z_score",
        )
        .filter(f"z_score > {double(min_z_score)} AND NOT isnan(z_score)")
    )


def find_pass_through_transfers(
    transfers: DataFrame, max_gap_micros: int = HOUR, min_ratio: float = 0.8
) -> DataFrame:
    """Return transfers that forward most of the sender's latest incoming transfer within ``max_gap_micros``.

    Only transfers between different accounts, with a timestamp and a finite positive amount, are considered.
    """
    valid_transfers = transfers.filter(
        f"event_time IS NOT NULL AND user_id <> recipient_id AND amount > 0 AND {is_finite('amount')}"
    )
    outgoing, incoming = (
        valid_transfers.selectExpr(
            f"{account_col} AS account_id",
            "unix_micros(event_time) AS micros",
            "transfer_id",
            "amount",
        )
        for account_col in ("user_id", "recipient_id")
    )
    return (
        as_of_join(outgoing, incoming, ["account_id"], "micros", "transfer_id")
        .filter(f"micros - matched.micros <= {max_gap_micros}")
        .selectExpr(
            "transfer_id AS out_transfer_id",
            "matched.transfer_id AS in_transfer_id",
            "account_id",
            f"(micros - matched.micros) / {SECOND} AS gap_seconds",
            "amount / matched.amount AS amount_ratio",
        )
        .filter(f"amount_ratio BETWEEN {double(min_ratio)} AND 1")
    )
