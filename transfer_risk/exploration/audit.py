"""Data quality checks for the logs used to train models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.calendar import HOUR
from transfer_risk.functions.values import IS_LABELLED, finite_or_null, aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.running import agg_preceding, with_running_aggregates
from transfer_risk.operators.sizes import estimate_num_partitions
from transfer_risk.operators.slicing import Slicing

COMMON_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_time": "event_time IS NULL",
    "missing_amount": f"{finite_or_null('amount')} IS NULL",
    "non_positive_amount": f"{finite_or_null('amount')} <= 0",
}
TRANSFER_CHECKS = {
    **COMMON_CHECKS,
    "null_recipient": "recipient_id IS NULL",
    "self_transfer": "user_id = recipient_id",
    "bad_label": f"({IS_LABELLED}) IS NOT TRUE",
}
CARD_CHECKS = {
    **COMMON_CHECKS,
    "null_merchant": "merchant_id IS NULL OR merchant_type IS NULL",
    "null_outcome": "transaction_successful IS NULL",
}


def audit_logs(
    transfers: DataFrame, cards: DataFrame, allowed_delay: int = HOUR
) -> DataFrame:
    """Count failing rows per log and check. A row can fail several checks."""
    return union_by_name(
        [
            _run_row_checks(
                transfers.drop("transfer_id"), "transfers", TRANSFER_CHECKS
            ),
            _check_late_arrivals(transfers, allowed_delay),
            _run_row_checks(cards, "cards", CARD_CHECKS),
        ]
    )


def _run_row_checks(df: DataFrame, log_name: str, checks: dict[str, str]) -> DataFrame:
    """Run checks on distinct rows weighted by occurrence count, so the same shuffle also counts duplicates."""
    count_exprs = {
        name: f"sum(IF({condition}, copies, 0))" for name, condition in checks.items()
    }
    count_exprs["repeated"] = "sum(copies - 1)"
    map_entries = ", ".join(
        f"'{name}', coalesce({expr}, 0)" for name, expr in count_exprs.items()
    )
    return (
        _deduplicate_with_counts(df)
        .agg(
            *aliased_columns(
                findings=f"map({map_entries})", total_rows="coalesce(sum(copies), 0)"
            )
        )
        .selectExpr(
            f"'{log_name}' AS log_name",
            "explode(findings) AS (check_name, bad_rows)",
            "total_rows",
        )
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory for little gain.
    Only heavily duplicated rows are pre-aggregated; the rest are grouped in partitions of bounded size.
    """
    hashed = df.selectExpr("*", "hash(*) AS row_hash")
    pre_aggregated = Slicing.plan(hashed, ["row_hash"], ["row_hash"]).fold_copies(
        hashed
    )
    repartitioned = pre_aggregated.repartition(estimate_num_partitions(df), "row_hash")
    return repartitioned.groupBy(*hashed.columns).agg(
        *aliased_columns(copies="sum(copies)")
    )


def _check_late_arrivals(transfers: DataFrame, allowed_delay: int) -> DataFrame:
    """Count transfers more than ``allowed_delay`` microseconds behind the latest event time seen so far."""
    arrivals = transfers.selectExpr("transfer_id", "unix_micros(event_time) AS micros")
    with_max_event_time = with_running_aggregates(
        arrivals,
        Slicing.plan(arrivals, [], ["transfer_id"]),
        newest=agg_preceding("max", "micros"),
    )
    return with_max_event_time.agg(
        *aliased_columns(
            log_name="'transfers'",
            check_name="'late'",
            bad_rows=f"count_if(newest - micros > {allowed_delay})",
            total_rows="count(*)",
        )
    )
