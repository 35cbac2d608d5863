"""Aggregate tables for the exploration charts, computed over the full log regardless of split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from transfer_risk.functions.aggregates import FRAUD_COUNT
from transfer_risk.functions.calendar import local_hour, local_weekday
from transfer_risk.functions.values import IS_LABELLED, is_finite, aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.ranks import top_n_rows
from transfer_risk.settings import Periods


def label_counts(transfers: DataFrame, time_zone: str = Periods.zone) -> DataFrame:
    """Count labelled and fraudulent transfers by hour and weekday, for the class and fraud rate charts.

    Transfers with a null event time form their own group.
    """
    time_cols = aliased_columns(
        event_hour=local_hour("event_time", time_zone),
        event_dayofweek=local_weekday("event_time", time_zone),
    )
    return (
        transfers.filter(IS_LABELLED)
        .groupBy(*time_cols)
        .agg(*aliased_columns(row_count="count(*)", fraud_count=FRAUD_COUNT))
    )


def class_distribution(counts: DataFrame) -> DataFrame:
    """Compute each label's row count and share of labelled rows from the output of ``label_counts``."""
    return (
        counts.agg(
            *aliased_columns(
                legitimate="sum(row_count - fraud_count)", fraud="sum(fraud_count)"
            )
        )
        .selectExpr(
            "stack(2, 0, legitimate, 1, fraud) AS (is_fraud, row_count)",
            "legitimate + fraud AS labelled",
        )
        .filter("row_count > 0")
        .selectExpr("is_fraud", "row_count", "row_count / labelled AS share")
    )


def log_amount_histogram(transfers: DataFrame, num_bins: int = 50) -> DataFrame:
    """Compute a density histogram of ln(1 + amount) for each label, including empty bins.

    Each label has its own equal-width bins from its minimum to its maximum; the last bin includes the
    maximum. A zero-width range is padded by 0.5 on each side.
    """
    log_amounts = transfers.filter(
        f"{IS_LABELLED} AND {is_finite('amount')} AND amount > -1"
    ).selectExpr("is_fraud", "log1p(amount) AS x")
    margin = "IF(min(x) = max(x), 0.5D, 0D)"
    ranges = log_amounts.groupBy("is_fraud").agg(
        *aliased_columns(
            low=f"min(x) - {margin}",
            width=f"(max(x) - min(x) + 2 * {margin}) / {num_bins}",
        )
    )
    # Safe to broadcast: there is one row per label, so at most two rows.
    binned = log_amounts.join(broadcast(ranges), "is_fraud").selectExpr(
        "*", f"int(least(floor((x - low) / width), {num_bins - 1})) AS bin_no"
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin_no")
    return (
        union_by_name([binned, all_bins])
        .groupBy("is_fraud", "low", "width", "bin_no")
        .agg(*aliased_columns(row_count="count(x)"))
        .selectExpr(
            "is_fraud",
            "bin_no",
            "low + bin_no * width AS bin_low",
            "low + (bin_no + 1) * width AS bin_high",
            "row_count",
            "row_count / (sum(row_count) OVER (PARTITION BY is_fraud) * width) AS density",
        )
    )


def fraud_rate_by_hour(counts: DataFrame) -> DataFrame:
    return _fraud_rate_by(counts, "event_hour")


def fraud_rate_by_weekday(counts: DataFrame) -> DataFrame:
    return _fraud_rate_by(counts, "event_dayofweek")


def _fraud_rate_by(counts: DataFrame, group_col: str) -> DataFrame:
    return (
        counts.filter(f"{group_col} IS NOT NULL")
        .groupBy(group_col)
        .agg(
            *aliased_columns(row_count="sum(row_count)", fraud_count="sum(fraud_count)")
        )
        .selectExpr("*", "fraud_count / row_count AS fraud_rate")
    )


def top_merchant_types(cards: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent merchant types, ranked from 1. Ties are broken by name in code point order."""
    counts = (
        cards.filter("merchant_type IS NOT NULL")
        .groupBy("merchant_type")
        .agg(*aliased_columns(txn_count="count(*)"))
    )
    return top_n_rows(counts, ["-txn_count", "merchant_type"], limit)
