"""Summary statistics for the logs and for the training, validation and test splits."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from transfer_risk.functions.aggregates import FRAUD_COUNT, FRAUD_RATE
from transfer_risk.functions.calendar import MODELLED_SPLITS
from transfer_risk.functions.values import (
    IS_LABELLED,
    aliased_columns,
    with_finite_amount,
)
from transfer_risk.operators.ranks import exact_median
from transfer_risk.session import run_concurrently

# Names and SQL types of the overview statistics, in report order.
OVERVIEW_TYPES = {
    "p2p_rows": "bigint",
    "trans_rows": "bigint",
    "fraud_count": "bigint",
    "fraud_rate": "double",
    "unique_senders": "bigint",
    "unique_recipients": "bigint",
    "mean_amount": "double",
    "median_amount": "double",
    "fraud_mean_amount": "double",
    "nonfraud_mean_amount": "double",
}


def overview(transfers: DataFrame, cards: DataFrame) -> dict[str, Any]:
    """Compute row counts for both logs and fraud, account and amount statistics for transfers. All are exact."""
    transfers = with_finite_amount(transfers)
    totals = transfers.agg(
        *aliased_columns(
            p2p_rows="count(*)",
            fraud_count=FRAUD_COUNT,
            fraud_rate=FRAUD_RATE,
            unique_senders="count(DISTINCT user_id)",
            unique_recipients="count(DISTINCT recipient_id)",
            mean_amount="avg(amount)",
            fraud_mean_amount="avg(IF(is_fraud = 1, amount, NULL))",
            nonfraud_mean_amount="avg(IF(is_fraud = 0, amount, NULL))",
        )
    )
    stats, median, card_row_count = run_concurrently(
        transfers.sparkSession,
        lambda: totals.first().asDict(),
        lambda: exact_median(transfers, [], "amount", "median").first().median,
        cards.count,
    )
    stats.update(median_amount=median, trans_rows=card_row_count)
    return {name: stats[name] for name in OVERVIEW_TYPES}


def split_summary(df: DataFrame) -> DataFrame:
    """Compute the row count, fraud count and fraud rate of each modelled ``split``, including empty splits."""

    def split_summary_expr(split: str) -> str:
        fraud_count_expr = f"count_if(split = '{split}' AND is_fraud = 1)"
        return f"""struct('{split}' AS split, count_if(split = '{split}') AS row_count, {fraud_count_expr} AS fraud_count,
                          try_divide({fraud_count_expr}, count_if(split = '{split}' AND {IS_LABELLED})) AS fraud_rate)"""

    summaries = df.agg(
        *aliased_columns(
            splits=f"array({', '.join(map(split_summary_expr, MODELLED_SPLITS))})"
        )
    )
    return summaries.selectExpr("inline(splits)")
