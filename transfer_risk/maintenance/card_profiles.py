"""Per-account card profiles, updated incrementally without rescanning earlier card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.functions.values import aliased_columns, with_finite_amount
from transfer_risk.operators.joins import union_by_name
from transfer_risk.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    require_tables_in_sync,
)

# Means and rates are not additive, so store their numerators and denominators instead.
_ADDITIVE_TYPES = {
    "txns": "bigint",
    "amounts": "bigint",
    "amount_sum": "double",
    "merchants": "bigint",
    "merchant_types": "bigint",
    "outcomes": "bigint",
    "successes": "bigint",
}


class CardProfiles:
    """Per-account totals, plus the merchants and merchant types each account has used, for exact distinct counts."""

    def __init__(self, spark: SparkSession, path: str):
        additive_fields = ", ".join(
            f"{name} {data_type}" for name, data_type in _ADDITIVE_TYPES.items()
        )
        totals_schema = f"user_id string, {additive_fields}, last_time timestamp"
        self.totals = KeyedTable(spark, f"{path}/totals", totals_schema, ["user_id"])
        seen_schema = "user_id string, is_type boolean, value string"
        self.seen = AppendTable(
            spark, f"{path}/seen", seen_schema, bucket_by=["user_id", "value"]
        )

    def upsert(self, cards: DataFrame, load_id: str) -> None:
        """Merge a load's timestamped rows into the profiles. Reapplying a load is a no-op."""
        if self.totals.has(load_id):
            return
        require_tables_in_sync([self.totals, self.seen], load_id)
        valid_df = with_finite_amount(cards).filter(
            "user_id IS NOT NULL AND event_time IS NOT NULL"
        )
        unpivot_expr = "stack(2, false, string(merchant_id), true, merchant_type) AS (is_type, value)"
        merchant_values = valid_df.selectExpr("user_id", unpivot_expr)
        new_values = self.seen.append_unseen(
            merchant_values.filter("value IS NOT NULL"), load_id
        )
        partial_totals = [
            valid_df.selectExpr(
                "user_id",
                "1 AS txns",
                "int(amount IS NOT NULL) AS amounts",
                "amount AS amount_sum",
                "int(transaction_successful IS NOT NULL) AS outcomes",
                "int(transaction_successful) AS successes",
                "event_time AS last_time",
                "true AS touched",
            ),
            new_values.selectExpr(
                "user_id",
                "int(NOT is_type) AS merchants",
                "int(is_type) AS merchant_types",
            ),
            self.totals.read_for(valid_df),
        ]
        sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in _ADDITIVE_TYPES}
        agg_exprs = aliased_columns(
            **sum_exprs, last_time="max(last_time)", touched="any(touched)"
        )
        self.totals.upsert(
            union_by_name(partial_totals)
            .groupBy("user_id")
            .agg(*agg_exprs)
            .filter("touched"),
            load_id,
        )

    def applied_loads(self) -> list[str]:
        return self.totals.batches()

    def read(self) -> DataFrame:
        """Return each account's six profile metrics across all loads and its latest card transaction time."""
        return self.totals.read().selectExpr(
            "user_id",
            "txns AS trans_count",
            "try_divide(amount_sum, amounts) AS trans_amount_mean",
            "amount_sum AS trans_amount_sum",
            "merchants AS trans_unique_merchants",
            "merchant_types AS trans_unique_merchant_types",
            "try_divide(successes, outcomes) AS trans_success_rate",
            "last_time",
        )
