"""Account history state persisted between transfer loads, so earlier loads are never rescanned."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from transfer_risk.features.history import (
    LOG_ORDER,
    filter_dated_transfers,
    history_feature_exprs,
    plan_history_slicings,
    running_total_measures,
    totals_to_features,
)
from transfer_risk.features.roles import (
    BOTH_PARTIES_NOT_NULL,
    UNPIVOT_PARTIES,
    ROLES,
    Role,
)
from transfer_risk.features.table import FEATURE_TYPES
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.running import (
    agg_preceding,
    with_sliced_running_aggregates,
)
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import SLICE, materialize_hot_key_rows
from transfer_risk.session import run_concurrently
from transfer_risk.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    require_tables_in_sync,
)
from transfer_risk.sources.scratch import intermediates

ACCOUNT_KEYS = ["account_id", "party_role"]
ACCOUNT_SCHEMA = """account_id string, party_role string, transfer_count bigint, amount_sum double,
                    unique_counterparties bigint, last_time timestamp"""

_TOTALS_WITH_CARRIED = {
    "past_count": "past_count + coalesce(carried.transfer_count, 0)",
    "past_amount": "past_amount + coalesce(carried.amount_sum, 0D)",
    "past_time": "greatest(past_time, carried.last_time)",
    "past_counterparties": "past_counterparties + coalesce(carried.unique_counterparties, 0)",
}


class HistoryState:
    """Totals per account and role, plus the sender-recipient pairs needed for exact distinct counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.accounts = KeyedTable(
            spark, f"{path}/accounts", ACCOUNT_SCHEMA, ACCOUNT_KEYS
        )
        pair_keys = ["user_id", "recipient_id"]
        self.pairs = AppendTable(
            spark,
            f"{path}/pairs",
            "user_id string, recipient_id string",
            bucket_by=pair_keys,
        )

    def absorb(self, transfers: DataFrame, batch_id: str) -> None:
        """Merge timestamped ``transfers`` into the state, in any event-time order, upserting only affected accounts."""
        batch_df = filter_dated_transfers(transfers)
        new_pairs = self.pairs.append_unseen(
            batch_df.filter(BOTH_PARTIES_NOT_NULL), batch_id
        )
        activity = batch_df.selectExpr(
            UNPIVOT_PARTIES,
            "1L AS transfer_count",
            "amount AS amount_sum",
            "event_time AS last_time",
            "true AS touched",
        )
        partial_totals = [
            activity,
            new_pairs.selectExpr(UNPIVOT_PARTIES, "1L AS unique_counterparties"),
            self.accounts.read_for(activity, without=batch_id),
        ]
        agg_exprs = aliased_columns(
            transfer_count="sum(transfer_count)",
            amount_sum="coalesce(sum(amount_sum), 0D)",
            unique_counterparties="coalesce(sum(unique_counterparties), 0)",
            last_time="max(last_time)",
            touched="any(touched)",
        )
        updated_df = (
            union_by_name(partial_totals)
            .groupBy(*ACCOUNT_KEYS)
            .agg(*agg_exprs)
            .filter("touched AND account_id IS NOT NULL")
        )
        self.accounts.upsert(updated_df, batch_id)

    def with_history(
        self,
        transfers: DataFrame,
        batch_id: str,
        order_by: Sequence[str],
        attached: Mapping[Role, DataFrame] | None = None,
    ) -> DataFrame:
        """Add history features for both roles to the timestamped ``transfers``.

        History covers all other batches, then this batch's preceding rows by ``order_by``. Each role's
        ``attached`` lookup table, with one row per account, is joined in the same shuffle as that role's history.
        """
        batch_df = filter_dated_transfers(transfers)
        known_pairs = self.pairs.read_for(batch_df, without=batch_id).selectExpr(
            "*", "true AS known"
        )
        accounts = materialize_if_large(
            self.accounts.read_for(
                batch_df.selectExpr(UNPIVOT_PARTIES), without=batch_id
            )
        )
        new_counterparty_exprs = [
            f"IF(known, NULL, {role.counterparty}) AS {role.name}_stranger"
            for role in ROLES
        ]
        df = lookup_join(
            batch_df, known_pairs, self.pairs.columns, ["transfer_id"]
        ).selectExpr(*batch_df.columns, *new_counterparty_exprs)
        slicings = plan_history_slicings(batch_df, ROLES, order_by)
        hot_key_rows = materialize_hot_key_rows(df, *slicings)
        for role, slicing in zip(ROLES, slicings):
            measures = {
                **running_total_measures(role),
                "past_counterparties": agg_preceding(
                    "count_distinct", f"{role.name}_stranger"
                ),
            }
            prior_totals = accounts.filter(f"party_role = '{role.name}'").selectExpr(
                f"account_id AS {role.account}",
                "struct(* EXCEPT (account_id, party_role)) AS carried",
            )
            df = (
                with_sliced_running_aggregates(df, hot_key_rows, slicing, measures)
                .join(slicing.replicate(prior_totals), slicing.partition, "left")
                .withColumns(
                    {name: expr(sql) for name, sql in _TOTALS_WITH_CARRIED.items()}
                )
                .drop("carried", f"{role.name}_stranger")
                .transform(totals_to_features, role)
            )
            if attached:
                df = df.join(
                    slicing.replicate(attached[role]), slicing.partition, "left"
                )
            df = df.drop(SLICE)
        return df


class IncrementalHistory:
    """An incrementally loaded history feature table that matches a full recompute over the whole log.

    Every event in a load must be strictly later than all events in earlier loads.
    """

    def __init__(self, spark: SparkSession, path: str):
        history_cols = {name for role in ROLES for name in history_feature_exprs(role)}
        feature_fields = ", ".join(
            f"{name} {data_type}"
            for name, data_type in FEATURE_TYPES.items()
            if name in history_cols
        )
        self.rows = AppendTable(
            spark,
            f"{path}/history",
            f"transfer_id bigint, load_no int, {feature_fields}",
        )
        self.state = HistoryState(spark, f"{path}/state")

    @intermediates()
    def append(self, transfers: DataFrame, load_no: int) -> None:
        """Append one load idempotently. A rerun, including after a partial failure, writes only what is missing."""
        batch_id = f"load-{load_no}"
        tables = [self.rows, self.state.accounts, self.state.pairs]
        if all(table.has(batch_id) for table in tables):
            return
        require_tables_in_sync(tables, batch_id)
        self._require_later_than_state(transfers, batch_id)

        def append_features() -> None:
            features_df = self.state.with_history(transfers, batch_id, LOG_ORDER)
            self.rows.append(
                features_df.selectExpr("*", f"{load_no} AS load_no"), batch_id
            )

        run_concurrently(
            transfers.sparkSession,
            append_features,
            lambda: self.state.absorb(transfers, batch_id),
        )

    def read(self) -> DataFrame:
        return self.rows.read()

    def _require_later_than_state(self, transfers: DataFrame, batch_id: str) -> None:
        timestamps = union_by_name(
            [
                transfers.select("event_time"),
                self.state.accounts.read(without=batch_id).select("last_time"),
            ]
        )
        if timestamps.selectExpr("min(event_time) <= max(last_time)").first()[0]:
            raise ValueError(
                f"{batch_id} reaches back into an earlier load, whose stored history it would change"
            )
