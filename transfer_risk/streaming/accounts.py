"""Streaming jobs that maintain account history for lookups and use it to score each transfer on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.features.profiles import card_profile, filter_warmup_rows
from transfer_risk.features.roles import ROLES
from transfer_risk.features.table import finalize_features, profile_feature_names
from transfer_risk.maintenance.history_state import HistoryState
from transfer_risk.models.linear import LinearModel
from transfer_risk.operators.joins import prefilter_for_join
from transfer_risk.session import run_concurrently, records_to_df
from transfer_risk.settings import Periods
from transfer_risk.sources.batch_tables import AppendTable
from transfer_risk.sources.scratch import materialize, materialize_with_metrics
from transfer_risk.streaming.job import StreamingJob

ARRIVAL_ORDER = ("transfer_id",)


class AccountState(StreamingJob):
    """Maintains each account's sender and recipient aggregates. Transfers may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.state = HistoryState(spark, f"{path}/state")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.state.absorb(materialize(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.state.accounts.read().selectExpr(
            "account_id",
            "party_role",
            "transfer_count",
            "amount_sum",
            "amount_sum / transfer_count AS amount_mean",
            "unique_counterparties",
            "last_time",
        )


class TransferScorer(StreamingJob):
    """Scores each modelled transfer once, using only the history that arrived before it.

    The stream must deliver transfers in increasing ``transfer_id`` order; an out-of-order batch raises an error.
    History follows that order rather than event time, so the hours since the previous transfer are negative
    for a late transfer. Card profiles are saved when the job is first created and reused after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: LinearModel,
        cards: DataFrame,
        periods: Periods = Periods(),
    ):
        super().__init__(spark, path)
        self.model, self.periods = model, periods
        self.state = HistoryState(spark, f"{path}/state")
        counts_ddl = (
            "transfer_id bigint, sender_prev_count bigint, recipient_prev_count bigint"
        )
        self.scores = AppendTable(
            spark,
            f"{path}/scores",
            f"{counts_ddl}, log_odds double, score double, flagged int",
        )
        self.last_ids = AppendTable(spark, f"{path}/last_ids", "transfer_id bigint")

        profile_table = AppendTable(
            spark, f"{path}/card_profile", card_profile(cards.limit(0)).schema.toDDL()
        )
        if not profile_table.has("frozen"):
            profile_table.append(
                card_profile(filter_warmup_rows(cards, periods)), "frozen"
            )
        self.profile = profile_table.read()

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        transfers_df, min_id, max_id = materialize_with_metrics(
            batch_df, "min(transfer_id)", "max(transfer_id)"
        )
        if (
            min_id is not None
            and not self.last_ids.read(without=batch_id)
            .filter(f"transfer_id >= {min_id}")
            .isEmpty()
        ):
            raise ValueError(
                f"{batch_id} holds transfer {min_id}, which should have come before some already scored"
            )
        max_id_df = records_to_df(
            self.spark, [{"transfer_id": max_id}], self.last_ids.schema
        )
        run_concurrently(
            self.spark,
            lambda: self._score(transfers_df, batch_id),
            lambda: self.state.absorb(transfers_df, batch_id),
            lambda: self.last_ids.append(max_id_df, batch_id),
        )

    def _score(self, transfers_df: DataFrame, batch_id: str) -> None:
        profiles_by_role = {
            role: prefilter_for_join(
                self.profile.toDF(role.account, *profile_feature_names(role)),
                transfers_df,
                [role.account],
            )
            for role in ROLES
        }
        enriched_df = self.state.with_history(
            transfers_df, batch_id, ARRIVAL_ORDER, attached=profiles_by_role
        )
        self.scores.append(
            self.model.score(finalize_features(enriched_df, self.periods)), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()
