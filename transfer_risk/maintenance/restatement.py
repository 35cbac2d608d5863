"""Incrementally update a stored feature table after corrections, without a full rebuild.

A correction affects its own row and the later history of its old and new sender and recipient. Each
role's features are recomputed only for those accounts; the other role's stored features are reused. When
corrections affect much of the log, reading stored features costs more than recomputing them, so both roles
are recomputed. In both cases, only the affected rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from transfer_risk.features.history import filter_dated_transfers
from transfer_risk.features.roles import UNPIVOT_PARTIES, ROLES
from transfer_risk.features.table import (
    SCHEMA,
    build_features,
    finalize_features,
    party_feature_names,
    with_party_features,
)
from transfer_risk.functions.calendar import after_warmup
from transfer_risk.maintenance.corrections import (
    apply_corrections,
    drop_superseded_corrections,
    split_by_correction_bitmap,
    get_latest_corrections,
)
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import is_small, materialize_if_large
from transfer_risk.settings import Periods
from transfer_risk.sources.batch_tables import KeyedTable, require_tables_in_sync
from transfer_risk.sources.scratch import intermediates, materialize

# The maximum fraction of changed parties for reusing stored features, and the sample size used to estimate it.
MAX_INCREMENTAL_FRACTION = 0.25
FRACTION_SAMPLE_ROWS = 2000

_IS_AFFECTED = "event_time >= least(sender_changed, recipient_changed)"


class RestatableFeatures:
    """A stored feature table that can be restated when the transfer log is corrected."""

    def __init__(self, spark: SparkSession, path: str, periods: Periods = Periods()):
        self.table = KeyedTable(spark, path, SCHEMA, ["transfer_id"])
        applied_schema = (
            "transfer_id bigint, corrected_at timestamp, correction_id bigint"
        )
        self.applied = KeyedTable(
            spark, f"{path}/applied", applied_schema, ["transfer_id"]
        )
        self.periods = periods

    def create(self, transfers: DataFrame, cards: DataFrame) -> None:
        self.applied.upsert(self.applied.read(), "original")
        self.table.upsert(build_features(transfers, cards, self.periods), "original")

    def read(self) -> DataFrame:
        return self.table.read()

    @intermediates()
    def restate(
        self,
        transfers: DataFrame,
        cards: DataFrame,
        corrections: DataFrame,
        batch_id: str,
    ) -> None:
        """Insert, update and delete the rows that change when ``corrections`` are applied to ``transfers``.

        ``transfers`` is the log that the table currently reflects. A correction is ignored if an earlier
        batch already applied a newer one, including a void.
        """
        if self.table.has(batch_id):
            return
        require_tables_in_sync([self.applied, self.table], batch_id)
        applied = self.applied.read_for(corrections, without=batch_id)
        latest_corrections = materialize_if_large(
            drop_superseded_corrections(
                get_latest_corrections(corrections), applied, again=True
            )
        )
        self.applied.upsert(latest_corrections, batch_id)
        uncorrected, candidates = split_by_correction_bitmap(
            transfers, latest_corrections
        )
        corrected = materialize_if_large(
            apply_corrections(candidates, latest_corrections)
        )
        replaced = candidates.join(latest_corrections, "transfer_id", "left_semi")
        old_and_new = union_by_name(
            [replaced, latest_corrections.filter("is_void IS NOT TRUE")]
        )
        changes = materialize_if_large(
            old_and_new.select("user_id", "recipient_id", "event_time")
        )
        recompute = (
            self._recompute_both_roles
            if _affects_many_transfers(changes, transfers)
            else self._recompute_changed_roles
        )
        restated = recompute(
            filter_dated_transfers(
                uncorrected.select(corrected.columns).union(corrected)
            ),
            cards,
            changes,
        )
        deleted_ids = latest_corrections.filter(
            f"is_void OR ({after_warmup(self.periods)}) IS NOT TRUE"
        ).selectExpr("transfer_id")
        self.table.upsert(
            union_by_name([finalize_features(restated, self.periods), deleted_ids]),
            batch_id,
            remove_where="split IS NULL",
        )

    def _recompute_both_roles(
        self, transfers: DataFrame, cards: DataFrame, changes: DataFrame
    ) -> DataFrame:
        first_changes_by_role = {
            role: changes.groupBy(role.account).agg(
                F.min("event_time").alias(f"{role.name}_changed")
            )
            for role in ROLES
        }
        features = with_party_features(
            transfers, cards, self.periods, attached=first_changes_by_role
        )
        # Always keep transfers where both parties are null: changes are tracked by account, so theirs go undetected.
        return features.filter(
            f"{_IS_AFFECTED} OR (user_id IS NULL AND recipient_id IS NULL)"
        )

    def _recompute_changed_roles(
        self, transfers: DataFrame, cards: DataFrame, changes: DataFrame
    ) -> DataFrame:
        affected = materialize(_transfers_of_affected_accounts(transfers, changes))
        needs_restatement = f"{_IS_AFFECTED} AND {after_warmup(self.periods)}"

        # An unaffected party's history is incomplete in this subset, but its stored features are still valid.
        one_party_affected = affected.filter(needs_restatement).filter(
            "sender_changed IS NULL OR recipient_changed IS NULL"
        )
        stored = self.table.read().join(one_party_affected, "transfer_id", "left_semi")
        merged_columns = {
            name: expr(f"IF({role.name}_changed IS NULL, stored.{name}, {name})")
            for role in ROLES
            for name in party_feature_names(role)
        }
        return (
            with_party_features(affected, cards, self.periods)
            .filter(needs_restatement)
            .join(
                stored.selectExpr(
                    "transfer_id", f"struct({', '.join(merged_columns)}) AS stored"
                ),
                "transfer_id",
                "left",
            )
            .withColumns(merged_columns)
        )


def _affects_many_transfers(changes: DataFrame, transfers: DataFrame) -> bool:
    """Estimate whether many transfers have a changed party. Sampling affects only the plan, not the result."""
    if is_small(transfers):
        return False
    sample = transfers.sample(
        fraction=FRACTION_SAMPLE_ROWS / max(transfers.count(), FRACTION_SAMPLE_ROWS),
        seed=0,
    )
    changed_parties = changes.selectExpr(UNPIVOT_PARTIES, "true AS changed").distinct()
    sampled_parties = sample.selectExpr(UNPIVOT_PARTIES).join(
        changed_parties, ["party_role", "account_id"], "left"
    )
    return sampled_parties.selectExpr(
        f"count(changed) > {MAX_INCREMENTAL_FRACTION} * count(*)"
    ).first()[0]


def _transfers_of_affected_accounts(
    corrected: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the corrected transfers of parties whose history changed, with the earliest change time per role."""
    # Wrap the join key in a struct to make it null-safe: a null party's corrected transfers need new, null features.
    party_key_exprs = {role: f"struct({role.account}) AS {role.name}" for role in ROLES}
    joined = keyed_transfers = corrected.selectExpr("*", *party_key_exprs.values())
    for role, key_expr in party_key_exprs.items():
        first_changes = changes.groupBy(expr(key_expr)).agg(
            F.min("event_time").alias(f"{role.name}_changed")
        )
        joined = lookup_join(
            joined,
            first_changes,
            [role.name],
            ["transfer_id"],
            sample_from=keyed_transfers,
        )
    return joined.filter(
        "sender_changed IS NOT NULL OR recipient_changed IS NOT NULL"
    ).drop("sender", "recipient")
