"""Check that large-data plans materialize and shuffle only what they need. All accounts and payments are synthetic."""

from contextlib import contextmanager
from datetime import timedelta
from unittest.mock import patch

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    local_timestamp,
    physical_plan,
    settings,
    table,
)
from transfer_risk.exploration.audit import audit_logs
from transfer_risk.features.table import build_features
from transfer_risk.graph.communities import detect_communities
from transfer_risk.graph.flows import find_circular_flows
from transfer_risk.graph.lookalikes import find_similar_accounts
from transfer_risk.maintenance.corrections import apply_corrections
from transfer_risk.maintenance.restatement import RestatableFeatures
from transfer_risk.models.card_anomalies import score_card_anomalies
from transfer_risk.operators.sizes import estimate_num_partitions
from transfer_risk.sources.files import store
from transfer_risk.sources.tables import (
    CARD_TXNS_SCHEMA,
    TRANSFER_CORRECTIONS_SCHEMA,
    TRANSFERS_SCHEMA,
)
from transfer_risk.streaming.bursts import SenderBursts
from transfer_risk.streaming.declines import DeclinesBeforeTransfer
from transfer_risk.streaming.fan_in import RecipientFanIn


@contextmanager
def stored_steps():
    """Capture each intermediate result materialized inside the block as an Arrow table."""
    intermediates = []

    def store_and_capture(df, path):
        stored_df = store(df, path)
        intermediates.append(stored_df.toArrow())
        return stored_df

    with patch("transfer_risk.sources.scratch.store", store_and_capture):
        yield intermediates


def count_rows_with_text(intermediates):
    return sum(
        len(result) for result in intermediates if "string" in str(result.schema)
    )


def minute(offset):
    return local_timestamp("02-01 00:00") + timedelta(minutes=offset)


def transfers(spark, edges):
    """Build a transfers DataFrame from (sender, recipient, minute offset) tuples, with IDs starting at 0."""
    rows = [
        (transfer_id, sender, minute(offset), recipient, 1.0, "RUB", 0)
        for transfer_id, (sender, recipient, offset) in enumerate(edges)
    ]
    return table(spark, TRANSFERS_SCHEMA, rows).coalesce(2)


def test_label_propagation_skips_converged_accounts(spark):
    chain = [
        (f"n{i}", f"n{i + 1}", 0)
        for i in range(8)
        for _ in range(1 if i == 7 else 20 - i)
    ]
    transfers_df = transfers(
        spark, [*chain, *[(f"alone{i}", f"alone{i}", 0) for i in range(100)]]
    )
    with settings(spark, LARGE_DATA_CONF), stored_steps() as intermediates:
        actual = detect_communities(transfers_df).toArrow()
    iteration_results = [
        result for result in intermediates if "outvoted" in result.column_names
    ]
    assert (
        len(iteration_results[-1]["outvoted"].drop_null()) <= 9
        and count_rows_with_text(iteration_results) == 0
    )
    assert_same_rows(actual, detect_communities(transfers_df))


def test_materializes_profiles_only_for_high_volume_cardholders(spark, tmp_path):
    cardholders = [*[f"holder{i // 4}" for i in range(2000)], *["firm"] * 100]
    rows = [
        (
            cardholder,
            minute(97 * i),
            str(i),
            i % 7 or None,
            f"type{i % 3}",
            i % 11 * 9.0,
            "RUB",
            f"c{i * i % 5}",
            True,
        )
        for i, cardholder in enumerate(cardholders)
    ]
    cards_df = store(
        table(spark, CARD_TXNS_SCHEMA, rows).coalesce(2), f"{tmp_path}/cards"
    )
    with settings(spark, LARGE_DATA_CONF), stored_steps() as intermediates:
        actual = score_card_anomalies(cards_df).toArrow()
    assert max(map(len, intermediates)) <= 100
    assert_same_rows(actual, score_card_anomalies(cards_df))


def test_widespread_corrections_do_not_read_stored_features(spark, tmp_path):
    transfers_df = transfers(
        spark,
        [
            ("a", "b", 0),
            ("a", "c", 1),
            ("a", "d", 2),
            ("e", "c", 3),
            ("e", "f", 4),
            ("g", "h", 5),
        ],
    )
    correction_rows = [
        (1, 1, None, True, *[None] * 6),
        (2, 5, None, False, None, minute(6), None, 2.0, "RUB", 1),
    ]
    corrections_df = table(spark, TRANSFER_CORRECTIONS_SCHEMA, correction_rows)
    cards_df = table(spark, CARD_TXNS_SCHEMA, [])
    features = RestatableFeatures(spark, str(tmp_path))
    features.create(transfers_df, cards_df)
    with settings(spark, LARGE_DATA_CONF), patch.object(
        features.table, "read", side_effect=AssertionError
    ):
        features.restate(transfers_df, cards_df, corrections_df, "fixes")
    assert_same_rows(
        features.read(),
        build_features(apply_corrections(transfers_df, corrections_df), cards_df),
    )
    latest_layer_df = spark.read.parquet(
        f"{tmp_path}/{features.table.layers()[-1].folder}"
    )
    assert sorted(row.transfer_id for row in latest_layer_df.collect()) == [1, 2, 3, 5]


def test_transfers_without_recent_declines_are_not_recomputed(
    spark, tmp_path, as_if_large
):
    job = DeclinesBeforeTransfer(spark, str(tmp_path))
    transfers_df = transfers(spark, [(f"sender{i}", "shop", 70) for i in range(200)])
    cards_df = table(
        spark,
        CARD_TXNS_SCHEMA,
        [("sender7", minute(10), "k", 1, "Cafes", 1.0, "RUB", "RU", False)],
    )
    with stored_steps() as intermediates:
        job.apply(job.transform(transfers_df, cards_df), "first")
    assert max(map(len, intermediates)) <= 2
    assert_same_rows(job.result(), [(7, "sender7", 1, minute(10))])


def test_isolated_payments_are_not_exploded_into_windows(spark, tmp_path, as_if_large):
    job = RecipientFanIn(spark, str(tmp_path))
    job.apply(transfers(spark, [(f"sender{i}", "mule", 0) for i in range(4)]), "first")
    with stored_steps() as intermediates:
        job.apply(
            transfers(
                spark,
                [("last", "mule", 59), *[("firm", f"payee{i}", 5) for i in range(200)]],
            ),
            "second",
        )
    assert max(map(len, intermediates)) <= 7
    assert_same_rows(job.result(), [("mule", minute(0), 5, 5, 5.0)])


def test_similar_accounts_are_compared_by_numeric_key_and_returned_with_string_ids(
    spark, as_if_large
):
    edges = [(sender, f"shop{i}", 0) for sender in ("b", "a") for i in range(20)]
    with stored_steps() as intermediates:
        assert_same_rows(
            find_similar_accounts(transfers(spark, edges)),
            [("a", "b", 20, 20, 20, 1.0, 0)],
        )
    # String IDs are materialized once per edge and twice per account.
    assert count_rows_with_text(intermediates) <= len(edges) + 2 * 22


def test_materializes_string_ids_only_for_transfers_in_triangles(spark, as_if_large):
    accounts_df = spark.range(300_000).selectExpr(
        "md5(string(id)) AS account", "hash(account) AS hash"
    )
    hashes = accounts_df.toArrow().to_pandas()
    colliding_a, colliding_b = (
        hashes[hashes.duplicated("hash", keep=False)].sort_values("hash").account[:2]
    )
    cycles = [
        ("a", "b", 100),
        ("b", "c", 200),
        ("c", "a", 300),
        (colliding_a, colliding_b, 1),
        (colliding_b, "c", 2),
        ("c", colliding_a, 3),
    ]
    chain = [(f"n{i}", f"n{i + 1}", i) for i in range(300)]
    with stored_steps() as intermediates:
        flows_df = find_circular_flows(transfers(spark, [*cycles, *chain]))
        assert_same_rows(
            flows_df, [(0, 1, 2, "a", 12_000.0), (3, 4, 5, colliding_a, 120.0)]
        )
    assert count_rows_with_text(intermediates) < len(chain)


def test_isolated_transfers_skip_burst_merging(spark, tmp_path, as_if_large):
    job = SenderBursts(spark, str(tmp_path))
    job.apply(transfers(spark, [("a", "b", 0), ("a", "b", 10)]), "first")
    with stored_steps() as intermediates:
        job.apply(
            transfers(
                spark, [("a", "c", 20), *[(f"sender{i}", "b", 5) for i in range(200)]]
            ),
            "second",
        )
    assert max(map(len, intermediates)) <= 5
    assert_same_rows(job.result(), [("a", minute(0), minute(20), 3, 2, 3.0)])


def test_audit_aggregates_only_within_bounded_size_partitions(spark, either_size):
    amounts = [*[5.0] * 500, 0.0, -0.0, float("nan"), float("nan"), None, None, 7.0]
    cards_df = table(
        spark,
        CARD_TXNS_SCHEMA,
        [("a", minute(0), "k", 1, "", amount, "RUB", "RU", True) for amount in amounts],
    )
    audit_df = audit_logs(transfers(spark, [("a", "b", 0)]), cards_df)
    plan_above_first_scan = physical_plan(audit_df).partition("Scan")[0]
    assert "Aggregate" not in plan_above_first_scan.rpartition("Exchange")[2]
    assert estimate_num_partitions(spark.range(1 << 31)) == 2 * estimate_num_partitions(
        spark.range(1 << 30)
    )
    duplicate_counts_df = audit_df.where("check_name = 'repeated'").drop("check_name")
    assert_same_rows(duplicate_counts_df, [("transfers", 0, 1), ("cards", 502, 507)])
