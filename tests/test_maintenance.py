"""Tests that incremental jobs match a full recompute, even after failures and replayed batches."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr

from tests.support import assert_matches_sql, assert_same_rows, local_timestamp, table
from transfer_risk.features.profiles import card_profile
from transfer_risk.features.table import build_features
from transfer_risk.functions.calendar import with_split
from transfer_risk.maintenance.card_profiles import CardProfiles
from transfer_risk.maintenance.corrections import (
    TransferLog,
    apply_corrections,
    fraud_label_delay,
    get_latest_corrections,
)
from transfer_risk.maintenance.history_state import IncrementalHistory
from transfer_risk.maintenance.restatement import RestatableFeatures
from transfer_risk.maintenance.version_history import TransferVersions
from transfer_risk.plain_sql import load_sql
from transfer_risk.sources.batch_tables import KeyedTable
from transfer_risk.sources.tables import (
    CARD_TXNS_SCHEMA,
    TRANSFER_CORRECTIONS_SCHEMA,
    TRANSFERS_SCHEMA,
    read_cards,
    read_corrections,
    read_transfers,
)


def interrupt_upserts():
    return patch.object(KeyedTable, "upsert", side_effect=InterruptedError)


def test_correction_merge_handles_out_of_order_duplicate_and_failed_batches(
    spark, awkward_bank, tmp_path
):
    corrections = read_corrections(spark, awkward_bank)
    log = TransferLog(spark, str(tmp_path))
    log.create(read_transfers(spark, awkward_bank))
    for batch_no, month in enumerate([3, 2, 1, 12, "NULL", 2]):
        log.merge(
            corrections.filter(f"month(corrected_at) <=> {month}"), f"batch-{batch_no}"
        )
    log.create(read_transfers(spark, awkward_bank))
    with pytest.raises(Exception, match="lost connection"):
        log.merge(
            corrections.withColumn(
                "correction_id", expr("bigint(raise_error('lost connection'))")
            ),
            "stopped",
        )
    assert_matches_sql(log.read(), load_sql("corrected_transfers"), awkward_bank)


def test_incremental_history_matches_full_recompute_after_failure_and_replay(
    spark, awkward_bank, tmp_path, either_size
):
    transfers = with_split(read_transfers(spark, awkward_bank))
    first_load = transfers.filter("split IN ('warmup', 'train')")
    second_load = transfers.filter("split NOT IN ('warmup', 'train')")
    history = IncrementalHistory(spark, str(tmp_path))
    history.append(first_load, 0)
    with interrupt_upserts(), pytest.raises(InterruptedError):
        history.append(second_load, 1)
    with pytest.raises(RuntimeError, match="run load-1 again"):
        history.append(second_load, 2)
    for _ in range(2):
        IncrementalHistory(spark, str(tmp_path)).append(second_load, 1)
    with pytest.raises(ValueError, match="reaches back"):
        history.append(first_load, 2)

    full_recompute_sql = f"SELECT transfer_id, COLUMNS('_prev') FROM ({load_sql('transfers_with_history')})"
    assert_matches_sql(history.read().drop("load_no"), full_recompute_sql, awkward_bank)


def test_incremental_card_profiles_match_full_recompute_after_failure_and_replay(
    spark, awkward_bank, tmp_path, either_size
):
    cards = read_cards(spark, awkward_bank).filter("event_time IS NOT NULL")
    loads = {
        "february": cards.filter("month(event_time) = 2"),
        "others": cards.filter("month(event_time) <> 2"),
    }
    profiles = CardProfiles(spark, str(tmp_path))
    profiles.upsert(loads["february"], "february")
    with interrupt_upserts(), pytest.raises(InterruptedError):
        profiles.upsert(loads["others"], "others")
    for name in ("others", "february"):
        profiles.upsert(loads[name], name)
    assert profiles.applied_loads() == ["february", "others"]
    assert_same_rows(profiles.read().drop("last_time"), card_profile(cards))


def test_restatement_writes_only_rows_affected_by_correction(spark, tmp_path):
    edges = [
        ("a", "02-02", "b"),
        ("a", "02-03", "c"),
        ("a", "02-04", "d"),
        ("e", "02-05", "c"),
        ("e", "02-06", "f"),
    ]
    rows = [
        (i, sender, local_timestamp(f"{day} 12:00"), recipient, 10.0, "RUB", 0)
        for i, (sender, day, recipient) in enumerate(edges)
    ]
    transfers = table(spark, TRANSFERS_SCHEMA, rows)
    void_correction = table(
        spark, TRANSFER_CORRECTIONS_SCHEMA, [(1, 1, None, True, *[None] * 6)]
    )
    cards = table(spark, CARD_TXNS_SCHEMA, [])

    features = RestatableFeatures(spark, str(tmp_path))
    features.create(transfers, cards)
    for batch in ("fix", "same-fix-again"):
        features.restate(transfers, cards, void_correction, batch)
        assert_same_rows(
            features.read(),
            build_features(apply_corrections(transfers, void_correction), cards),
        )
    written = spark.read.parquet(f"{tmp_path}/{features.table.layers()[-1].folder}")
    assert sorted(row.transfer_id for row in written.collect()) == [1, 2, 3]


def test_late_arriving_stale_correction_does_not_restore_voided_transfer(
    spark, tmp_path
):
    rows = [
        (i, "a", local_timestamp(f"02-0{i} 12:00"), "b", 10.0, "RUB", 0)
        for i in (1, 2, 3)
    ]
    transfers = table(spark, TRANSFERS_SCHEMA, rows)
    cards = table(spark, CARD_TXNS_SCHEMA, [])
    void_correction = table(
        spark,
        TRANSFER_CORRECTIONS_SCHEMA,
        [(1, 2, local_timestamp("03-02 00:00"), True, *[None] * 6)],
    )
    stale_correction = table(
        spark,
        TRANSFER_CORRECTIONS_SCHEMA,
        [(2, 2, local_timestamp("03-01 00:00"), False, *rows[1][1:])],
    )

    features = RestatableFeatures(spark, str(tmp_path))
    features.create(transfers, cards)
    features.restate(transfers, cards, void_correction, "void")
    features.restate(
        apply_corrections(transfers, void_correction), cards, stale_correction, "older"
    )
    assert_same_rows(
        features.read().select("transfer_id", "sender_prev_count"), [(1, 0), (3, 1)]
    )


def test_version_history_is_independent_of_batching_and_supports_as_of_reads(
    spark, awkward_bank, tmp_path, as_if_large
):
    transfers = read_transfers(spark, awkward_bank)
    corrections = read_corrections(spark, awkward_bank)
    versions = TransferVersions(spark, str(tmp_path))
    versions.create(transfers)
    for batch_no, predicate in enumerate(
        ["correction_id % 2 = 0", "correction_id % 3 = 0", "correction_id % 2 <> 0"]
    ):
        versions.apply(corrections.filter(predicate), f"batch-{batch_no}")
    assert_matches_sql(versions.history(), load_sql("transfer_versions"), awkward_bank)

    as_of_time = local_timestamp("02-15 00:00")
    issued_corrections = corrections.filter(
        col("corrected_at").isNull() | (col("corrected_at") <= as_of_time)
    )
    assert_same_rows(
        versions.as_of(as_of_time),
        apply_corrections(transfers, get_latest_corrections(issued_corrections)),
    )


def test_fraud_label_delay_distribution(spark):
    def make_transfer_values(label):
        return "a", local_timestamp("02-10 12:00"), "b", 1.0, "RUB", label

    transfers = table(
        spark,
        TRANSFERS_SCHEMA,
        [(i, *make_transfer_values(int(i == 5))) for i in range(1, 7)],
    )
    reports = [
        (1, "02-11 11:59", 1),
        (2, "02-04 12:00", 1),  # dated before its transfer
        (3, "02-13 12:00", 1),
        (3, "02-20 12:00", 1),  # only the first report counts
        (4, "02-13 23:00", 1),
        (5, "02-15 12:00", 1),  # already labeled as fraud in the transfer log
        (6, "02-15 12:00", 1),
        (6, "02-16 12:00", 0),  # fraud label retracted
    ]
    rows = [
        (correction_id, i, local_timestamp(time), False, *make_transfer_values(label))
        for correction_id, (i, time, label) in enumerate(reports)
    ]
    assert_same_rows(
        fraud_label_delay(transfers, table(spark, TRANSFER_CORRECTIONS_SCHEMA, rows)),
        [(0, 2, 0.5), (3, 2, 1.0)],
    )
