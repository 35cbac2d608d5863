"""Tests for versioned outputs and batch tables, with a focus on partial failures."""

from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows, table
from transfer_risk.session import run_concurrently
from transfer_risk.sources import batch_tables
from transfer_risk.sources.batch_tables import (
    AppendTable,
    KeyedTable,
    require_tables_in_sync,
)
from transfer_risk.sources.scratch import intermediates, materialize, new_scratch_path
from transfer_risk.sources.versions import VersionedOutput, publish

SCHEMA = "key int, value string"


def test_failed_write_keeps_previous_version_as_latest(spark, tmp_path):
    publish(table(spark, SCHEMA, [(1, "first")]), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(3).selectExpr("string(raise_error('disk full')) AS value"),
            str(tmp_path),
        )
    assert_same_rows(
        spark.read.parquet(VersionedOutput(spark, str(tmp_path)).latest().path),
        [(1, "first")],
    )

    publish(table(spark, SCHEMA, [(2, "second")]), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(VersionedOutput(spark, str(tmp_path)).latest().path),
        [(2, "second")],
    )


def test_publishing_new_version_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_version = publish(table(spark, SCHEMA, [(1, "first")]), str(tmp_path))
    publish(table(spark, SCHEMA, [(2, "second")]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert_same_rows(first_version, [(1, "first")])


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    batches = [
        {1: "a", 2: "a", 3: None},
        {1: "b", 4: "b"},
        {1: None, 2: None},
        {2: "d"},
        {},
        {1: "f", 4: None},
    ]
    expected = {}
    for batch_no, changes in enumerate(batches):
        target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
        target.upsert(
            table(spark, SCHEMA, changes.items()),
            f"b{batch_no}",
            remove_where="value IS NULL",
        )
        assert_same_rows(target.read(without=f"b{batch_no}"), expected.items())
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert_same_rows(target.read(), expected.items())

    target.upsert(table(spark, SCHEMA, [(1, "replayed")]), "b0")
    assert_same_rows(target.read(), expected.items())
    assert len(list(tmp_path.glob("*compacted"))) == 1


def test_append_unseen_is_idempotent_and_returns_only_new_rows(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path), SCHEMA)
    assert target.read().isEmpty()
    target.append_unseen(table(spark, SCHEMA, [(1, "a"), (1, "a")]), "first")
    for _ in range(2):
        assert_same_rows(
            target.append_unseen(table(spark, SCHEMA, [(1, "a"), (1, "b")]), "second"),
            [(1, "b")],
        )
    assert_same_rows(target.read(), [(1, "a"), (1, "b")])


def test_append_table_keeps_every_row_across_compaction(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    for batch_no in range(5):
        target.append(table(spark, SCHEMA, [(batch_no, "a")]), f"b{batch_no}")
    assert_same_rows(target.append(table(spark, SCHEMA, []), "b0"), [(0, "a")])
    assert_same_rows(
        target.read(without="b4"), [(batch_no, "a") for batch_no in range(4)]
    )
    assert (
        target.read().count() == 5
        and len({Path(file).parent for file in target.read().inputFiles()}) == 2
    )


def test_minor_compaction_preserves_base_layer_and_tombstones(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    batches = [
        {1: "a", 2: "a", 3: "a"},
        {4: "b"},
        {5: "c"},
        {4: None},
        {1: None, 2: None, 3: "e"},
        {2: "f", 6: "f"},
    ]
    batches += [{6: None}, {1: "h"}, {}]
    expected, base_layers = {}, []
    for batch_no, changes in enumerate(batches):
        with patch.object(batch_tables, "BUCKET_BYTES", 500):
            target.upsert(
                table(spark, SCHEMA, changes.items()),
                f"b{batch_no}",
                remove_where="value IS NULL",
            )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert_same_rows(target.read(), expected.items())
        pruned_df = target.read_for(table(spark, SCHEMA, [(1, "x"), (2, "x")])).filter(
            "key <= 2"
        )
        assert_same_rows(
            pruned_df, [(key, value) for key, value in expected.items() if key <= 2]
        )
        base_layers.append(target.layers()[0])
    assert base_layers[4] == base_layers[7] != base_layers[8]


def test_live_layer_count_grows_logarithmically_with_batch_count(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path), SCHEMA, compact_every=1)
    for batch_no in range(9):
        target.append(table(spark, SCHEMA, [(batch_no, "a")]), f"b{batch_no}")
        assert len(target.layers()) == batch_no.bit_count() + 1
    assert_same_rows(target.read(), [(batch_no, "a") for batch_no in range(9)])
    assert target.batches() == [f"b{batch_no}" for batch_no in range(9)]


@pytest.mark.parametrize("keyed", [True, False])
def test_read_for_small_batch_prunes_unrelated_buckets(spark, tmp_path, keyed):
    if keyed:
        target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    else:
        target = AppendTable(
            spark, str(tmp_path), SCHEMA, compact_every=1, bucket_by=["key"]
        )
    write = target.upsert if keyed else target.append
    write(
        table(spark, SCHEMA, [(key, "old") for key in range(2000)]).coalesce(1),
        "history",
    )
    with patch.object(batch_tables, "BUCKET_BYTES", 1000):
        write(table(spark, SCHEMA, [(-1, "new")]), "today")

    pruned_df = target.read_for(table(spark, SCHEMA, [(7, "x"), (-1, "x")]))
    assert_same_rows(pruned_df.filter("key IN (7, -1)"), [(7, "old"), (-1, "new")])
    assert len([file for file in pruned_df.inputFiles() if "compacted" in file]) <= 2
    assert len(target.read().inputFiles()) > 16 and target.read().count() == 2001


def test_reopened_table_finds_live_layers_without_listing_old_batches(spark, tmp_path):
    for batch_no in range(7):
        target = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=3)
        with patch.object(batch_tables, "list_names", side_effect=AssertionError):
            require_tables_in_sync([target], f"b{batch_no}")
            target.upsert(table(spark, SCHEMA, [(1, str(batch_no))]), f"b{batch_no}")
            assert target.has("b0") and not target.has("b7")
    assert [layer.label for layer in target.layers()] == ["_compacted", "b6"]
    assert target.batches() == [f"b{batch_no}" for batch_no in range(7)]


def test_partially_applied_batch_blocks_next_batch(spark, tmp_path):
    tables = [AppendTable(spark, f"{tmp_path}/{name}", SCHEMA) for name in "ab"]
    tables[0].append(table(spark, SCHEMA, []), "monday")
    require_tables_in_sync(tables, "monday")
    with pytest.raises(RuntimeError, match="run monday again"):
        require_tables_in_sync(tables, "tuesday")


def test_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            table(spark, SCHEMA, []), "../elsewhere"
        )


def test_intermediates_context_deletes_only_files_created_in_scope(spark):
    def exists_on_disk(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with intermediates():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(session, "job").startswith("hdfs:///shared/job-")

    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "job")
    session.sparkContext.master = "local[2]"
    assert Path(new_scratch_path(session, "job")).parent.is_dir()
