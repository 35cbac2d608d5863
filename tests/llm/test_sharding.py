from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import assert_result, make_documents_df, with_edge_case_rows
from tests.support import physical_plan, collect_rows, settings
from transfer_risk.llm.queries import shard_places
from transfer_risk.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1025])
def test_permutation_is_one_to_one_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = collect_rows(
        permuted_df.withColumn("back", permutation.backward(col("position")))
    )
    assert sorted(position for _, position, _ in rows) == list(range(size))
    assert all(row_id == restored_id for row_id, _, restored_id in rows)


def test_permutation_supports_sizes_beyond_32_bits(spark):
    permutation = FeistelPermutation(10**12 + 1)
    permuted_df = spark.range(200).withColumn(
        "position", permutation.forward(col("id"))
    )
    rows = collect_rows(
        permuted_df.withColumn("back", permutation.backward(col("position")))
    )
    assert all(
        row_id == restored_id and position <= 10**12
        for row_id, position, restored_id in rows
    )
    assert max(position for _, position, _ in rows) > 9 * 10**11


def test_edge_case_rows_get_unique_shard_slots(spark):
    rows = with_edge_case_rows(["x"] * 40) + [(7, "x")] * 60
    sharded_df = assign_shards(
        make_documents_df(spark, rows).withColumn("Shard", lit("old")),
        ["doc_id", "text"],
        shards=7,
    )
    assert_result(sharded_df, "doc_id text", rows)
    assert_result(
        sharded_df, "slot shard", [divmod(position, 7) for position in range(len(rows))]
    )
    ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert_result(sharded_df, "row_number doc_id", enumerate(ids))


def test_order_depends_on_seed_not_partitioning(spark):
    def get_slots(df, seed):
        return [
            row[0]
            for row in collect_rows(
                assign_shards(df, ["id"], 1, seed).orderBy("id").select("slot")
            )
        ]

    baseline = get_slots(spark.range(2000), seed=1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_slots(spark.range(2000).repartition(5), seed=1) == baseline
    assert (
        np.abs(
            np.corrcoef([range(2000), baseline, get_slots(spark.range(2000), seed=2)])
            - np.eye(3)
        ).max()
        < 0.1
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), ["id"], shards=3), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(34))


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), ["doc_id"]).collect() == []


def test_balances_documents_across_16_shards_without_python_udfs(spark, small_bank):
    sharded_df = shard_places(spark, small_bank)
    sizes = Counter(row.shard for row in sharded_df.collect())
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert "Python" not in physical_plan(
        sharded_df
    ) and "SinglePartition" not in physical_plan(sharded_df)
