"""Near-duplicate clustering: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Buckets are never expanded into all pairs or truncated. Identical shingle sets are first collapsed into one
node. Each node is then compared with one hub per bucket, which resolves every bucket whose non-hub members
end up in the same component. For nodes in the unresolved buckets only, an exact prefix filter finds the
remaining cross-component candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from xxhash import xxh3_128_digest

from transfer_risk.functions.values import aliased_columns
from transfer_risk.graph.edges import join_node_attributes
from transfer_risk.graph.rings import connected_components
from transfer_risk.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    broadcast_if_small,
    document_key,
    unused_column_name,
    with_columns,
)
from transfer_risk.llm.minhash import CirculantMinHash, build_shingle_sets
from transfer_risk.llm.words import to_struct_array, per_text
from transfer_risk.operators.joins import lookup_join, salted_join
from transfer_risk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Larger chunks do not speed up shingling, and workers tend to retain the memory allocated for their largest chunk.
_CHUNK_BYTES = 256 << 10

_MIN_DOCUMENT_KEY = f"min(struct(isnull({ROW_KEY}.id), {ROW_KEY})).{ROW_KEY}"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80
    minhash: CirculantMinHash = CirculantMinHash()

    def sets(self, texts: pa.Array) -> pa.ListArray:
        return build_shingle_sets(texts, self.shingle_words)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        sets = self.sets(texts)
        return to_struct_array(
            n_shingles=sets.value_lengths().cast(pa.int64()),
            fingerprint=pa.array(
                [xxh3_128_digest(row.values.to_numpy().tobytes()) for row in sets],
                pa.binary(),
            ),
            buckets=self.minhash.buckets(sets),
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag to ``docs`` (``doc_id``, ``text``).

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in
    the connected component, and the document with that id is kept.

    A text shorter than the shingle size yields one shingle. Null, empty or blank texts yield none and match
    nothing. Texts are never truncated. Null ids sort last, so they are kept only if the whole cluster has
    null ids. Duplicate rows get the same result. Empty input produces empty output, and existing columns
    named like the three output columns are overwritten.
    """
    clusters = _cluster_documents(docs, similarity)
    assignments = clusters.selectExpr(
        ROW_KEY,
        "n_shingles",
        "leader.id AS component_id",
        f"leader.id <=> {ROW_KEY}.id AS kept",
    )
    return join_by_row_key(docs, document_key(), assignments)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, even if rows repeat or share the smallest id."""
    key_col = unused_column_name(docs)
    keyed_docs = docs.withColumn(key_col, document_key())
    clusters = _cluster_documents(docs, similarity)

    def filter_by_cluster(condition: str, how: str) -> DataFrame:
        keys = materialize(
            clusters.filter(condition).select(col(ROW_KEY).alias(key_col))
        )
        return keyed_docs.join(broadcast_if_small(keys), key_col, how)

    unique_leaders = filter_by_cluster(
        f"leader <> {ROW_KEY} OR copies > 1", "left_anti"
    )
    deduplicated_leaders = filter_by_cluster(
        f"leader = {ROW_KEY} AND copies > 1", "left_semi"
    ).dropDuplicates([key_col])
    return unique_leaders.union(deduplicated_leaders).drop(key_col)


@stored_result
def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles``, ``leader`` (the cluster's smallest key) and ``copies`` (row count) per document."""
    texts = docs.select(document_key(), "text")
    sketch_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketch_col = per_text(similarity.sketches, sketch_schema, chunk_bytes=_CHUNK_BYTES)
    sketches = materialize(
        texts.select(ROW_KEY, sketch_col.alias("sketch")).select(ROW_KEY, "sketch.*")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            *aliased_columns(
                **{ROW_KEY: _MIN_DOCUMENT_KEY}, buckets="any_value(buckets)"
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    clustered_nodes = nodes.drop("buckets").join(
        _find_components(texts, nodes, similarity), "node", "left"
    )
    clustered_nodes = materialize(
        with_columns(clustered_nodes, component="coalesce(component, node)")
    )
    leaders = clustered_nodes.groupBy("component").agg(
        *aliased_columns(leader=_MIN_DOCUMENT_KEY)
    )
    leader_lookup = lookup_join(
        clustered_nodes, leaders, ["component"], ["node"]
    ).select("fingerprint", "leader")
    documents = lookup_join(
        sketches.drop("buckets"), leader_lookup, ["fingerprint"], [ROW_KEY]
    )
    documents = with_columns(documents, leader=f"coalesce(leader, {ROW_KEY})")
    return documents.groupBy(ROW_KEY, "n_shingles", "leader").agg(
        *aliased_columns(copies="count(*)")
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each candidate ``node`` that shares an LSH bucket with another."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    hubs = (
        members.groupBy("bucket")
        .agg(*aliased_columns(hub="min(node)", members="count(*)"))
        .filter("members > 1")
    )
    hub_edges = materialize(
        salted_join(members, materialize(hubs), ["bucket"], ["node"]).filter(
            "node <> hub"
        )
    )
    pairs = materialize(
        hub_edges.selectExpr("node AS source", "hub AS target").distinct()
    )
    size_cols = "source_n_shingles, target_n_shingles"
    size_filter = (
        f"100 * least({size_cols}) >= {similarity.percent} * greatest({size_cols})"
    )
    pairs_with_sizes = join_node_attributes(pairs, nodes.select("node", "n_shingles"))
    pairs = materialize(pairs_with_sizes.filter(size_filter).select("source", "target"))

    # Shingle sets are needed for these pairs, and for buckets where two non-hub members may need to be compared.
    large_bucket_edges = hub_edges.filter("members > 2")
    candidates = (
        pairs.selectExpr("explode(array(source, target)) AS node")
        .union(large_bucket_edges.select("node"))
        .distinct()
    )
    candidates = materialize(nodes.select(ROW_KEY, "node").join(candidates, "node"))
    candidate_texts = (
        lookup_join(texts, candidates, [ROW_KEY], [ROW_KEY], "inner")
        .drop(ROW_KEY)
        .dropDuplicates(["node"])
    )
    shingles_col = per_text(similarity.sets, "array<bigint>", chunk_bytes=_CHUNK_BYTES)
    sets = materialize(candidate_texts.select("node", shingles_col.alias("shingles")))
    labels = _merge_similar_components(
        candidates.selectExpr("node", "node AS component"),
        pairs,
        sets,
        similarity.percent,
    )

    unresolved_buckets = (
        lookup_join(large_bucket_edges, labels, ["node"], ["bucket"])
        .groupBy("bucket")
        .agg(*aliased_columns(mixed="min(component) <> max(component)"))
        .filter("mixed")
    )
    unresolved_nodes = materialize(
        lookup_join(
            large_bucket_edges, unresolved_buckets, ["bucket"], ["node"], "left_semi"
        )
        .select("node")
        .distinct()
    )
    sets = materialize(sets.join(broadcast_if_small(unresolved_nodes), "node"))
    prefixes, prefix_count = materialize_with_metrics(
        _prefix_filter_entries(sets, similarity.percent), "count(*)"
    )
    for generate_pairs in (
        (_best_candidate_pairs, _remaining_candidate_pairs) if prefix_count else ()
    ):
        entries = materialize(lookup_join(prefixes, labels, ["node"], ["shingle"]))
        labels = _merge_similar_components(
            labels,
            materialize(generate_pairs(entries).distinct()),
            sets,
            similarity.percent,
        )
    return labels


@stored_result
def _merge_similar_components(
    labels: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and merge the components of those that match."""
    if pairs.isEmpty():
        return labels
    intersection_size = "size(array_intersect(source_shingles, target_shingles))"
    total_size = "size(source_shingles) + size(target_shingles)"
    similar_pairs = join_node_attributes(pairs, sets).filter(
        f"{100 + percent}L * {intersection_size} >= {percent}L * ({total_size})"
    )
    edges, edge_count = materialize_with_metrics(
        similar_pairs.select("source", "target"), "count(*)"
    )
    if not edge_count:
        return labels
    bidirectional_sql = "stack(2, source_component, target_component, target_component, source_component) AS (source, target)"
    merged_components = connected_components(
        join_node_attributes(edges, labels).selectExpr(bidirectional_sql)
    ).toDF("component", "united")
    relabelled = lookup_join(labels, merged_components, ["component"], ["node"])
    return relabelled.selectExpr("node", "coalesce(united, component) AS component")


def _prefix_filter_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix shingles of each set for prefix filtering (Xiao et al., PPJoin, 2008).

    A prefix shingle could be the rarest one shared with a similar set. The overlap is then limited to that
    shingle and the more frequent ones, which gives ``reach``, the maximum size of a matching set. A text
    with enough unique content has no prefix shingles, even if many others quote the same passage.
    """
    postings = sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    frequency_rank = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))"
    )
    return (
        with_columns(
            salted_join(postings, materialize(shared_shingles), ["shingle"], ["node"]),
            overlap=frequency_rank,
        )
        .filter(f"100 * overlap >= {percent}L * size")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"overlap * {100 + percent} DIV {percent} - size AS reach",
        )
    )


def _best_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with the one maximizing ``reach - size`` per shingle, to merge unmatched nodes into clusters."""
    best_candidate_sql = (
        "max(struct(reach - size AS spare, node, size, reach, component))"
    )
    best_candidates = entries.groupBy("shingle").agg(
        *aliased_columns(
            other=best_candidate_sql, mixed="min(component) <> max(component)"
        )
    )
    return (
        lookup_join(
            entries, best_candidates.filter("mixed"), ["shingle"], ["node"], "inner"
        )
        .filter(
            "component <> other.component AND size <= other.reach AND other.size <= reach"
        )
        .selectExpr("node AS source", "other.node AS target")
    )


def _remaining_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return all cross-component pairs that satisfy the size bounds.

    The smaller set of such a pair always has ``size <= reach``. Entries are first joined to per-component
    bounds of those sets, which avoids a quadratic self-join within a large component.
    """
    targets = entries.filter("size <= reach").selectExpr(
        "shingle",
        "component AS other",
        "node AS target",
        "size AS target_size",
        "reach AS target_reach",
    )
    bounds = targets.groupBy("shingle", "other").agg(
        *aliased_columns(least="min(target_size)", most="max(target_reach)")
    )
    probes = lookup_join(entries, bounds, ["shingle"], ["node"], "inner").filter(
        "component <> other AND size <= most AND least <= least(size, reach)"
    )
    return (
        probes.join(targets, ["shingle", "other"])
        .filter("size <= target_reach AND target_size <= least(size, reach)")
        .selectExpr("node AS source", "target")
    )
