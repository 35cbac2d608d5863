"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.llm.bpe import BytePairCodec, round_trip
from transfer_risk.llm.capture_index import build_index
from transfer_risk.llm.class_model import ClassModel
from transfer_risk.llm.corpus import (
    read_benchmark,
    read_documents,
    read_pages,
    with_columns,
)
from transfer_risk.llm.decontamination import find_contamination
from transfer_risk.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from transfer_risk.llm.pii import ENTITY_TYPES, sanitise
from transfer_risk.llm.quality import QUALITY_METRICS, evaluate_quality
from transfer_risk.llm.sentence_spans import remove_repeated_spans
from transfer_risk.llm.sharding import assign_shards
from transfer_risk.llm.url_filter import RULES_SCHEMA, apply_url_rules
from transfer_risk.llm.warc import read_archives, write_archives
from transfer_risk.session import records_to_df
from transfer_risk.sources.scratch import new_scratch_path

# Hold out one in seven documents from training. Documents with a null id are never held out.
HELD_OUT = "crc32(binary(string(doc_id))) % 7 <=> 2"

URL_RULES = (
    {"host": "org", "path": "/", "verdict": "allow"},
    {"host": "example.org", "path": "/es/", "verdict": "block"},
    {"host": "example.org", "path": "/en/1", "verdict": "block"},
    {"host": "com", "path": "/fr/", "verdict": "allow"},
    {"host": "com", "path": "/de/", "verdict": "block"},
)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter flags and number of removed boilerplate lines."""
    quality_results = evaluate_quality(read_documents(spark, sf_dir))
    removed_count_sql = "bigint(size(removed_lines)) AS n_removed_lines"
    return quality_results.selectExpr(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "depleted", removed_count_sql
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and class-based models trained on the corpus."""
    docs = with_columns(read_documents(spark, sf_dir), held_out=HELD_OUT)
    model = ClassModel.train(docs.filter("NOT held_out"))
    score_cols = ("unigram_score AS base_score", "score", "perplexity")
    return model.score(docs).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        *score_cols,
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark contamination: overlapping word count and a digest of the matched items."""
    return find_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_items)) AS n_near_items",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by entity type and all its redaction spans, including disclosing terms."""

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kind_names = tuple(kind.name for kind in ENTITY_TYPES)
    doc_spans = sanitise(read_documents(spark, sf_dir)).selectExpr(
        "doc_id", "spans AS found"
    )
    return doc_spans.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, span -> span.kind = '{name}'))) AS n_{name}"
            for name in kind_names
        ),
        f"sha2({serialize_spans(f'filter(found, span -> span.kind IN {kind_names})')}, 256) AS base_sha256",
        f"{serialize_spans('found')} AS spans",
    )


def shard_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 16 shuffled shards of equal row count."""
    doc_metadata = read_documents(spark, sf_dir).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    assignments = assign_shards(doc_metadata, order_by=doc_metadata.columns, shards=16)
    return assignments.selectExpr(
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages as WARC files in a new directory, read them back and return each record's merged index position."""
    manifest = write_archives(
        read_pages(spark, sf_dir), new_scratch_path(spark, "archives")
    )
    return build_index(read_archives(manifest)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 80% Jaccard threshold on word bigrams."""
    clustered_docs = find_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(shingle_words=2, percent=80)
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text after passage deduplication, with the number of spans and bytes removed."""
    return remove_repeated_spans(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "size(removed) > 0 AS has_repeats",
        "bigint(size(removed)) AS n_removed_spans",
        "aggregate(removed, 0L, (total, span) -> total + span.end_byte - span.first_byte) AS removed_bytes",
        "clean_text AS text",
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized_docs = round_trip(
        read_documents(spark, sf_dir), BytePairCodec.load(), packed=True
    )
    digest_cols = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return tokenized_docs.selectExpr("doc_id", "n_tokens", *digest_cols)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, and the rule that applied."""
    verdicts = apply_url_rules(
        read_pages(spark, sf_dir), records_to_df(spark, URL_RULES, RULES_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
