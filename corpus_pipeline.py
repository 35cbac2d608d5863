"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact PII and tokenise.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.llm.bpe import BytePairCodec, round_trip
from transfer_risk.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_benchmark,
    read_documents,
    with_columns,
)
from transfer_risk.llm.decontamination import find_contamination
from transfer_risk.llm.near_duplicates import drop_near_duplicates
from transfer_risk.llm.pii import sanitise
from transfer_risk.llm.quality import evaluate_quality
from transfer_risk.sources.scratch import stored_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines, and drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts count as short. Duplicate rows are either all kept or all dropped. This and every
    later stage processes texts without truncation, accepts nulls and empty input, and drops input columns
    that are not in the document schema.
    """
    return _replace_text(evaluate_quality(docs).filter("kept"), "clean_text")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id (nulls last).

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Exact duplicate rows are
    also deduplicated. Texts without words belong to no cluster and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Texts without words are kept."""
    return (
        find_contamination(docs, read_benchmark(spark, sf_dir))
        .filter("NOT contaminated")
        .select(*DOCUMENT_COLUMNS)
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that could disclose it. All rows are kept, and null text stays null."""
    return _replace_text(sanitise(docs), "sanitised_text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and flag whether it decodes back to the original text. Null text yields no tokens."""
    encoded_df = round_trip(docs, BytePairCodec.load())
    lossless_expr = "decoded = coalesce(text, '') AS lossless"
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "n_tokens", "token_ids", lossless_expr
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet for the next stage.

    Each output is deleted once the next is written, so the shared directory holds at most two at a time.
    """
    return _run_stages(len(STAGES), spark, sf_dir)


@stored_result
def _run_stages(stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = (
        _run_stages(stages - 1, spark, sf_dir)
        if stages > 1
        else read_documents(spark, sf_dir)
    )
    _, stage = STAGES[stages - 1]
    return stage(spark, docs, sf_dir)


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    updated_df = with_columns(
        docs, text=column, n_chars=f"IF({column} <=> text, n_chars, length({column}))"
    )
    return updated_df.select(*DOCUMENT_COLUMNS)
