"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    expr,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    evaluate_once,
    row_key,
    with_columns,
    with_struct_fields,
)
from transfer_risk.llm.words import (
    TokenizedTexts,
    to_struct_array,
    per_text,
    split_words,
)
from transfer_risk.operators.joins import lookup_join
from transfer_risk.sources.scratch import materialize, stored_result

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """A text fails with fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated n-grams.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's documents
    and in more than ``max_line_share`` of them. Above ``max_line_documents_any_host`` documents, the share
    requirement no longer applies. A document is flagged as ``depleted`` if boilerplate makes up more than
    ``max_removed_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    max_line_documents_any_host: int = 20


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``QUALITY_METRICS`` and the filter results to ``docs`` (``doc_id``, ``text`` and ``host_col``).

    ``base_failed`` depends only on the text itself. ``removed_lines`` holds the zero-based indices of its
    boilerplate lines, ``clean_text`` is the text without them, and ``depleted`` means too little remains.
    ``kept`` is true if neither ``base_failed`` nor ``depleted`` is set.

    Lines are normalized to lowercase letters, so templates match despite differing dates, counters and
    punctuation; lines without letters are never removed. Identical texts count as one document, so duplicate
    pages do not become boilerplate. Null hosts are grouped as one host. Null or empty texts score 0 on all
    metrics, fail and are unchanged. Texts are never truncated, and duplicate rows get the same result. Empty
    input produces empty output, and existing columns named like the output columns are overwritten.
    """
    key = row_key("doc_id", host_col, "text")
    boilerplate = _find_boilerplate(
        docs.select(key, xxhash64(host_col).alias("host"), "text"), limits
    )
    docs_with_metrics = with_struct_fields(
        docs,
        per_text(
            measure_texts, ", ".join(f"{name} bigint" for name in QUALITY_METRICS)
        ),
    )
    docs_with_flags = with_columns(
        join_by_row_key(docs_with_metrics, key, boilerplate),
        base_failed=f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words",
        removed_lines="coalesce(removed_lines, array())",
        depleted="coalesce(depleted, false)",
    )
    remaining_lines = evaluate_once(
        split("text", "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), "removed_lines"),
            lambda index: lines[index],
        ),
    )
    return docs_with_flags.withColumns(
        {
            "clean_text": when(
                size("removed_lines") > 0, array_join(remaining_lines, "\n")
            ).otherwise(col("text")),
            "kept": expr("NOT (base_failed OR depleted)"),
        }
    )


@stored_result
def _find_boilerplate(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``removed_lines`` and ``depleted`` for documents with boilerplate. Shuffles hashes instead of text."""
    lines = materialize(
        texts.selectExpr(ROW_KEY, "host", "text", "length(text) AS text_chars")
        .selectExpr(
            ROW_KEY,
            "host",
            "text_chars",
            r"posexplode(split(text, '\n')) AS (number, line)",
        )
        .selectExpr(
            "*", r"regexp_replace(lower(line), r'[^\p{L}\p{M}]+', '') AS letters"
        )
        .selectExpr(
            ROW_KEY,
            "host",
            "text_chars",
            "number",
            "length(line) AS chars",
            "xxhash64(letters) AS line",
        )
    )
    doc_count_sql = f"count(DISTINCT {ROW_KEY}.content)"
    host_sizes = (
        lines.filter("number = 0")
        .groupBy("host")
        .agg(*aliased_columns(host_documents=doc_count_sql))
    )
    repeated_lines = materialize(
        lines.filter("line <> xxhash64('')")
        .groupBy("host", "line")
        .agg(*aliased_columns(documents=doc_count_sql))
        .filter(f"documents > {limits.max_line_documents}")
    )
    boilerplate_lines = lookup_join(
        repeated_lines, host_sizes, ["host"], ["line"]
    ).filter(
        f"documents > least({double(limits.max_line_share)} * host_documents, {limits.max_line_documents_any_host})"
    )
    removed_chars_sql = "aggregate(removed.chars, 0L, (total, chars) -> total + chars)"
    return (
        lookup_join(
            lines,
            boilerplate_lines.select("host", "line"),
            ["host", "line"],
            [ROW_KEY],
            "left_semi",
        )
        .groupBy(ROW_KEY, "text_chars")
        .agg(*aliased_columns(removed="sort_array(collect_set(struct(number, chars)))"))
        .selectExpr(
            ROW_KEY,
            "removed.number AS removed_lines",
            f"{removed_chars_sql} > {double(limits.max_removed_share)} * text_chars AS depleted",
        )
    )


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Count each text's words, word code points, ``SYMBOLS``, duplicate lines and words in repeated n-grams."""
    words = split_words(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, len(texts)).astype(np.int64)

    return to_struct_array(
        n_words=words.per_text,
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        n_symbols=sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[words.ids]
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=sum_per_text(_in_repeated_window(words)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(flat_lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines).to_numpy()
    line_keys = np.sort(
        (
            text_indices * len(flat_lines)
            + flat_lines.dictionary_encode().indices.to_numpy()
        )[has_word]
    )
    return np.bincount(
        line_keys[1:][np.diff(line_keys) == 0] // len(flat_lines), minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.ids[starts + offset]
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    mask = np.zeros(len(words.ids), bool)
    mask[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return mask
