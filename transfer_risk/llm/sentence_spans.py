"""Passage deduplication: remove spans of consecutive sentences that already occur earlier in the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, struct, transform
from xxhash import xxh3_64_intdigest

from transfer_risk.functions.values import aliased_columns
from transfer_risk.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    document_key,
    apply_text_edits,
    with_columns,
)
from transfer_risk.llm.words import (
    to_list_array,
    to_struct_array,
    iter_text_chunks,
    map_batches,
)
from transfer_risk.sources.scratch import stored_result

# A newline, a full-width terminator, or .!? with optional closing quotes before a space; plus trailing whitespace.
SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<![.!?])|["')\]”’]*+\s)\s*""")
WORD = re.compile(r"\S+\s*")


@dataclass(frozen=True)
class SpanRule:
    """A span is eligible with at least ``sentences`` sentences and ``min_bytes`` bytes, or at least ``long_bytes``.

    ``min_bytes`` excludes stock phrases ("Yes. No. Why?"), and ``long_bytes`` catches passages of one or two
    long sentences. Sizes are measured on normalized text: lowercased words, each followed by one space.

    Sentences longer than ``run_on_words`` words, as in unpunctuated transcripts, would hide any duplicates
    within them, so they are split into segments of at most ``piece_words`` words that count as sentences.
    """

    sentences: int = 3
    min_bytes: int = 100
    long_bytes: int = 150
    run_on_words: int = 50
    piece_words: int = 6

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return, per text, the hash and byte range of the shortest eligible span starting or ending at each sentence.

        Longer spans are covered by these, so they do not need to be hashed.
        """
        split_texts = [self._sentences(text) for text in texts.to_pylist()]
        sentence_counts = np.array(
            [len(sentences) for _, sentences in split_texts], np.int64
        )
        text_indices = np.repeat(np.arange(len(texts)), sentence_counts)
        text_offsets = np.append(0, np.cumsum(sentence_counts))
        raw_sentences = [
            sentence for _, sentences in split_texts for sentence in sentences
        ]
        normalized = [
            f"{' '.join(sentence.lower().split())} ".encode()
            for sentence in raw_sentences
        ]
        offsets = np.append(
            0, np.cumsum([len(sentence) for sentence in normalized], dtype=np.int64)
        )

        starts, stops = self._shortest_runs(offsets)
        in_bounds = (starts >= 0) & (stops <= len(raw_sentences))
        starts, stops = starts[in_bounds], stops[in_bounds]
        in_bounds = text_indices[starts] == text_indices[stops - 1]
        starts, stops = np.divmod(
            np.unique(starts[in_bounds] * len(offsets) + stops[in_bounds]), len(offsets)
        )

        buffer = b"".join(normalized)
        hashes = [
            xxh3_64_intdigest(buffer[start:stop])
            for start, stop in zip(offsets[starts].tolist(), offsets[stops].tolist())
        ]
        raw_offsets = np.append(
            0,
            np.cumsum(
                [len(sentence.encode()) for sentence in raw_sentences], dtype=np.int64
            ),
        )
        base_offsets = (
            raw_offsets[text_offsets[:-1]]
            - [leading_bytes for leading_bytes, _ in split_texts]
        )[text_indices[starts]]
        spans = to_struct_array(
            hash=np.array(hashes, np.uint64).view(np.int64),
            first_byte=(raw_offsets[starts] - base_offsets).astype(np.int32),
            end_byte=(raw_offsets[stops] - base_offsets).astype(np.int32),
        )
        return to_list_array(
            spans, np.bincount(text_indices[starts], minlength=len(texts))
        )

    def _sentences(self, text: str) -> tuple[int, list[str]]:
        """Return the byte length of the leading whitespace and the remaining text split into sentences."""
        leading_chars = len(text) - len(text.lstrip())
        boundaries = [
            leading_chars,
            *(match.end() for match in SENTENCE_END.finditer(text, leading_chars)),
            len(text),
        ]
        sentences = (
            text[start:stop] for start, stop in pairwise(boundaries) if start < stop
        )
        return len(text[:leading_chars].encode()), [
            segment for sentence in sentences for segment in self._pieces(sentence)
        ]

    def _pieces(self, sentence: str) -> list[str]:
        """Split a run-on sentence after the minimum-hash word in each window (winnowing, Schleimer et al., 2003).

        Boundaries depend only on nearby words, so a passage is split the same way wherever it appears.
        """
        if (
            len(sentence) <= 2 * self.run_on_words
            or len(tokens := sentence.lower().split()) <= self.run_on_words
        ):
            return [sentence]
        hashes = np.array(
            [xxh3_64_intdigest(token.encode()) for token in tokens], np.uint64
        )
        min_indices = sliding_window_view(
            hashes, min(self.piece_words, len(tokens))
        ).argmin(axis=1)
        boundaries = sorted(
            {0, *(min_indices + np.arange(len(min_indices)) + 1).tolist(), len(tokens)}
        )
        words = WORD.findall(sentence)
        return ["".join(words[start:stop]) for start, stop in pairwise(boundaries)]

    def _shortest_runs(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop indices of the shortest eligible spans starting, then ending, at each boundary.

        Some indices are out of bounds and must be filtered by the caller.
        """
        indices = np.arange(len(offsets))
        min_bytes_idx, long_bytes_idx = (
            np.searchsorted(offsets, offsets + size)
            for size in (self.min_bytes, self.long_bytes)
        )
        stops = np.minimum(
            np.maximum(indices + self.sentences, min_bytes_idx), long_bytes_idx
        )
        min_bytes_idx, long_bytes_idx = (
            np.searchsorted(offsets, offsets - size, "right")
            for size in (self.min_bytes, self.long_bytes)
        )
        starts = np.maximum(
            np.minimum(indices - self.sentences, min_bytes_idx - 1), long_bytes_idx - 1
        )
        return np.append(indices, starts), np.append(stops, indices)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Add the ``removed`` byte ranges and the deduplicated ``clean_text`` to ``docs`` (``doc_id``, ``text``).

    A sentence and its trailing whitespace are removed if it is part of an eligible span that also occurs in
    a document with a smaller id, or earlier in the same document. Spans are compared by a 64-bit hash that
    ignores case and spacing. The first occurrence of a passage is kept, and documents without duplicates are
    unchanged. Text that is a full sentence in one place but only part of one elsewhere does not match and may remain.

    Null or empty texts are unchanged. Null ids sort last, and different texts with the same id are ordered by
    hash. Duplicate rows count as one document and get the same result. Texts are never truncated. Empty input
    produces empty output, and existing columns named like the two output columns are overwritten.
    """
    docs_with_spans = join_by_row_key(
        docs, document_key(), _find_duplicate_spans(docs, rule)
    )
    edits = transform("removed", lambda span: span.withField("replacement", lit("")))
    return docs_with_spans.withColumns(
        {
            "removed": expr("coalesce(removed, array())"),
            "clean_text": apply_text_edits(col("text"), edits),
        }
    )


@stored_result
def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_batch_spans(batch, rule) for batch in batches)

    texts = docs.select(document_key(), make_valid_utf8("text").alias("text"))
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"id {id_type}, content bigint, hash bigint, seen boolean, first_byte int, end_byte int"
    occurrence_rank = "rank() OVER (PARTITION BY hash, seen ORDER BY id NULLS LAST, content, first_byte)"
    duplicates = with_columns(
        map_batches(texts, extract_spans, schema), turn=occurrence_rank
    ).filter("seen OR turn > 1")

    # Merge overlapping spans. Starts and ends are both sorted, so a new range begins when a start exceeds the previous end.
    per_document = duplicates.groupBy(struct("id", "content").alias(ROW_KEY))
    doc_spans = per_document.agg(
        *aliased_columns(runs="sort_array(collect_set(struct(first_byte, end_byte)))")
    )
    range_starts_sql = "filter(runs, (run, i) -> coalesce(run.first_byte > get(runs, i - 1).end_byte, true))"
    range_ends_sql = "filter(runs, (run, i) -> coalesce(run.end_byte < get(runs, i + 1).first_byte, true))"
    merge_sql = "(head, tail) -> struct(head.first_byte AS first_byte, tail.end_byte AS end_byte)"
    return doc_spans.selectExpr(
        ROW_KEY,
        f"zip_with({range_starts_sql}, {range_ends_sql}, {merge_sql}) AS removed",
    )


def _extract_batch_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Return the spans of a batch's distinct documents, flagging duplicates within the batch as ``seen``.

    Flagged spans need no further comparison, so their hashes are salted to avoid skew. However common a
    passage is, only one row per batch is shuffled to its window partition.
    """
    keys = batch[ROW_KEY].to_pylist()
    index_by_key = {
        (key["id"] is None, key["id"], key["content"]): index
        for index, key in enumerate(keys)
    }
    batch = batch.take([index_by_key[sort_key] for sort_key in sorted(index_by_key)])
    spans = pa.concat_arrays(
        [rule.spans(chunk) for chunk in iter_text_chunks(batch["text"])]
    )
    hashes, first_bytes, end_bytes = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    seen = np.ones(len(hashes), bool)
    seen[np.unique(hashes, return_index=True)[1]] = False
    doc_keys = batch[ROW_KEY].take(spans.value_parent_indices())
    return pa.record_batch(
        {
            "id": doc_keys.field("id"),
            "content": doc_keys.field("content"),
            "hash": hashes + seen * np.arange(len(hashes)),
            "seen": seen,
            "first_byte": first_bytes,
            "end_byte": end_bytes,
        }
    )
