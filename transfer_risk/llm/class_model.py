"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text. Training token
counts are exact. Tasks keep an in-memory lexicon of frequent words, whose size is bounded regardless of
corpus size; counts for all other words are joined from the vocabulary table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.llm.corpus import (
    ROW_KEY,
    join_by_row_key,
    document_key,
    with_columns,
)
from transfer_risk.llm.exchange import (
    CONTEXT_SCHEMA,
    aggregate_contexts,
    cluster_units,
    count_contexts,
)
from transfer_risk.llm.words import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    iter_text_chunks,
    map_batches,
    per_text,
    split_words,
)
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.sources.scratch import (
    intermediates,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""
SUFFIX_LENGTH = 3
MAX_LEXICON_WORD_BYTES = 40
CHUNKS_PER_GROUP = 8


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings. The top ``own_units`` words seen at least ``min_count`` times are clustered individually.

    Rarer words have too little context to cluster on their own. They are bucketed by suffix hash into
    ``pooled_units`` additional units that are clustered the same way, so all tokens contribute and unseen
    words also get a class. The in-memory lexicon holds words with a relative frequency of at least
    ``1 / held_words``, which caps it at ``held_words`` words. Neighbour counts are pre-aggregated in
    salt buckets (lanes) of ``tokens_per_lane`` tokens.
    """

    classes: int = 64
    own_units: int = 16_384
    pooled_units: int = 4096
    min_count: int = 10
    tolerance: float = 0.005
    held_words: int = 1 << 21
    tokens_per_lane: int = 1 << 28


@dataclass(frozen=True)
class Lexicon:
    """In-memory lookup table of the end token followed by the frequent words, in descending order of count."""

    words: pa.Array
    counts: np.ndarray
    own_units: int
    units: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and count. The count is 0 for words not in the lexicon."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        pooled_ids = self.own_units + hashes[suffixes.indices.to_numpy()] % (
            self.units - self.own_units
        )
        return (
            np.where(ranks < self.own_units, ranks, pooled_ids).astype(np.int32),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class ClassModel:
    """Class bigram model with add-one smoothing on both factors and one pseudocount per class for unseen words."""

    vocabulary: DataFrame
    tokens: int
    lexicon: Lexicon
    class_of_unit: np.ndarray
    class_pairs: np.ndarray
    words_in_class: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
    ) -> ClassModel:
        """Train on each full ``text``. A null text is one end token, duplicates all count, and ``docs`` may be empty."""
        texts = docs.selectExpr("make_valid_utf8(text) AS text")
        grouped_counts = map_batches(
            texts, _count_words, "word string, count bigint"
        ).groupBy("word")
        vocabulary, num_tokens = materialize_with_metrics(
            grouped_counts.agg(*aliased_columns(count="sum(count)")),
            "coalesce(sum(count), 0)",
        )
        lexicon = _build_lexicon(vocabulary, num_tokens, settings)

        def count_neighbours(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in _iter_token_groups(batches):
                unit_ids = np.concatenate(
                    [lexicon.look_up(words.vocabulary)[0][words.ids] for words in group]
                )
                # Release tokenization memory, which Arrow would otherwise retain while NumPy allocates its own.
                pa.default_memory_pool().release_unused()
                yield count_contexts(unit_ids, lexicon.units)

        with intermediates():
            num_salts = 1 + num_tokens // settings.tokens_per_lane
            contexts = materialize(
                aggregate_contexts(
                    map_batches(texts, count_neighbours, CONTEXT_SCHEMA),
                    lexicon.units,
                    num_salts,
                )
            )
            class_of_unit, class_pairs = cluster_units(
                contexts, lexicon.units, settings.classes, settings.tolerance
            )
        class_sizes = dict(
            _with_class(vocabulary, lexicon, class_of_unit)
            .groupBy("class")
            .count()
            .collect()
        )
        words_in_class = np.array(
            [class_sizes.get(class_id, 0) for class_id in range(settings.classes)]
        )
        return cls(
            vocabulary, num_tokens, lexicon, class_of_unit, class_pairs, words_in_class
        )

    def word_classes(self) -> DataFrame:
        """Return every training ``word`` with its ``count`` and ``class``. The empty string is the end token."""
        return _with_class(self.vocabulary, self.lexicon, self.class_of_unit)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, two log10 probabilities and perplexity to ``docs`` (``doc_id``, ``text``).

        ``score`` and ``perplexity`` come from the class model; ``unigram_score`` is a unigram baseline with
        add-one smoothing. The first token of each text is conditioned on the end token.

        A null or empty text is scored as one end token. Texts are never truncated, IDs may be null, and
        duplicate rows get the same scores. Empty input produces empty output. Existing columns with the
        same names as the five output columns are overwritten.
        """
        return join_by_row_key(docs, document_key(), self._scores(docs))

    @stored_result
    def _scores(self, docs: DataFrame) -> DataFrame:
        """Compute both scores per row key. Only their shared sum of log10(count + 1) needs the full vocabulary."""
        lexicon = self.lexicon
        class_of_unit = self.class_of_unit
        class_tokens = self.class_pairs.sum(axis=1)
        transition_probs = (self.class_pairs + 1) / (class_tokens + len(class_tokens))[
            :, None
        ]
        log_weights = np.log10(
            transition_probs / (class_tokens + self.words_in_class + 1)
        )

        def compute_partial_scores(texts: pa.Array) -> pa.StructArray:
            words = _tokenize(texts)
            unit_ids, counts = lexicon.look_up(words.vocabulary)
            class_ids = class_of_unit[unit_ids][words.ids]
            is_rare = (counts == 0)[words.ids]
            num_rare = np.bincount(words.owners[is_rare], minlength=len(texts))
            return to_struct_array(
                n_tokens=words.per_text,
                n_known=words.per_text - num_rare,
                log_counts=np.bincount(words.owners, np.log10(counts + 1)[words.ids]),
                log_steps=np.bincount(
                    words.owners, log_weights[np.roll(class_ids, 1), class_ids]
                ),
                rare=to_list_array(words.vocabulary.take(words.ids[is_rare]), num_rare),
            )

        sum_fields = {
            "n_tokens": "bigint",
            "n_known": "bigint",
            "log_counts": "double",
            "log_steps": "double",
        }
        schema = ", ".join([*map(" ".join, sum_fields.items()), "rare array<string>"])
        partial_df = docs.select(
            document_key(), per_text(compute_partial_scores, schema).alias("sums")
        ).select(ROW_KEY, "sums.*")
        partial_df = materialize(partial_df.dropDuplicates([ROW_KEY]))
        rare_df = lookup_join(
            partial_df.selectExpr(ROW_KEY, "explode(rare) AS word"),
            self.vocabulary,
            ["word"],
            [ROW_KEY],
            "inner",
        )
        totals = (
            union_by_name(
                [
                    partial_df.drop("rare"),
                    rare_df.selectExpr(
                        ROW_KEY, "1L AS n_known", "log10(count + 1) AS log_counts"
                    ),
                ]
            )
            .groupBy(ROW_KEY)
            .agg(*aliased_columns(**{name: f"sum({name})" for name in sum_fields}))
        )
        return with_columns(
            totals,
            unigram_score=f"log_counts - n_tokens * log10({self.tokens + self.words_in_class.sum() + 1})",
            score="log_counts + log_steps",
            perplexity="pow(10, -(log_counts + log_steps) / n_tokens)",
        ).drop("log_counts", "log_steps")


def _build_lexicon(
    vocabulary: DataFrame, num_tokens: int, settings: ClassModelSettings
) -> Lexicon:
    lexicon_filter = f"count >= {double(num_tokens / settings.held_words)} AND octet_length(word) <= {MAX_LEXICON_WORD_BYTES}"
    entries = (
        vocabulary.selectExpr("*", "word = '' AS is_end")
        .filter(f"is_end OR {lexicon_filter}")
        .toArrow()
    )
    entries = entries.sort_by(
        [("is_end", "descending"), ("count", "descending"), ("word", "ascending")]
    )
    counts = entries["count"].to_numpy()
    own_units = min(
        len(counts),
        1 + min(settings.own_units, int((counts[1:] >= settings.min_count).sum())),
    )
    return Lexicon(
        entries["word"].combine_chunks(),
        counts,
        own_units,
        own_units + settings.pooled_units,
    )


def _with_class(
    vocabulary: DataFrame, lexicon: Lexicon, class_of_unit: np.ndarray
) -> DataFrame:
    class_col = per_text(
        lambda words: pa.array(class_of_unit[lexicon.look_up(words)[0]]),
        "int",
        column="word",
    )
    return vocabulary.withColumn("class", class_col)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        vocabulary=pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        ids=np.insert(words.ids, np.cumsum(words.per_text), len(words.vocabulary)),
        owners=np.repeat(np.arange(len(texts)), words.per_text + 1),
        per_text=words.per_text + 1,
    )


def _iter_token_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[TokenizedTexts]]:
    """Yield a partition's tokens in groups large enough to benefit from pre-aggregation before the shuffle."""
    for group in batched(
        (chunk for batch in batches for chunk in iter_text_chunks(batch["text"])),
        CHUNKS_PER_GROUP,
    ):
        yield map(_tokenize, group)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _iter_token_groups(batches):
        counts = [
            pa.table({"word": words.vocabulary, "count": np.bincount(words.ids)})
            for words in group
        ]
        totals = (
            pa.concat_tables(counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()
