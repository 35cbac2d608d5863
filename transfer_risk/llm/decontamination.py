"""Detect benchmark text in training documents with a positional inverted index. Uses SQL functions only.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.values import aliased_columns
from transfer_risk.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    join_by_row_key,
    document_key,
    with_columns,
)
from transfer_risk.operators.joins import lookup_join
from transfer_risk.sources.scratch import materialize, stored_result

_WORDS_EXPR = (
    r"regexp_extract_all(coalesce(text, ''), r'[0-9A-Za-z\x{80}-\x{10FFFF}]+', 0)"
)

# Join postings to candidates in position blocks of this size, so a term repeated throughout a long text only joins nearby.
_BLOCK_SIZE = 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Annotate ``docs`` (``doc_id``, ``text``) with their overlap with ``benchmark`` (``item_id``, ``text``).

    Each sliding window of ``window`` words in an item is a phrase; a shorter item is a single phrase. ``n_hit``
    counts how many of a document's ``n_words`` are covered by exact phrase matches, and any hit marks it as
    ``contaminated``. ``items`` lists the IDs of items with an exact match, sorted as strings. ``near_items``
    lists those with only proximity matches, as defined by ``find_phrases``.

    A null or empty text has no words, so such a document is clean and such an item matches nothing. An item
    with a null ID counts as contamination but is not listed, and duplicate items count once. Texts are never
    truncated, and duplicate rows get the same result. Either table may be empty. Existing columns with the
    same names as the five output columns are overwritten.
    """
    docs_with_counts = with_columns(docs, n_words=f"bigint(size({_WORDS_EXPR}))")
    return with_columns(
        join_by_row_key(
            docs_with_counts,
            document_key(),
            _find_benchmark_matches(docs, benchmark, window, slop),
        ),
        n_hit="coalesce(n_hit, 0L)",
        items="coalesce(items, array())",
        near_items="coalesce(near_items, array())",
        contaminated="coalesce(n_hit > 0, false)",
    )


@stored_result
def build_index(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Materialize the postings: one row per occurrence of a ``term``, with its document key and ``position``.

    Pass ``terms`` to restrict the index to one benchmark's terms; omit it to support any benchmark.
    """
    postings = (
        docs.select(document_key(), "text")
        .selectExpr(ROW_KEY, f"posexplode({_WORDS_EXPR}) AS (position, word)")
        .selectExpr(f"{ascii_lower('word')} AS term", ROW_KEY, "position")
    )
    return (
        postings
        if terms is None
        else lookup_join(postings, terms, ["term"], [ROW_KEY], "left_semi")
    )


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Match ``phrases`` (``phrase`` ID, ``terms``), returning the document key, ``start``, ``length`` and ``exact``.

    Each occurrence of a phrase's rarest term gives a candidate start. It is a proximity match if every other
    term is within ``slop`` of its expected position, and an exact match if all are at their expected positions.
    The second rarest term is checked first to prune candidates, so long posting lists are read only near the
    few that remain.
    """
    frequencies = postings.groupBy("term").agg(*aliased_columns(frequency="count(*)"))
    phrase_terms = phrases.selectExpr(
        "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    rarity_expr = "row_number() OVER (PARTITION BY phrase ORDER BY frequency NULLS FIRST, offset) AS rarity"
    phrase_terms = materialize(
        lookup_join(phrase_terms, frequencies, ["term"], ["phrase"]).selectExpr(
            *phrase_terms.columns, rarity_expr
        )
    )
    postings = with_columns(postings, block=f"position DIV {_BLOCK_SIZE}")

    candidates = (
        lookup_join(
            postings, phrase_terms.filter("rarity = 1"), ["term"], [ROW_KEY], "inner"
        )
        .selectExpr(
            ROW_KEY, "phrase", "position - offset AS start", "length", "true AS exact"
        )
        .distinct()
    )
    pruned_df = _intersect_postings(
        candidates,
        phrase_terms.filter("rarity = 2"),
        "least(length - 1, 1)",
        postings,
        ["term"],
        slop,
    )
    return _intersect_postings(
        pruned_df,
        phrase_terms.filter("rarity > 2"),
        "length - 2",
        postings,
        [ROW_KEY, "block"],
        slop,
    )


def _intersect_postings(
    candidates: DataFrame,
    phrase_terms: DataFrame,
    required_count: str,
    postings: DataFrame,
    filter_keys: list[str],
    slop: int,
) -> DataFrame:
    """Keep candidates where all ``required_count`` terms have a posting within ``slop`` of their expected position."""
    candidates = materialize(candidates)
    blocks_expr = f"sequence((start + offset - {slop}) DIV {_BLOCK_SIZE}, (start + offset + {slop}) DIV {_BLOCK_SIZE})"
    probes = lookup_join(
        candidates,
        phrase_terms.select("phrase", "offset", "term"),
        ["phrase"],
        [ROW_KEY],
        "inner",
    )
    probes = probes.selectExpr("*", f"explode({blocks_expr}) AS block")
    filtered_postings = lookup_join(
        postings,
        materialize(probes.select(*filter_keys).distinct()),
        filter_keys,
        ["position"],
        "left_semi",
    )
    matches = (
        probes.join(filtered_postings, [ROW_KEY, "term", "block"])
        .filter(f"abs(position - offset - start) <= {slop}")
        .groupBy(*candidates.columns)
        .agg(
            *aliased_columns(
                near="collect_set(offset)",
                placed="collect_set(offset) FILTER (WHERE position - offset = start)",
            )
        )
        .filter(f"size(near) = {required_count}")
    )
    matches = with_columns(matches, exact="exact AND size(placed) = size(near)").select(
        *candidates.columns
    )
    return matches.unionByName(candidates.filter(f"{required_count} < 1"))


@stored_result
def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    ngram_lambda = f"start -> transform(sequence(start, least(start + {window}, size(words)) - 1), i -> words[i])"
    ngrams = materialize(
        benchmark.selectExpr(
            "string(item_id) AS item",
            f"transform({_WORDS_EXPR}, word -> {ascii_lower('word')}) AS words",
        )
        .filter("size(words) > 0")
        .selectExpr(
            "item",
            f"explode(transform(sequence(0, greatest(size(words) - {window}, 0)), {ngram_lambda}))",
        )
        .selectExpr("item", "xxhash64(col) AS phrase", "col AS terms")
        .distinct()
    )
    postings = build_index(docs, ngrams.selectExpr("explode(terms) AS term").distinct())
    matches = materialize(
        find_phrases(postings, ngrams.select("phrase", "terms").distinct(), slop)
    )
    hit_positions = "array_distinct(flatten(transform(spans, span -> sequence(span.start, span.start + span.length - 1))))"
    return (
        lookup_join(
            matches, ngrams.select("phrase", "item"), ["phrase"], [ROW_KEY], "inner"
        )
        .groupBy(ROW_KEY)
        .agg(
            *aliased_columns(
                spans="collect_set(struct(start, length)) FILTER (WHERE exact)",
                items="sort_array(collect_set(item) FILTER (WHERE exact))",
                matched="sort_array(collect_set(item))",
            )
        )
        .selectExpr(
            ROW_KEY,
            f"bigint(size({hit_positions})) AS n_hit",
            "items",
            "array_except(matched, items) AS near_items",
        )
    )
