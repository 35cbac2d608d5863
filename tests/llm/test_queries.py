"""Check the predefined queries on the sample corpus against independent reference implementations."""

import re
from hashlib import sha256

import pytest

from tests.llm.test_sentence_spans import brute_force as without_repeats
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb
from transfer_risk.llm import queries
from transfer_risk.llm.sentence_spans import SpanRule
from transfer_risk.plain_sql import load_sql


def is_subsequence(candidate, text):
    """Return whether ``candidate`` is a subsequence of ``text``."""
    remaining = iter(text or "")
    return all(character in remaining for character in candidate or "")


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        16 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


# Reference regex and validator for each PII type, without the operator's guards against backtracking.
REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture
def texts(small_bank):
    return (
        connect_duckdb(small_bank).sql("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    ("query", "statement", "unstated"),
    [
        (queries.benchmark_overlap, "exact_benchmark_overlap", ["n_near_items"]),
        (queries.near_duplicate_groups, "near_duplicate_groups", []),
        (queries.archived_pages, "archive_records", ["url_key", "position"]),
    ],
)
def test_query_matches_reference_sql(spark, small_bank, query, statement, unstated):
    assert_matches_sql(
        query(spark, small_bank).drop(*unstated), load_sql(statement), small_bank
    )


def test_pii_spans_match_reference_patterns(spark, small_bank, texts):
    def build_expected_row(doc_id, text):
        spans = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        ]
        serialized_spans = ",".join(span for type_spans in spans for span in type_spans)
        return doc_id, *map(len, spans), sha256(serialized_spans.encode()).hexdigest()

    assert_same_rows(
        queries.personal_data_spans(spark, small_bank).drop("spans"),
        [build_expected_row(*row) for row in texts],
    )


def test_removes_all_duplicate_sentence_spans_and_preserves_unique_text(
    spark, small_bank, texts
):
    upper_bound, lower_bound = (
        dict(without_repeats(texts, SpanRule(), 30, match_boundaries))
        for match_boundaries in (True, False)
    )
    actual = queries.texts_without_repeats(spark, small_bank).collect()
    originals = dict(texts)
    assert sorted(row.doc_id for row in actual) == sorted(originals)
    for row in actual:
        assert is_subsequence(lower_bound[row.doc_id], row.text) and is_subsequence(
            row.text, upper_bound[row.doc_id]
        )
        assert row.removed_bytes == len((originals[row.doc_id] or "").encode()) - len(
            (row.text or "").encode()
        )
        assert row.has_repeats == (row.removed_bytes > 0) == (row.n_removed_spans > 0)
