"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows, table

# Names that the operators use for their temporary columns.
INTERNAL_COLUMN_NAMES = (
    "row_key",
    "_working_0",
    "_WORKING_1",
    "_slice",
    "_position",
    "key",
    "serial",
    "node",
    "line",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "no break em\u0085next\x1cfile sep\x00nul",
    "😀 😀 😀 😀 𝒳 日本語。中文。",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "a " * 300,
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of 4 to 12 synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts, left_in_sentence = [], 0
    for left_in_text in reversed(range(n_words)):
        digits = map(int, str(rng.randrange(vocab_size)))
        word = "".join("bcdfghklmn"[digit] + "aeiou"[digit % 5] for digit in digits)
        word, left_in_sentence = (
            (word, left_in_sentence - 1)
            if left_in_sentence
            else (word.title(), rng.randint(3, 11))
        )
        parts.append(
            word
            + (
                " "
                if left_in_sentence and left_in_text
                else rng.choice([". ", ". ", "? ", ".\n"])
            )
        )
    return "".join(parts).strip()


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and add edge-case and very long texts, null ids, a duplicate id and duplicate rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 30_000)]))
    return [
        *rows,
        rows[0],
        rows[0],
        (None, rows[1][1]),
        (None, None),
        (None, generate_text(901, 70)),
        (2, generate_text(902, 80)),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that operators must preserve despite name collisions."""
    return (
        table(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("mine")))
    )


def assert_result(
    result_df: DataFrame, columns: str, expected: Iterable[tuple]
) -> None:
    """Assert that ``columns`` match ``expected`` exactly and the extra ``make_documents_df`` columns are unchanged."""
    actual = collect_rows(
        result_df.selectExpr(
            *columns.split(), *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)
        )
    )
    passthrough_values = ("mine",) * len(INTERNAL_COLUMN_NAMES)
    actual, expected = Counter(map(repr, actual)), Counter(
        repr((*row, *passthrough_values)) for row in expected
    )
    assert (
        [row[:400] for row in actual - expected]
        == [row[:400] for row in expected - actual]
        == []
    )
