import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, table
from transfer_risk.llm.decontamination import (
    build_index,
    find_contamination,
    find_phrases,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = "doc_id n_words n_hit items near_items contaminated"


def extract_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items, window, slop):
    word_counts = Counter(word for _, text in rows for word in extract_words(text))
    phrases = [
        (item_id, words[start : start + window])
        for item_id, text in items
        if (words := extract_words(text))
        for start in range(max(len(words) - window, 0) + 1)
    ]
    for doc_id, text in rows:
        words = dict(enumerate(extract_words(text)))
        hit_positions, exact_ids, near_ids = set(), set(), set()
        for item_id, phrase in phrases:
            anchor = min(range(len(phrase)), key=lambda k: word_counts[phrase[k]])
            for start in (
                position - anchor
                for position, word in words.items()
                if word == phrase[anchor]
            ):
                if all(words.get(start + k) == term for k, term in enumerate(phrase)):
                    hit_positions.update(range(start, start + len(phrase)))
                    exact_ids.add(item_id)
                if all(
                    term in map(words.get, range(k - slop, k + slop + 1))
                    for k, term in enumerate(phrase, start)
                ):
                    near_ids.add(item_id)
        id_lists = (
            sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
        )
        yield doc_id, len(words), len(hit_positions), *id_lists, bool(hit_positions)


def test_injected_contamination_and_edge_cases_match_brute_force(spark, either_size):
    long_item = generate_text(700, 30)
    short_item = "What's 2+2_ÉCOLE?"
    near_match_words = extract_words(generate_text(701, 10))
    items = [
        (9, long_item),
        (10, long_item),
        (10, long_item),
        (2, short_item),
        (3, " ".join(near_match_words)),
        (4, "ONE"),
    ]
    items += [
        (None, "two words"),
        (5, None),
        (6, "?!"),
        (7, "a " * 12),
        (8, "never seen anywhere"),
    ]
    texts = [
        f"{generate_text(1, 25)} {long_item.upper()} {generate_text(2, 20)} {long_item}",
        f"{generate_text(3, 28)} {'--'.join(extract_words(long_item)[5:16])}",
        " ".join(extract_words(long_item)[:9]),
        "what s 2 2 École",
        "what s 2 2 école",
        " ".join(
            [
                *extract_words(generate_text(4, 27)),
                *near_match_words[:5],
                "inserted",
                *near_match_words[5:],
            ]
        ),
    ]
    rows = with_edge_case_rows(texts)
    result_df = find_contamination(
        make_documents_df(spark, rows).withColumn("n_hit", lit("old")),
        table(spark, BENCHMARK_SCHEMA, items),
    )
    expected = list(brute_force(rows, items, 10, 2))
    assert_result(result_df, RESULT_COLUMNS, expected)
    assert [row[2:5] for row in expected[:6]] == [
        (60, ["10", "9"], []),
        (11, ["10", "9"], []),
        (0, [], []),
        (5, ["2"], []),
        (0, [], []),
        (0, [], ["3"]),
    ]


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcde", [5, 4, 3, 2, 1], k=rng.randint(0, 90))))
        for i in range(40)
    ]
    items = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(1, 8)))) for i in range(15)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        table(spark, BENCHMARK_SCHEMA, items),
        window=5,
        slop=1,
    )
    assert_result(result_df, RESULT_COLUMNS, brute_force(rows, items, 5, 1))


def test_full_index_supports_arbitrary_phrase_queries(spark):
    postings_df = build_index(
        make_documents_df(spark, [(1, "To be, or not to be"), (2, "to really be")])
    )
    matches_df = find_phrases(
        postings_df,
        table(spark, "phrase int, terms array<string>", [(0, ["to", "be"])]),
        slop=1,
    )
    assert_same_rows(
        matches_df.select("row_key.id", "start", "exact"),
        [(1, 0, True), (1, 4, True), (2, 0, False)],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "x")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "x y")]), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert_result(result_df, RESULT_COLUMNS, [(1, 2, 0, [], [], False)])
