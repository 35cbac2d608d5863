import random
import re
from itertools import pairwise

from pyspark.sql.functions import lit
from xxhash import xxh3_64_intdigest

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from transfer_risk.llm.sentence_spans import SpanRule, remove_repeated_spans

SENTENCE_PATTERN = re.compile(
    r"""(?s)(?=\S).*?(?:[.!?]["')\]”’]*\s|[\n。！？]|\Z)\s*"""
)


def split_into_sentences(text, rule):
    for sentence in SENTENCE_PATTERN.findall(text or ""):
        words = re.findall(r"\S+\s*", sentence)
        hashes = [xxh3_64_intdigest(word.strip().lower().encode()) for word in words]
        window_starts = (
            range(len(words) - rule.piece_words + 1)
            if len(words) > rule.run_on_words
            else ()
        )
        boundaries = {
            1 + min(range(start, start + rule.piece_words), key=hashes.__getitem__)
            for start in window_starts
        }
        yield from (
            "".join(words[start:stop])
            for start, stop in pairwise(sorted({0, *boundaries, len(words)}))
        )


def brute_force(rows, rule, max_sentences=60, match_boundaries=False):
    """Remove duplicate spans by checking every span length up to ``max_sentences``.

    The operator under test hashes only the shortest qualifying spans. Spans are equal if their words match;
    with ``match_boundaries``, their sentence boundaries must match as well.
    """
    seen, cleaned = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        sentences = list(split_into_sentences(text, rule))
        normalized = tuple(
            " ".join(sentence.lower().split()) + " " for sentence in sentences
        )
        duplicate_indices = set()
        for start in range(len(normalized)):
            for stop in range(
                start + 1, min(start + max_sentences, len(normalized)) + 1
            ):
                span = "".join(normalized[start:stop]).encode()
                if len(span) >= (
                    rule.min_bytes
                    if stop - start >= rule.sentences
                    else rule.long_bytes
                ):
                    dedup_key = normalized[start:stop] if match_boundaries else span
                    if dedup_key in seen:
                        duplicate_indices.update(range(start, stop))
                    seen.add(dedup_key)
        deduped_text = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        cleaned[doc_id, text] = (
            text and text[: len(text) - len(text.lstrip())] + deduped_text
        )
    return [(doc_id, cleaned[doc_id, text]) for doc_id, text in rows]


def test_keeps_only_first_occurrence_of_passage(spark, either_size):
    passage = generate_text(50, 60)
    run_on_sentence = "".join(f"ünd{i} " for i in range(40)) + "so on."
    texts = [
        f"{generate_text(0, 30)} {passage}",
        generate_text(1, 80),
        generate_text(2, 30),
        f" \n😀 Start. {passage.upper()}\nThe end.",
    ]
    texts += [
        passage,
        f"Yes. No. Why? {run_on_sentence}",
        f"Yes. No. Why? So. {run_on_sentence} Done.",
        "漢字。" * 100,
    ]
    texts += ["ünd " * 60 + "so on."] * 2
    rows = with_edge_case_rows(texts)
    expected = brute_force(rows, SpanRule())
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, rows).withColumn("removed", lit(1))
    )
    assert_result(cleaned_df, "doc_id clean_text", expected)
    deduped_texts = [
        " \n😀 Start. The end.",
        "",
        texts[5],
        "Yes. No. Why? So. Done.",
        "漢字。",
    ]
    assert [text for _, text in expected[:8]] == [*texts[:3], *deduped_texts]


def test_shuffled_sentences_match_brute_force(spark):
    rng = random.Random(5)
    sentences = [
        "A.",
        "Bé b!",
        '"Cc cc cc?"',
        "Dd 3.14 dd dd dd dd.",
        "E e e e e e e e e e e e e e e e e.",
    ]
    rows = [
        (i, rng.choice([" ", "\n", "  "]).join(rng.choices(sentences, k=i % 9)))
        for i in range(60)
    ]
    rule = SpanRule(sentences=4, min_bytes=45, long_bytes=80)
    assert_result(
        remove_repeated_spans(make_documents_df(spark, rows), rule),
        "doc_id clean_text",
        brute_force(rows, rule),
    )


def test_detects_duplicate_passage_in_unpunctuated_text(spark):
    def make_run_on_text(seed, num_words):
        return " ".join(re.findall("[a-z]+", generate_text(seed, num_words).lower()))

    passage = make_run_on_text(0, 51)
    rows = [
        (i, f"{make_run_on_text(i, 20 + i)} {passage} {make_run_on_text(100 + i, 30)}")
        for i in range(1, 20)
    ] + [(20, make_run_on_text(20, 500))]
    expected = brute_force(rows, SpanRule())
    assert_result(
        remove_repeated_spans(make_documents_df(spark, rows)),
        "doc_id clean_text",
        expected,
    )
    assert [expected[0], expected[-1]] == [rows[0], rows[-1]]
    for (i, text), (_, cleaned) in zip(rows[1:-1], expected[1:-1]):
        assert cleaned.startswith(make_run_on_text(i, 20 + i)) and cleaned.endswith(
            make_run_on_text(100 + i, 30)
        )
        assert len(text.split()) - len(cleaned.split()) > 30


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
    assert_result(
        remove_repeated_spans(make_documents_df(spark, [(1, None)])),
        "removed clean_text",
        [([], None)],
    )
