import re
from collections import Counter, defaultdict

import regex
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from transfer_risk.llm.quality import (
    QUALITY_METRICS,
    QualityThresholds,
    evaluate_quality,
)
from transfer_risk.llm.queries import quality_verdicts

SCHEMA = "doc_id bigint, text string, source string"


def compute_text_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def brute_force(rows, limits):
    def normalise_line(line):
        return regex.sub(r"[^\p{L}\p{M}]", "", line.lower())

    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in [] if text is None else text.split("\n"):
            texts_by_host[host].add(text)
            texts_by_host_line[host, normalise_line(line)].add(text)
    for doc_id, text, host in rows:
        scaled_limit = min(
            limits.max_line_share * len(texts_by_host[host]),
            limits.max_line_documents_any_host,
        )
        limit = max(limits.max_line_documents, scaled_limit)
        lines = (text or "").split("\n")
        removed_lines = [
            i
            for i, line in enumerate(lines)
            if normalise_line(line)
            and len(texts_by_host_line[host, normalise_line(line)]) > limit
        ]
        depleted = sum(
            len(lines[i]) for i in removed_lines
        ) > limits.max_removed_share * len(text or "")
        clean_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed_lines)
            if removed_lines
            else text
        )
        metrics = compute_text_metrics(text or "")
        base_failed = metrics[0] < 50 or 100 * metrics[4] > 50 * metrics[0]
        yield doc_id, *metrics, base_failed, removed_lines, depleted, clean_text, not (
            base_failed or depleted
        )


def test_matches_brute_force(spark, either_size):
    legal_notice = generate_text(99, 90)
    texts = [
        f"Page {i} of 40 | HOME\n{generate_text(i, 40 + 2 * i)}\nAll rights reserved{'!' * (i % 3)}"
        for i in range(40)
    ]
    texts += [
        f"{generate_text(i, 15 * (i - 100))}\n{legal_notice}" for i in range(100, 124)
    ]
    rows = [
        (*row, ("a", "a", "b", None)[i % 4])
        for i, row in enumerate(with_edge_case_rows(texts))
    ]
    limits = QualityThresholds(max_line_documents=4, max_line_share=0.29)
    result_df = evaluate_quality(
        make_documents_df(spark, rows, SCHEMA).withColumn("kept", lit("old")),
        limits=limits,
    )
    expected = list(brute_force(rows, limits))
    assert_result(
        result_df,
        f"doc_id {' '.join(QUALITY_METRICS)} base_failed removed_lines depleted clean_text kept",
        expected,
    )
    assert {(row[-3], row[-1]) for row in expected if row[-4]} == {
        (True, False),
        (False, True),
        (False, False),
    }


def test_line_frequency_counts_distinct_texts_per_host(spark):
    rows = [
        (i, f"Subscribe now\n{generate_text(i, 60)}", "busy" if i < 6 else "quiet")
        for i in range(11)
    ]
    rows += [(100 + i, generate_text(500, 60), "busy") for i in range(50)]
    result_df = evaluate_quality(make_documents_df(spark, rows, SCHEMA))
    assert_result(
        result_df,
        "doc_id removed_lines kept",
        [(i, [0] if i < 6 else [], True) for i, _, _ in rows],
    )


def test_removes_boilerplate_above_absolute_threshold_on_large_host(spark):
    template, quotation = (
        generate_text(seed, 60).replace("\n", " ") for seed in (5000, 5001)
    )
    headings = [template] * 21 + [quotation] * 20 + [""] * 2959
    rows = [
        (i, f"{heading}\n{generate_text(i, 4)}", "large")
        for i, heading in enumerate(headings)
    ]
    expected = [(i, [0] if i < 21 else [], i < 21) for i, _, _ in rows]
    assert_result(
        evaluate_quality(make_documents_df(spark, rows, SCHEMA)),
        "doc_id removed_lines depleted",
        expected,
    )


def test_empty_table(spark):
    assert evaluate_quality(make_documents_df(spark, [], SCHEMA)).collect() == []


def test_quality_verdicts_does_not_shuffle_text_column(
    spark, small_bank, as_if_large, capsys
):
    quality_verdicts(spark, small_bank).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
