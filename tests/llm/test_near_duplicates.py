import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from transfer_risk.llm.minhash import CirculantMinHash, build_shingle_sets
from transfer_risk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)

RESULT_COLUMNS = "doc_id n_shingles component_id kept"


def brute_force(rows, width):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, cluster in zip(rows, shingle_sets, clusters):
        min_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_id, min_id == doc_id


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_signatures_are_minima_under_circularly_shifted_permutation():
    minhash = CirculantMinHash(bands=3, rows=4, bits=12)
    shingle_sets = build_shingle_sets(pa.array([generate_text(1, 700), "one"]), 2)
    initial_perm, circulant_perm = minhash.permutations
    permuted_sets = [
        initial_perm[np.array(shingles) % 4096] for shingles in shingle_sets.to_pylist()
    ]
    expected = [
        [np.roll(circulant_perm, k)[indices].min() for k in range(1, 13)]
        for indices in permuted_sets
    ]
    assert minhash.signatures(shingle_sets).tolist() == expected


def test_pairs_at_similarity_threshold_share_lsh_bucket():
    words = [[f"{pair}-{i}" for i in range(50)] for pair in range(2000)]
    minhash = CirculantMinHash()
    sides = [
        build_shingle_sets(pa.array([" ".join(row[word_slice]) for row in words]), 1)
        for word_slice in (slice(45), slice(5, 50))
    ]
    assert abs(np.equal(*map(minhash.signatures, sides)).mean() - 0.8) < 0.01
    assert (
        np.equal(*(minhash.buckets(side).to_pylist() for side in sides))
        .any(axis=1)
        .all()
    )


def test_clusters_match_brute_force(spark, either_size):
    rng = random.Random(7)
    texts = [
        apply_random_edits(generate_text(1, 100), rng, rng.randint(0, 9))
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(100 + i, rng.randint(4, 25))}"
        for i in range(80)
    ]
    source_words = generate_text(3, 300).split()
    texts += [
        " ".join(source_words[start : start + 91])
        for start in (0, 10, 20, 30, 41, 51, 61)
    ]
    texts += [
        generate_text(4, 50),
        generate_text(4, 50).upper().replace(" ", "\t"),
        "ONE",
        "",
        *[generate_text(5, 20)] * 100,
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows).withColumn("kept", lit(0)),
        SimilarityConfig(shingle_words=2),
    )
    assert_result(result_df, RESULT_COLUMNS, brute_force(rows, 2))


def test_finds_all_clusters_when_all_documents_share_one_bucket(spark):
    rng = random.Random(8)
    rows = [
        (i, " ".join(rng.sample("abcdefghijklmn", rng.randint(5, 11))))
        for i in range(200)
    ]
    single_bucket_minhash = CirculantMinHash(bands=1, rows=1, bits=0)
    expected = list(brute_force(rows, 1))
    assert_result(
        find_near_duplicates(
            make_documents_df(spark, rows),
            SimilarityConfig(1, 80, single_bucket_minhash),
        ),
        RESULT_COLUMNS,
        expected,
    )
    assert 50 < sum(is_kept for *_, is_kept in expected) < 180


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (3, other_text),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    expected = [(3, text), (3, other_text), (5, None), (6, None), (None, "x")]
    assert_result(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id text", expected
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
