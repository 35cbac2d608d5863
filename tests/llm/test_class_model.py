import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows
from transfer_risk.llm.class_model import END_TOKEN, ClassModel, ClassModelSettings
from transfer_risk.llm.exchange import insertion_gains, mutual_information
from transfer_risk.llm.queries import language_model_scores


def tokenize_text(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        END_TOKEN,
    ]


def brute_force(train_rows, rows, word_to_class, classes):
    """Recompute the expected scores from scratch, reusing only the model's class assignments."""
    train_tokens = [token for _, text in train_rows for token in tokenize_text(text)]
    token_counts = Counter(train_tokens)
    class_counts = Counter(map(word_to_class.get, train_tokens))
    bigram_counts = Counter(
        zip(
            map(word_to_class.get, [END_TOKEN, *train_tokens]),
            map(word_to_class.get, train_tokens),
        )
    )
    class_vocab_sizes = Counter(map(word_to_class.get, token_counts))
    for doc_id, text in rows:
        tokens = tokenize_text(text)
        unigram_score = sum(
            math.log10(
                (token_counts[token] + 1) / (len(train_tokens) + len(token_counts) + 1)
            )
            for token in tokens
        )
        score = sum(
            math.log10(
                (bigram_counts[a, b] + 1)
                / (class_counts[a] + classes)
                * (token_counts[token] + 1)
                / (class_counts[b] + class_vocab_sizes[b] + 1)
            )
            for token, a, b in zip(
                tokens,
                map(word_to_class.get, [END_TOKEN, *tokens]),
                map(word_to_class.get, tokens),
            )
        )
        n_known = sum(token in token_counts for token in tokens)
        yield doc_id, len(tokens), n_known, unigram_score, score, 10 ** (
            -score / len(tokens)
        )


def test_scores_match_brute_force(spark, either_size):
    train_rows = with_edge_case_rows(
        [
            *(generate_text(i, 80, 300) for i in range(20)),
            "long" * 30 + " " + "long" * 30,
        ]
    )
    settings = ClassModelSettings(
        5,
        own_units=20,
        pooled_units=16,
        min_count=2,
        held_words=2500,
        tokens_per_lane=400,
    )
    model = ClassModel.train(make_documents_df(spark, train_rows), settings)
    rows = [*train_rows, (90, "unseen WORDS 🙂 a A"), (91, generate_text(91, 50, 9000))]
    words = sorted({token for _, text in rows for token in tokenize_text(text)})
    word_to_class = dict(
        zip(words, model.class_of_unit[model.lexicon.look_up(pa.array(words))[0]])
    )
    scored_df = model.score(
        make_documents_df(spark, rows).withColumn("score", lit("old"))
    )
    columns = ["doc_id", "n_tokens", "n_known", "unigram_score", "score", "perplexity"]
    assert_same_rows(
        scored_df.select(columns), brute_force(train_rows, rows, word_to_class, 5)
    )
    assert_result(scored_df, "doc_id text", rows)
    assert 20 < len(model.lexicon.words) < len(words) / 2


def test_insertion_gains_match_likelihood_deltas():
    rng = np.random.default_rng(0)
    sequence = rng.integers(9, size=500)
    assignment = np.array([4, 0, 1, 2, 3, 0, 1, 2, 0])

    def count_class_bigrams(target_class):
        classes = np.append(target_class, assignment[1:])[sequence]
        return (
            np.bincount(classes * 5 + np.roll(classes, -1), minlength=25)
            .reshape(5, 5)
            .astype(float)
        )

    isolated_counts = count_class_bigrams(4)
    gains = insertion_gains(
        isolated_counts[:4, :4],
        isolated_counts[:4, 4],
        isolated_counts[4, :4],
        isolated_counts[4, 4],
    )
    likelihoods = np.array(
        [
            500 * mutual_information(count_class_bigrams(target_class))
            for target_class in range(4)
        ]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_exchange_clustering_recovers_synthetic_parts_of_speech(spark):
    rng = random.Random(0)
    pos_tags = ("article", "noun", "verb")
    rows = [
        (i, " ".join(f"{tag}{rng.randrange(12)}" for tag in pos_tags * 5))
        for i in range(200)
    ]
    model = ClassModel.train(
        make_documents_df(spark, rows), ClassModelSettings(classes=6, pooled_units=4)
    )
    class_tag_pairs = {
        (class_id, word.rstrip("0123456789"))
        for word, _, class_id in collect_rows(model.word_classes())
    }
    assert len(class_tag_pairs) == len(
        dict(class_tag_pairs)
    ), "a class mixes parts of speech"


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_bank
):
    scores = language_model_scores(spark, small_bank).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scores
    )
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_empty_tables(spark):
    model = ClassModel.train(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    scored_df = model.score(make_documents_df(spark, [(1, "a b")])).select(
        "n_tokens", "n_known", "unigram_score", "perplexity"
    )
    assert_same_rows(scored_df, [(3, 0, 0.0, 64.0)])
