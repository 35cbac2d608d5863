import hashlib
import os
import random
import string
import struct
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, physical_plan, collect_rows
from transfer_risk.llm.bpe import (
    DEFAULT_TOKENIZER,
    BytePairCodec,
    decode,
    encode,
    round_trip,
)
from transfer_risk.llm.corpus import read_documents
from transfer_risk.llm.queries import token_digests

TEXT_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "1",
    "00",
    "é",
    "😀",
    "=",
    "-",
    "<|endoftext|>",
    "<|",
    "the",
    "\x85",
]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    strategies.lists(
        strategies.text()
        | strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_batch_encoding_matches_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_pretokenization_matches_reference_across_unicode_versions(codec, library):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode // 4, 13)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert codec.encode(pa.array([text])).to_pylist() == [
        library.encode(text, add_special_tokens=False).ids
    ]


def test_encodes_million_character_word(codec, library):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=1_000_000))
    assert codec.encode(pa.array([word])).to_pylist() == [
        library.encode(word, add_special_tokens=False).ids
    ]


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = with_edge_case_rows(
        [
            "a" * 20_001,
            "x<|endoftext|> y",
            generate_text(1, 1500).replace(" ", "").replace(".", ""),
        ]
    )
    docs = make_documents_df(spark, rows).withColumn("token_ids", lit("old"))
    expected = [
        (i, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for i, text in rows
    ]
    assert_result(
        decode(encode(docs, codec), codec), "doc_id token_ids decoded", expected
    )
    assert_result(round_trip(docs, codec), "doc_id token_ids decoded", expected)


def test_decode_handles_invalid_token_sequences(spark, codec, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    tokens_df = make_documents_df(
        spark,
        [(None,), ([64, None, -1, 10**6, 65],), (partial_emoji_ids,)],
        "token_ids array<int>",
    )
    assert_result(
        decode(tokens_df, codec),
        "decoded",
        [("",), ("ab",), (library.decode(partial_emoji_ids),)],
    )


def test_empty_table(spark, codec):
    assert round_trip(make_documents_df(spark, []), codec).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_digests_match_reference(spark, small_bank, library):
    def compute_digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result_df = token_digests(spark, small_bank)
    rows = collect_rows(read_documents(spark, small_bank).select("doc_id", "text"))
    assert_same_rows(
        result_df, [(doc_id, *compute_digests(text)) for doc_id, text in rows]
    )
    assert physical_plan(result_df).count(
        "in_chunks"
    ) == 1 and "Exchange" not in physical_plan(result_df)
