"""Byte-level BPE encoding and decoding, with merges vectorized in NumPy across all words in a batch."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from transfer_risk.llm.corpus import with_struct_fields
from transfer_risk.llm.words import to_list_array, to_struct_array, per_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Standard byte-level pre-tokenization pattern. It splits text into words, and merges apply within each word.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairCodec:
    """Array-backed BPE tokenizer. Its size is fixed by the tokenizer file, so it is serialized with each task."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    joinable_bytes: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_id_by_rank: np.ndarray
    added_ids: dict[str, int]
    too_new: dict[int, str]

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text("utf-8")
        )
        _validate_byte_level_bpe(spec)
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)
        }
        vocab = spec["model"]["vocab"]
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in added_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_ids.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        # Append a maximum-value sentinel so that binary search always returns an in-bounds index.
        pair_keys = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in merges),
                np.iinfo(np.int64).max,
            ]
        )
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            token_bytes=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            joinable_bytes=joinable,
            sorted_pairs=np.sort(pair_keys),
            pair_ranks=np.argsort(pair_keys).astype(np.int32),
            merged_id_by_rank=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            added_ids=added_ids,
            too_new=dict.fromkeys(_unsupported_code_points(), "#"),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE once per distinct word in the batch."""
        pretokenized = self._cut(texts, PRETOKENIZE_PATTERN.findall)
        words = pretokenized.flatten().dictionary_encode()
        if any(
            ord(char) in self.too_new
            for char in set("".join(words.dictionary.to_pylist()))
        ):
            pretokenized = self._cut(texts, self._words_with_new_letters_as_symbols)
            words = pretokenized.flatten().dictionary_encode()
        added_indices = pc.index_in(
            words.dictionary, pa.array(self.added_ids.keys(), pa.string())
        )
        added_tokens = pa.array(
            [[token_id] for token_id in self.added_ids.values()], pa.list_(pa.int32())
        )
        tokens = pc.coalesce(
            added_tokens.take(added_indices), self._merge(words.dictionary)
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pretokenized.offsets), tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = self.token_bytes.take(
            pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.token_bytes))
            )
        )
        text_bytes = pc.binary_join(
            to_list_array(
                pieces.fill_null(b""), token_ids.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )

    def _cut(
        self, texts: pa.Array, split_words: Callable[[str], list[str]]
    ) -> pa.ListArray:
        def pretokenize(text: str) -> list[str]:
            matched_tokens = [token for token in self.added_ids if token in text]
            if not matched_tokens:
                return split_words(text)
            parts = regex.split(r"(\L<tokens>)", text, tokens=matched_tokens)
            return [
                word
                for i, part in enumerate(parts)
                for word in ([part] if i % 2 else split_words(part))
            ]

        return pa.array(
            [pretokenize(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )

    def _words_with_new_letters_as_symbols(self, text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in PRETOKENIZE_PATTERN.finditer(text.translate(self.too_new))
        ]

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to all words in one flat array. Each pass merges every segment's lowest-rank pairs.

        Words are first split into segments between bytes that never merge, or a very long word would need a pass per rank.
        Segments with no mergeable pairs are removed from the array, and ranks are recomputed only next to a merge.
        """
        data = np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        word_ids = np.repeat(np.arange(len(words)), pc.binary_length(words).to_numpy())
        is_segment_start = np.diff(word_ids, prepend=-1) > 0
        is_segment_start[1:] |= ~self.joinable_bytes[data[:-1], data[1:]]
        symbols = self.byte_ids[data]
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32) - 1
        ranks = self._ranks(symbols, segment_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_segment_ids = [segment_ids[:0]]
        while len(symbols):
            starts = np.append(
                0, np.flatnonzero(segment_ids[1:] != segment_ids[:-1]) + 1
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(segment_ids)),
            )
            is_active = min_ranks != NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_segment_ids.append(segment_ids[~is_active])

            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self.merged_id_by_rank[ranks[merge_positions]]
            ranks[merge_positions] = -1
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            segment_ids = segment_ids[is_active]
            ranks = ranks[is_active]
            updated_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.append(
                updated_positions[updated_positions > 0] - 1, updated_positions
            )
            ranks[stale_positions] = self._ranks(symbols, segment_ids, stale_positions)
        symbols = np.concatenate(finished_symbols)
        segment_ids = np.concatenate(finished_segment_ids)
        tokens_per_word = np.bincount(
            word_ids[is_segment_start][segment_ids], minlength=len(words)
        )
        return to_list_array(
            symbols[np.argsort(segment_ids, kind="stable")], tokens_per_word
        )

    def _ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position by binary search over the sorted pair keys."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pair_keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        pair_indices = np.searchsorted(self.sorted_pairs, pair_keys)
        in_same_segment = (next_positions > positions) & (
            segment_ids[positions] == segment_ids[next_positions]
        )
        return np.where(
            in_same_segment & (self.sorted_pairs[pair_indices] == pair_keys),
            self.pair_ranks[pair_indices],
            NO_MERGE,
        )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation, padding or BOS/EOS tokens.

    Added tokens in the text, such as the end-of-text token, are encoded as their own ids. Null or empty text
    yields no tokens. Rows are encoded independently with no shuffle, so ids and duplicates do not matter,
    and empty input produces empty output. An existing ``token_ids`` column is overwritten.
    """
    return docs.withColumn("token_ids", per_text(codec.encode, "array<int>"))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``decoded`` column, overwriting any existing one.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def round_trip(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single Python UDF, also adding ``n_tokens``.

    If ``packed`` is set, ``token_ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            token_ids=(
                pa.array([row.values.to_numpy().astype("<u4").tobytes() for row in ids])
                if packed
                else ids
            ),
            decoded=codec.decode(ids),
        )

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_struct_fields(docs, per_text(round_trip_batch, schema))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _unsupported_code_points() -> list[int]:
    """Return letters and digits from a newer Unicode version than ``tokenizers`` supports.

    It pre-tokenizes them as symbols, so this codec must do the same.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    return [
        ord(char)
        for pattern, sample_char in ((r"\p{L}", "a"), (r"\p{N}", "1"))
        for char in regex.findall(pattern, all_chars)
        if unicodedata.category(char) == "Cn"
        and len(pre_tokenizer.pre_tokenize_str(sample_char + char)) > 1
    ]


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalisation, word markers or dropout is supported"
        )
