"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from transfer_risk.llm.words import to_list_array, split_words

SHINGLE_BATCH_SIZE = 512


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return sorted 64-bit hashes of each text's distinct ``width``-word shingles. Shorter texts use all their words."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.ids]
    remaining = np.cumsum(words.per_text)[words.owners] - np.arange(len(words.ids))
    starts = np.flatnonzero(
        remaining >= np.minimum(width, words.per_text)[words.owners]
    )
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = _mix64(
            shingles
            + word_hashes.take(starts + offset, mode="clip")
            * (remaining[starts] > offset)
        )

    shingles = shingles.view(np.int64)
    text_indices = words.owners[starts]
    is_first_occurrence = np.diff(text_indices, prepend=-1) > 0
    for text_shingles in np.split(shingles, np.flatnonzero(is_first_occurrence)):
        text_shingles.sort()
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    return to_list_array(
        shingles[is_first_occurrence],
        np.bincount(text_indices[is_first_occurrence], minlength=len(texts)),
    )


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of length ``bands * rows`` from two permutations of ``2 ** bits`` slots.

    The first permutation randomizes a set's slots. Signature element k is their minimum under the second
    permutation, circularly shifted by k. All hash values for a shingle are thus one slice of a lookup table.
    With the defaults, two sets with a Jaccard similarity of exactly 0.8 share no band about 5 times in a million.
    """

    bands: int = 40
    rows: int = 6
    bits: int = 21
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        slots = np.arange(1 << self.bits, dtype=np.int32)
        return rng.permutation(slots), rng.permutation(slots)

    def signatures(self, shingle_sets: pa.ListArray) -> np.ndarray:
        initial_perm, circulant_perm = self.permutations
        num_hashes = self.bands * self.rows
        hash_windows = sliding_window_view(
            np.append(circulant_perm[-num_hashes:], circulant_perm), num_hashes
        )
        min_hashes = np.full(
            (len(shingle_sets), num_hashes), len(circulant_perm), np.int32
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            slots = initial_perm[shingles.values.to_numpy() & (len(initial_perm) - 1)]
            for start in range(0, len(slots), SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    hash_windows[slots[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
                    out=signature,
                )
        return min_hashes[:, ::-1]

    def buckets(self, shingle_sets: pa.ListArray) -> pa.ListArray:
        """Return each set's LSH bucket keys: one hash per band, over the band number and its signature values."""
        banded = (
            self.signatures(shingle_sets)
            .reshape(len(shingle_sets), self.bands, self.rows)
            .astype(np.uint64)
        )
        keys = _mix64(
            np.tile(
                np.arange(1, self.bands + 1, dtype=np.uint64), (len(shingle_sets), 1)
            )
        )
        for row in range(self.rows):
            keys = _mix64(keys + banded[:, :, row])
        return to_list_array(
            keys.ravel().view(np.int64), np.full(len(shingle_sets), self.bands)
        )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
