"""Executor-side helpers for processing bounded-size batches and tokenizing texts into flat word arrays."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the text, so batches are processed in chunks of about this size.
CHUNK_BYTES = 2 << 20
RECORD_BATCH_SIZE = 128
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Flattened words of several texts, in order: each word's ``vocabulary`` index (``ids``) and text index (``owners``)."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace (spaces, tabs and line breaks), dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` without splitting a text. Nulls become empty strings."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in chunks, as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.concat_arrays(
                [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
            )
            for texts in batches
        )
        _release_memory()

    _use_small_batches(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(make_valid_utf8(column))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing memory after each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    _use_small_batches(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator as dictionaries, keeping only a few in memory at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, RECORD_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), RECORD_BATCH_SIZE)
        )
        for results in batched(
            func(record for chunk in chunks for record in chunk.to_pylist()),
            RECORD_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return map_batches(df, process_batches, schema)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths, dtype=np.int64)), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the user set it. The 64 MB default costs an executor hundreds of MB off-heap."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))


def _release_memory() -> None:
    """Free task memory so that a reused Python worker does not hold it while the JVM runs other stages."""
    # Closures from earlier tasks, and the arrays they reference, can be kept alive by reference cycles.
    gc.collect()
    pa.default_memory_pool().release_unused()
