"""Corpus table readers, row keys, and helpers for joining operator results back to their input rows."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from transfer_risk.operators.sizes import is_small
from transfer_risk.operators.slicing import SLICE, Slicing

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ROW_KEY = "row_key"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with the columns in ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages (``page_id``, ``url``, ``html``)."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a struct of the row's ``id`` and a ``content`` hash, to shuffle in place of the full row.

    Struct comparison is null-safe, so the key joins even when the ID is null. Duplicate content under
    different IDs gets different keys, so a large group of duplicates does not create a hot key.
    """
    hash_inputs = [
        expr for name in content_columns for expr in (isnull(name), col(name))
    ]
    return struct(
        col(id_column).alias("id"), xxhash64(*hash_inputs).alias("content")
    ).alias(ROW_KEY)


def document_key() -> Column:
    return row_key("doc_id", "text")


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_working_{suffix}") not in existing_names
    )


def join_by_row_key(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the materialized ``results_df``, which has at most one row per ``ROW_KEY``. Unmatched rows get nulls.

    Texts are shuffled here only if they are used downstream and the results are too large to broadcast.
    """
    temp_column = unused_column_name(df)
    keyed_df = df.withColumn(temp_column, key).drop(
        *(column for column in results_df.columns if column != ROW_KEY)
    )
    return keyed_df.join(
        broadcast_if_small(results_df.withColumnRenamed(ROW_KEY, temp_column)),
        temp_column,
        "left",
    ).drop(temp_column)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return broadcast(materialized_df) if is_small(materialized_df) else materialized_df


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, given as ``name="SQL"``."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_column = unused_column_name(df)
    struct_df = df.withColumn(temp_column, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_column)[field]
            for field in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def with_range_id(ranges: Slicing, df: DataFrame) -> DataFrame:
    """Add each row's range ID within the global sort order, even if there is only one range."""
    return ranges.assign(df) if ranges.cuts else df.withColumn(SLICE, lit(0))


def compute_range_offsets(ranges: Slicing, ranged_df: DataFrame) -> tuple[Column, int]:
    """Return a column counting the rows in all preceding ranges, and the total count. Collects one count per range."""
    range_sizes = dict(ranged_df.groupBy(SLICE).count().collect())
    *offsets, total = accumulate(
        (range_sizes.get(range_id, 0) for range_id in range(len(ranges.cuts) + 1)),
        initial=0,
    )
    return (
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]"),
        total,
    )


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({expr}) = octet_length({expr}), lower({expr}), {translated})"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row, which Spark does not guarantee inside lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def apply_text_edits(text: Column, edits: Column) -> Column:
    """Apply an array of ``(first_byte, end_byte, replacement)`` edits to a text, in time linear in its length.

    Both offsets must be in ascending order. If edits overlap, only the first one's replacement is used.
    """

    def rebuild_text(text_bytes: Column, edits: Column) -> Column:
        def get_unedited_segment(index: Column, end: Column) -> Column:
            start = coalesce(get(edits, index - 1)["end_byte"], lit(0))
            return when(
                end >= start,
                substring(text_bytes, start + 1, end - start).cast("string"),
            )

        segments = transform(
            edits,
            lambda edit, i: concat(
                get_unedited_segment(i, edit["first_byte"]), edit["replacement"]
            ),
        )
        return concat(
            array_join(segments, ""),
            get_unedited_segment(size(edits), length(text_bytes)),
        )

    inputs = struct(
        make_valid_utf8(text).cast("binary").alias("data"), edits.alias("edits")
    )
    return when(
        size(edits) > 0,
        evaluate_once(inputs, lambda x: rebuild_text(x["data"], x["edits"])),
    ).otherwise(text)
