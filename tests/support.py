"""Shared test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transfer_risk.operators.sizes import SMALL_BYTES_SETTING
from transfer_risk.operators.slicing import MIN_SLICE_ROWS_SETTING
from transfer_risk.session import records_to_df

BANK_TIMEZONE = timezone(timedelta(hours=3))

# Force large-data plans on small inputs: split hot keys and disable small-table optimizations.
LARGE_DATA_CONF = {
    SMALL_BYTES_SETTING: "0",
    MIN_SLICE_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def local_timestamp(local_time: str) -> datetime:
    """Parse ``MM-DD HH:MM[:SS[.ffffff]]`` as a 2021 timestamp in the bank's time zone."""
    return datetime.fromisoformat(f"2021-{local_time}").replace(tzinfo=BANK_TIMEZONE)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).fieldNames()
    return records_to_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples, keeping timestamps timezone-aware."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def _sort_key(row: tuple) -> tuple[list, list]:
    """Build a sort key that compares non-float values first, so rounding error cannot reorder rows."""
    values = [
        value.astimezone(BANK_TIMEZONE) if isinstance(value, datetime) else value
        for value in row
    ]
    exact_key = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in values
    ]
    return exact_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
