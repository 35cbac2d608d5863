"""Helpers for small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document to a new JSON file. NaN and infinite values are written as null."""
    text = json.dumps(_replace_non_finite(document), ensure_ascii=False, indent=2)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def write_json_atomically(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file atomically by renaming a temporary file. Use this for files that act as markers."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    write_json(spark, temp_path, document)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has already published {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replace_non_finite(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_replace_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
