"""Read exports whose names start with ``_`` or ``.`` using PyArrow, since Spark's file sources silently skip them."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from transfer_risk.session import records_to_df
from transfer_risk.sources.files import resolve_hadoop_path

# Metadata and temporary files left by writers and file browsers, and in-progress uploads.
IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(committed|started)_\d+|\.DS_Store|.*\.(crc|tmp|part|swp|_COPYING_)"
)

BATCH_BYTES = 1 << 20


def list_hidden_exports(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of hidden files at or directly under ``path``, excluding ``IGNORED_FILE_PATTERN`` matches."""
    uris = []
    for pattern in (path, f"{path}/[_.]*"):
        fs, hadoop_path = resolve_hadoop_path(spark, pattern)
        for status in fs.globStatus(hadoop_path) or []:
            name = status.getPath().getName()
            if (
                name.startswith(("_", "."))
                and status.isFile()
                and not IGNORED_FILE_PATTERN.fullmatch(name)
            ):
                uris.append(status.getPath().toUri().toASCIIString())
    return sorted(uris)


def read_hidden_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read each line as ``value``, with its file's ``escaped_name`` and ``file_path``. One task streams each file."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with io.BufferedReader(
                fs.open_input_stream(path, compression="detect")
            ) as stream:
                while lines := stream.readlines(BATCH_BYTES):
                    values = [
                        line.removesuffix(b"\n").decode("utf-8-sig", "replace")
                        for line in lines
                    ]
                    yield pa.record_batch(
                        {"file_path": [uri] * len(values), "value": values}
                    )

    files_df = records_to_df(
        spark, ({"uri": uri} for uri in uris), "uri string"
    ).repartition(len(uris))
    return files_df.mapInArrow(
        read_partition, "file_path string, value string"
    ).selectExpr(
        "substring_index(file_path, '/', -1) AS escaped_name",
        "file_path",
        "0L AS block_start",
        "value",
    )
