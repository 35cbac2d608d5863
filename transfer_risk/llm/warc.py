"""Read and write WARC 1.1 archives of pages, with payload deduplication.

Each record is a separate gzip member, so an index can address it by offset. Tasks open files through
pyarrow, which supports local and mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    make_valid_utf8,
    struct,
    unix_seconds,
)

from transfer_risk.functions.values import aliased_columns
from transfer_risk.llm.words import map_records
from transfer_risk.operators.joins import lookup_join
from transfer_risk.sources.files import resolve_hadoop_path, store

MAX_ARCHIVE_BYTES = 256 << 20
GZIP_LEVEL = 3
READ_BYTES = 16 << 10

CAPTURES_SCHEMA = (
    "page_id bigint, url string, timestamp string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, offset bigint, length bigint"
)

# Profile URI defined by the WARC standard for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    timestamp_col: str | None = None,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a response and the rest as revisit records that reference it and omit the payload.
    ``timestamp_col`` optionally names the capture time column. The manifest, also saved as ``manifest`` in
    ``output_dir``, lists each ``archive`` and its ``records`` count. Each task attempt writes its own files
    and only successful attempts are listed, so executor loss cannot duplicate records in the listed archives.

    Null HTML becomes an empty payload, a null URL ``about:blank`` and a null timestamp the Unix epoch.
    Spaces, control characters and non-ASCII text in a URL are percent-encoded. Null IDs sort first, and all
    rows tied on the largest ID, including duplicates, are written as responses. Pages are never truncated,
    other columns are ignored, and empty input produces an empty manifest.
    """
    epoch_seconds = (
        coalesce(unix_seconds(timestamp_col), lit(0)) if timestamp_col else lit(0)
    )
    records = pages.select(
        struct(
            "page_id",
            make_valid_utf8("url").alias("url"),
            epoch_seconds.alias("second"),
        ).alias("capture"),
        expr("binary(coalesce(html, '')) AS payload"),
    ).selectExpr("*", "unhex(sha1(payload)) AS digest")
    originals = (
        records.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(*aliased_columns(original="max(capture)", copies="count(*)"))
        .filter("copies > 1")
        .drop("copies")
    )
    hadoop_fs, hadoop_path = resolve_hadoop_path(pages.sparkSession, output_dir)
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            archive_uri = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            fs, path = FileSystem.from_uri(archive_uri)
            with fs.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for row in chain([first_row], rows):
                    stream.write(
                        gzip.compress(_serialize_record(**row), GZIP_LEVEL, mtime=0)
                    )
                    record_count += 1
                    if stream.tell() >= max_archive_bytes:
                        break
            yield {"archive": archive_uri, "records": record_count}

    joined_df = lookup_join(records, originals, ["digest"], ["capture"])
    return store(
        map_records(joined_df, write_partition, "archive string, records bigint"),
        f"{output_dir}/manifest",
    )


def read_archives(manifest: DataFrame, payloads: bool = False) -> DataFrame:
    """Read each ``archive`` in the manifest into ``CAPTURES_SCHEMA`` rows, using one task per file.

    Set ``payloads`` to include the ``payload`` column. A response's size and digest are computed from its
    payload, and a mismatch with the declared digest raises an error. A revisit takes both from its headers
    and has a null payload. Other record types are skipped.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            fs, path = FileSystem.from_uri(row["archive"])
            with fs.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    if capture := _parse_record(record):
                        payload = capture["payload"] if payloads else None
                        yield capture | row | {
                            "offset": offset,
                            "length": length,
                            "payload": payload,
                        }

    # Partition by range: round-robin starts each manifest file's few rows at a random partition, causing collisions.
    archives = manifest.select("archive").repartitionByRange(
        max(1, manifest.count()), "archive"
    )
    return map_records(
        archives, read_partition, CAPTURES_SCHEMA + ", payload binary" * payloads
    )


def _serialize_record(
    capture: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    fields = {"WARC-Type": "revisit" if is_revisit else "response"}
    fields |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID"),
        _record_identity(capture, digest),
    )
    if is_revisit:
        names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
            "Refers-To-Page-ID",
        )
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            **dict(zip(names, _record_identity(original, digest))),
        }
    fields |= {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", fields) + block + BLANK_LINE


def _record_identity(capture: dict, digest: bytes) -> tuple[str, str, str, int | None]:
    """Return the record ID, URI, date and page ID. The record ID is deterministic, so a revisit can recompute it."""
    uri = quote(capture["url"] or "about:blank", safe=string.punctuation)
    date = (
        datetime.fromtimestamp(capture["second"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri} {date} {capture['page_id']} {digest.hex()}"
    )
    return f"<{record_id.urn}>", uri, date, capture["page_id"]


def _serialize_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict | None:
    fields, body = _split_headers_and_body(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(
        body[: int(fields["content-length"])]
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _get_int_field(http_headers, "content-length")
        digest = declared_digest
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and declared_digest != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _get_int_field(fields, "page-id"),
        "url": fields["warc-target-uri"],
        "timestamp": re.sub(r"\D", "", fields["warc-date"])[:14],
        "record_type": fields["warc-type"],
        "refers_to": _get_int_field(fields, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, stream.read(READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise EOFError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length
