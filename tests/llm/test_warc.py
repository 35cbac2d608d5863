import base64
import gzip
import hashlib
import random
import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given, settings, strategies

from tests.llm.corpora import make_documents_df, with_edge_case_rows
from tests.support import assert_same_rows, local_timestamp, collect_rows, table
from transfer_risk.llm.capture_index import (
    ExternalMerge,
    build_index,
    summarize_captures,
    merge_sorted_runs,
    sort_lines,
)
from transfer_risk.llm.warc import read_archives, write_archives

PAGES_SCHEMA = "page_id bigint, html string, url string"


@settings(database=None)
@given(
    strategies.lists(strategies.lists(strategies.text("ab", max_size=3)).map(sorted))
)
def test_loser_tree_merges_arbitrary_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(line for run in runs for line in run)


def test_multi_pass_external_merge_sort_handles_duplicates(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("ab é😀￮", k=rng.randint(0, 4))) for _ in range(600)
    ] + ["ab"] * 300
    lines_df = table(spark, "line string", zip(lines)).repartition(3)
    sorted_df = sort_lines(
        lines_df, ExternalMerge(run_lines=70, block_lines=3, fan_in=3)
    )
    assert sorted(collect_rows(sorted_df)) == list(enumerate(sorted(lines)))


def test_edge_case_pages_round_trip(spark, tmp_path, either_size):
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: é",
        *(f"https://b.example/{i}" for i in range(4)),
    ]
    htmls = [
        "<p>copy</p>",
        "<p>one\r\n\r\nWARC/1.1\r\n</p>",
        *["<p>copy</p>"] * 30,
        "<p>last</p>",
    ]
    rows = [(*row, urls[i % 7]) for i, row in enumerate(with_edge_case_rows(htmls))]
    rows += [rows[32], (-5, "<p>copy</p>", None)]
    manifest_df = write_archives(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "a b"),
        max_archive_bytes=1500,
    )
    captures = read_archives(manifest_df, payloads=True).collect()

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        canonical_id = max(
            (
                i
                for i, other_html, _ in rows
                if (other_html or "") == (html or "") and i is not None
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *record_fields,
        )

    actual = [
        (
            c.page_id,
            c.payload_bytes,
            c.payload_digest,
            c.record_type,
            c.refers_to,
            c.payload,
        )
        for c in captures
    ]
    assert_same_rows(
        actual, [build_expected_row(page_id, html) for page_id, html, _ in rows]
    )
    assert manifest_df.count() > 3 and sum(
        row.records for row in manifest_df.collect()
    ) == len(rows)

    files = {
        capture.archive: Path(unquote(urlparse(capture.archive).path)).read_bytes()
        for capture in captures
    }
    records = [
        gzip.decompress(files[c.archive][c.offset : c.offset + c.length])
        for c in captures
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    response_ids = re.findall(rb"response\r\nWARC-Record-ID: (.*)", b"".join(records))
    assert (
        set()
        < set(re.findall(rb"WARC-Refers-To: (.*)", b"".join(records)))
        <= set(response_ids)
    )


def test_each_archive_is_read_in_a_separate_partition(spark, tmp_path):
    pages_df = spark.range(0, 12, numPartitions=12).selectExpr(
        "id AS page_id", "string(id) AS html", "'' AS url"
    )
    captures_df = read_archives(write_archives(pages_df, str(tmp_path / "archives")))
    archives, partition_ids = zip(
        *collect_rows(captures_df.selectExpr("archive", "spark_partition_id()"))
    )
    assert len(set(archives)) == len(set(partition_ids)) == 12


def test_index_sorts_captures_by_url_key_and_timestamp(spark, tmp_path):
    pages = [
        (
            1,
            "new",
            "https://WWW.Example.org:443/A?b=2&a=1#top",
            local_timestamp("03-14 10:00"),
        ),
        (2, "old", "http://example.org/a?a=1&b=2", local_timestamp("01-01 03:00")),
        (3, "old", "http://guest@blog.example.org", local_timestamp("02-01 03:00")),
        (4, "old", "http://example.com/z", None),
        (5, "old", None, None),
    ]
    pages_df = table(spark, f"{PAGES_SCHEMA}, fetched timestamp", pages)
    index_df = build_index(
        read_archives(
            write_archives(
                pages_df, str(tmp_path / "out"), "fetched", min_revisit_bytes=4
            )
        )
    )
    assert sorted(
        collect_rows(index_df.select("position", "page_id", "record_type"))
    ) == [
        (position, page_id, "response")
        for position, page_id in enumerate([5, 4, 2, 1, 3])
    ]
    assert sorted(collect_rows(summarize_captures(index_df))) == [
        ("about:blank)/", 0, 1, "19700101000000", "19700101000000"),
        ("com,example)/z", 1, 1, "19700101000000", "19700101000000"),
        ("org,example)/a?a=1&b=2", 2, 2, "20210101000000", "20210314070000"),
        ("org,example,blog)/", 4, 1, "20210201000000", "20210201000000"),
    ]


def test_truncated_archive_raises_error(spark, tmp_path):
    # Deliberately corrupt the archive by truncating its only record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n\r\n")[:-9]
    )
    with pytest.raises(Exception, match="ends inside the record"):
        read_archives(
            table(spark, "archive string", [((tmp_path / "cut.warc.gz").as_uri(),)])
        ).collect()


def test_empty_table(spark, tmp_path):
    assert (
        build_index(
            read_archives(
                write_archives(
                    make_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out")
                )
            )
        ).count()
        == 0
    )
