"""Tests for CSV export ingestion. All data is synthetic, and malformed lines are intentional."""

import csv
import gzip
import io
from unittest.mock import patch

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    local_timestamp,
    physical_plan,
    collect_rows,
    settings,
    table,
)
from transfer_risk.features.table import FEATURES, build_features, feature_columns
from transfer_risk.sources import versions
from transfer_risk.sources.csv_exports import TRANSFER_EXPORT, parse_lines, read_lines
from transfer_risk.sources.ingested import TRANSFER_LOG, ingest_cards, ingest_transfers
from transfer_risk.sources.tables import CARD_TXNS_SCHEMA

HEADER = "UserID,EventTime,RecipientID,Amount,Currency,IsFraud"
EVENT_TIME_TEXT = "2021-02-07 17:50:30+03:00"
EVENT_TIMESTAMP = local_timestamp("02-07 17:50:30")


def write_exports(export_dir, files, line_terminator="\n"):
    export_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        content = "".join(line + line_terminator for line in lines).encode()
        (export_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(export_dir)


def parse_exports(spark, path):
    return parse_lines(read_lines(spark.read, path), TRANSFER_EXPORT)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, either_size):
    files = {
        "b 100%+é.csv.gz": [
            ",IsFraud,Currency,Amount,RecipientID,EventTime,UserID",
            f"0,TRUE,RUB,1e3,b,{EVENT_TIME_TEXT},a",
        ],
        "a.csv": [
            '"UserID","EventTime","RecipientID","Amount","Currency","IsFraud","Note"',
            '"x,""y""","2021-02-07 14:50:30.000001+00:00"," b ","-.5","","false","n/a"',
            "",
            ",,,NaN,,,",
            ",,,NaN,,,",
        ],
        "header only.csv": [HEADER],
        "nothing.csv": [],
    }
    log = ingest_transfers(
        spark, write_exports(tmp_path / "in", files, "\r\n"), f"{tmp_path}/out"
    )
    assert collect_rows(log.accepted().orderBy("line_id").drop("line_id")) == [
        (
            "a.csv",
            2,
            'x,"y"',
            local_timestamp("02-07 17:50:30.000001"),
            " b ",
            -0.5,
            None,
            0,
            "train",
        ),
        ("a.csv", 4, *[None] * 6, "unknown"),
        ("a.csv", 5, *[None] * 6, "unknown"),
        ("b 100%+é.csv.gz", 2, "a", EVENT_TIMESTAMP, "b", 1000.0, "RUB", 1, "train"),
    ]
    assert log.quarantined().isEmpty()


def test_malformed_lines_are_quarantined_with_location_and_reason(spark, tmp_path):
    invalid_timestamps = [
        "2021-02-30 10:00:00+03:00",
        "2021-02-07 24:00:00+03:00",
        "2021-02-07 10:00:60+03:00",
        "2021-02-07 10:00:00",
        "2021-02-07T10:00:00+03:00",
        "2021-02-07 10:00:00.1234567+03:00",
        "0000-01-01 00:00:00+00:00",
    ]
    reasons_by_line = {
        f"a,{EVENT_TIME_TEXT},b,1,RUB": "wrong_field_count",
        f"a,{EVENT_TIME_TEXT},b,1,RUB,0,": "wrong_field_count",
        " ": "wrong_field_count",
        ",".join(['"x"'] * 5000): "wrong_field_count",
        f'"a,{EVENT_TIME_TEXT},b,1,RUB,0': "broken_quoting",
        f'"a"x,{EVENT_TIME_TEXT},b,1,RUB,0': "broken_quoting",
        f'a"x,{EVENT_TIME_TEXT},b,1,RUB,0': "broken_quoting",
        '"' + 'x""' * 5000: "broken_quoting",
        HEADER: "bad_event_time",
        **{
            f"a,{timestamp},b,1,RUB,0": "bad_event_time"
            for timestamp in invalid_timestamps
        },
        **{
            f"a,{EVENT_TIME_TEXT},b,{amount},RUB,0": "bad_amount"
            for amount in (" 1", "1d", "0x1p3", "Infinity", "1e", ".", "١")
        },
        **{
            f"a,{EVENT_TIME_TEXT},b,1,RUB,{flag}": "bad_is_fraud"
            for flag in ("2", "yes", "t", "1.0", "1 ")
        },
    }
    files = {
        "faults.csv": [HEADER, *reasons_by_line],
        "short.csv": [
            HEADER.replace("Amount", "amount"),
            f"a,{EVENT_TIME_TEXT},b,1,RUB,0",
        ],
    }
    log = ingest_transfers(
        spark, write_exports(tmp_path / "in", files), f"{tmp_path}/out"
    )

    expected = [
        ("faults.csv", line_number, reason, line)
        for line_number, (line, reason) in enumerate(reasons_by_line.items(), 2)
    ]
    assert_same_rows(
        log.quarantined(),
        [*expected, ("short.csv", 2, "missing_column", files["short.csv"][1])],
    )
    assert log.accepted().isEmpty()


def test_card_exports_require_only_seven_columns(spark, tmp_path):
    lines = [
        "UserID,EventTime,MerchantID,MerchantType,Amount,Country,TransactionSuccessful"
    ]
    lines += [
        f"a,{EVENT_TIME_TEXT},{merchant_id},Аптека,5.,RU,False"
        for merchant_id in (2**63 - 1, 2**63, "7.0")
    ]
    log = ingest_cards(
        spark, write_exports(tmp_path / "in", {"c.csv": lines}), f"{tmp_path}/out"
    )
    assert collect_rows(log.accepted().drop("line_id")) == [
        ("c.csv", 2, "a", EVENT_TIMESTAMP, 2**63 - 1, "Аптека", 5.0, "RU", False)
    ]
    assert_same_rows(
        log.quarantined().select("file_line", "reason"),
        [(3, "bad_merchant_id"), (4, "bad_merchant_id")],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        name: [
            HEADER,
            *[f"{name},,,{line},," if line % 7 else "" for line in range(2, 400)],
        ]
        for name in "ba"
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parsed_df = parse_exports(spark, write_exports(tmp_path, files)).orderBy(
            "line_id"
        )
    expected = [
        (name, line, name, float(line))
        for name in "ab"
        for line in range(2, 400)
        if line % 7
    ]
    assert (
        collect_rows(parsed_df.select("file_name", "file_line", "user_id", "amount"))
        == expected
    )


def test_reads_hidden_exports_once_and_skips_temp_and_marker_files(spark, tmp_path):
    export_names = ["_a.csv", ".b 1%+.csv.gz", "c.csv"]
    files = {
        name: [HEADER, "", f"{name},{EVENT_TIME_TEXT},b,1,RUB,0"]
        for name in [*export_names, ".c.csv.tmp", "_SUCCESS"]
    }
    parsed_df = parse_exports(spark, write_exports(tmp_path, files, "\r\n")).orderBy(
        "line_id"
    )
    assert collect_rows(parsed_df.select("file_name", "file_line", "user_id")) == [
        (name, 3, name) for name in sorted(export_names)
    ]
    assert collect_rows(
        parse_exports(spark, f"{tmp_path}/_a.csv").select("user_id")
    ) == [("_a.csv",)]


def test_only_first_line_is_header_and_plan_has_one_join(spark, tmp_path, as_if_large):
    parsed_df = parse_exports(
        spark,
        write_exports(
            tmp_path, {"a.csv": ["junk", HEADER, f"a,{EVENT_TIME_TEXT},b,1,RUB,0"]}
        ),
    )
    assert physical_plan(parsed_df).count("Join") == 1
    assert_same_rows(
        parsed_df.select("file_line", "reason"),
        [(2, "missing_column"), (3, "missing_column")],
    )


def test_replay_recovers_iso_timestamps_idempotently_after_interruption(
    spark, tmp_path
):
    timestamps = [
        EVENT_TIME_TEXT,
        "2021-02-07T17:50:30+03:00",
        "2021-02-07 14:50:30Z",
        "2021-02-07t14:50:30z",
    ]
    lines = [
        HEADER,
        *[f"a,{timestamp},b,1,RUB,0" for timestamp in timestamps],
        "a,2021-02-07T14:50:30Z,b,lots,RUB,0",
    ]
    export_dir = write_exports(tmp_path / "in", {"t.csv": lines})
    output_dir = f"{tmp_path}/out"
    ingest_transfers(spark, export_dir, output_dir)
    with patch.object(
        versions, "write_json", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        TRANSFER_LOG.replay(spark, output_dir, iso_times=True)
    assert TRANSFER_LOG.stored(spark, output_dir).quarantined().count() == 4

    reference_log = ingest_transfers(
        spark, export_dir, f"{tmp_path}/at-once", iso_times=True
    )
    assert_same_rows(
        reference_log.accepted().select("file_line", "event_time"),
        [(line, EVENT_TIMESTAMP) for line in (2, 3, 4)],
    )
    for iso_times in (True, True, False, True):
        replayed_log = TRANSFER_LOG.replay(spark, output_dir, iso_times)
        assert_same_rows(replayed_log.accepted(), reference_log.accepted())
    assert_same_rows(
        replayed_log.quarantined().select("file_line", "reason"),
        [(5, "bad_event_time"), (6, "bad_amount")],
    )


def test_extra_numeric_columns_become_features(spark, tmp_path):
    files = {
        "a.csv": [
            f",{HEADER},Device age,DeviceID,Note,score,reason",
            f'0,a,{EVENT_TIME_TEXT},b,1,RUB,0,"2.5",77,9,NaN,4',
        ],
        "b.csv": [f"Note,{HEADER},Unnamed: 0", f"fine,a,{EVENT_TIME_TEXT},b,1,RUB,0,1"],
    }
    transfers_df = ingest_transfers(
        spark, write_exports(tmp_path / "in", files), f"{tmp_path}/out"
    ).widened()
    features_df = build_features(
        transfers_df.withColumnRenamed("line_id", "transfer_id"),
        table(spark, CARD_TXNS_SCHEMA, []),
    )
    extra_columns = ("Device_age", "extra_reason", "extra_score")
    assert feature_columns(features_df) == ("amount", *extra_columns, *FEATURES[1:])
    assert collect_rows(features_df.orderBy("transfer_id").select(*extra_columns)) == [
        (2.5, 4.0, None),
        (None, None, None),
    ]


TEXT_STRATEGY = st.text(
    st.sampled_from('",\\ \t ')
    | st.characters(codec="utf-8", exclude_characters="\r\n"),
    max_size=8,
)
RECORD_STRATEGY = st.tuples(
    TEXT_STRATEGY,
    TEXT_STRATEGY,
    st.floats(allow_nan=False, allow_infinity=False),
    TEXT_STRATEGY,
    st.booleans(),
)


@hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(RECORD_STRATEGY, min_size=40, max_size=40),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, tmp_path_factory, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(
        (user, EVENT_TIME_TEXT, *rest) for user, *rest in records
    )
    parsed_df = parse_exports(
        spark,
        write_exports(
            tmp_path_factory.mktemp("exports"), {"t.csv": [HEADER, buffer.getvalue()]}
        ),
    )
    actual = collect_rows(
        parsed_df.orderBy("file_line").select(
            "user_id", "recipient_id", "amount", "currency", "is_fraud"
        )
    )
    assert actual == [
        tuple(None if value == "" else value for value in record) for record in records
    ]
