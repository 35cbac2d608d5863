"""Test streaming jobs against brute-force results, with out-of-order rows and a replayed micro-batch."""

import math
import os
import random
from collections import defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_bank import make_tables
from tests.support import assert_same_rows, local_timestamp, table
from tests.test_csv_exports import HEADER, EVENT_TIME_TEXT, write_exports
from transfer_risk.sources.tables import CARD_TXNS_SCHEMA, TRANSFERS_SCHEMA
from transfer_risk.streaming.accounts import AccountState
from transfer_risk.streaming.bursts import SenderBursts
from transfer_risk.streaming.declines import DeclinesBeforeTransfer
from transfer_risk.streaming.fan_in import RecipientFanIn
from transfer_risk.streaming.hourly import HourlyFraudRate
from transfer_risk.streaming.ingest import TransferFileIngest

BANK_TABLES = make_tables()
ID, SENDER, TIME_SENT, RECIPIENT, AMOUNT, _, LABEL = range(7)
DATED_TRANSFERS = [row for row in BANK_TABLES["transfers"] if row[TIME_SENT]]


def split_in_half(rows):
    return [rows[: len(rows) // 2], rows[len(rows) // 2 :]]


def process_available_batches(job, streams, crash_after_writing=False):
    """Process all available input, optionally failing after the job writes but before Spark commits the batch."""
    if not crash_after_writing:
        return job.start(*streams, availableNow=True).awaitTermination()
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise InterruptedError("power cut")

    with patch.object(job, "apply", apply_and_crash), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        process_available_batches(job, streams)


def replay(spark, tmp_path, job_factory, batches_by_schema):
    """Write and process each batch in turn, restarting the job each time. The first batch fails and is retried."""
    input_dirs = {
        schema: f"{tmp_path}/feed-{index}"
        for index, schema in enumerate(batches_by_schema)
    }
    for index, batches in enumerate(zip(*batches_by_schema.values(), strict=True)):
        for schema, rows in zip(batches_by_schema, batches):
            table(spark, schema, rows).coalesce(2).write.mode("append").parquet(
                input_dirs[schema]
            )
        streams = [
            spark.readStream.schema(schema).parquet(path)
            for schema, path in input_dirs.items()
        ]
        if index == 0:
            process_available_batches(
                job_factory(spark, f"{tmp_path}/job"), streams, crash_after_writing=True
            )
        process_available_batches(job_factory(spark, f"{tmp_path}/job"), streams)
    return job_factory(spark, f"{tmp_path}/job").result()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, row in pairs:
        groups[key].append(row)
    return groups.items()


def sum_finite_amounts(rows):
    return math.fsum(
        row[AMOUNT]
        for row in rows
        if row[AMOUNT] is not None and math.isfinite(row[AMOUNT])
    )


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def test_hourly_fraud_rate(spark, tmp_path):
    expected = []
    for hour, rows in group_by_key(
        (row[TIME_SENT].replace(minute=0, second=0, microsecond=0), row)
        for row in DATED_TRANSFERS
    ):
        labels = [row[LABEL] for row in rows if row[LABEL] in (0, 1)]
        expected.append(
            (
                hour,
                len(rows),
                sum(labels),
                sum(labels) / len(labels) if labels else None,
                sum_finite_amounts(rows),
            )
        )
    assert_same_rows(
        replay(
            spark,
            tmp_path,
            HourlyFraudRate,
            {TRANSFERS_SCHEMA: split_in_half(BANK_TABLES["transfers"])},
        ),
        expected,
    )


def test_recipient_fan_in(spark, tmp_path, either_size):
    def get_window_starts(event_time):
        latest_start = event_time.replace(
            minute=event_time.minute // 15 * 15, second=0, microsecond=0
        )
        return [latest_start - timedelta(minutes=15 * offset) for offset in range(4)]

    valid_transfers = [
        row for row in DATED_TRANSFERS if None not in (row[SENDER], row[RECIPIENT])
    ]
    expected = [
        (*key, distinct(rows, SENDER), len(rows), sum_finite_amounts(rows))
        for key, rows in group_by_key(
            ((row[RECIPIENT], start), row)
            for row in valid_transfers
            for start in get_window_starts(row[TIME_SENT])
        )
        if distinct(rows, SENDER) >= 5
    ]
    assert expected
    assert_same_rows(
        replay(
            spark,
            tmp_path,
            RecipientFanIn,
            {TRANSFERS_SCHEMA: split_in_half(BANK_TABLES["transfers"])},
        ),
        expected,
    )


def test_account_state(spark, tmp_path, either_size):
    expected = []
    for role, account_col, counterparty_col in (
        ("sender", SENDER, RECIPIENT),
        ("recipient", RECIPIENT, SENDER),
    ):
        for account, rows in group_by_key(
            (row[account_col], row)
            for row in DATED_TRANSFERS
            if row[account_col] is not None
        ):
            total = sum_finite_amounts(rows)
            last_time = max(row[TIME_SENT] for row in rows)
            expected.append(
                (
                    account,
                    role,
                    len(rows),
                    total,
                    total / len(rows),
                    distinct(rows, counterparty_col),
                    last_time,
                )
            )
    assert_same_rows(
        replay(
            spark,
            tmp_path,
            AccountState,
            {TRANSFERS_SCHEMA: split_in_half(BANK_TABLES["transfers"])},
        ),
        expected,
    )


def test_sender_bursts(spark, tmp_path, either_size):
    bursts = []
    for row in sorted(
        (row for row in DATED_TRANSFERS if row[SENDER] is not None),
        key=lambda row: row[SENDER : TIME_SENT + 1],
    ):
        previous = bursts[-1][-1] if bursts else None
        if (
            previous
            and previous[SENDER] == row[SENDER]
            and row[TIME_SENT] - previous[TIME_SENT] <= timedelta(minutes=10)
        ):
            bursts[-1].append(row)
        else:
            bursts.append([row])
    expected = [
        (
            *burst[0][SENDER : TIME_SENT + 1],
            burst[-1][TIME_SENT],
            len(burst),
            distinct(burst, RECIPIENT),
            sum_finite_amounts(burst),
        )
        for burst in bursts
        if len(burst) >= 3
    ]
    assert_same_rows(
        replay(
            spark,
            tmp_path,
            SenderBursts,
            {TRANSFERS_SCHEMA: split_in_half(BANK_TABLES["transfers"])},
        ),
        expected,
    )


def test_late_transfer_merges_two_stored_bursts(spark, tmp_path, as_if_large):
    def make_transfers(*minutes):
        return [
            (
                m,
                "a",
                local_timestamp("02-01 10:00") + timedelta(minutes=m),
                f"r{m % 2}",
                1.0,
                "RUB",
                0,
            )
            for m in minutes
        ]

    on_time_rows = make_transfers(11, 12, 13, *range(33, 124, 10), 134)
    result = replay(
        spark,
        tmp_path,
        SenderBursts,
        {TRANSFERS_SCHEMA: [on_time_rows, make_transfers(23, 1)]},
    )
    assert_same_rows(
        result,
        [
            (
                "a",
                local_timestamp("02-01 10:01"),
                local_timestamp("02-01 12:03"),
                15,
                2,
                15.0,
            )
        ],
    )


def test_declines_before_transfer(spark, tmp_path, either_size):
    declines_by_user = dict(
        group_by_key(
            (user, time)
            for user, time, *_, outcome in BANK_TABLES["card_txns"]
            if time and outcome is False
        )
    )
    expected = []
    for row in (row for row in DATED_TRANSFERS if row[SENDER] is not None):
        start, end = row[TIME_SENT] - timedelta(hours=1), row[TIME_SENT]
        decline_times = [
            time
            for time in declines_by_user.get(row[SENDER], [])
            if start <= time < end
        ]
        if decline_times:
            expected.append(
                (row[ID], row[SENDER], len(decline_times), max(decline_times))
            )
    shuffled_cards = random.Random(0).sample(
        BANK_TABLES["card_txns"], len(BANK_TABLES["card_txns"])
    )
    batches_by_schema = {
        TRANSFERS_SCHEMA: split_in_half(BANK_TABLES["transfers"]),
        CARD_TXNS_SCHEMA: split_in_half(shuffled_cards),
    }
    assert_same_rows(
        replay(spark, tmp_path, DeclinesBeforeTransfer, batches_by_schema), expected
    )


def test_ingests_each_file_exactly_once_regardless_of_name_or_age(spark, tmp_path):
    # Synthetic exports; "garbage" simulates a corrupt record.
    undated_lines = [HEADER, "a,,b,,RUB,"]
    first_batch = {
        "b.csv": [
            HEADER,
            f"a,{EVENT_TIME_TEXT},b,5,RUB,1",
            f"a,{EVENT_TIME_TEXT},b,5,RUB,1",
            "garbage",
        ],
        "_a.csv": undated_lines,
    }
    second_batch = {
        "a.csv.gz": undated_lines,
        "c.csv": [HEADER],
        ".b.csv.gz": undated_lines,
    }
    landing_dir = tmp_path / "landing"
    for files, days_old in ((first_batch, 0), (second_batch, 30)):
        write_exports(landing_dir, files)
        for name in files:
            os.utime(
                landing_dir / name,
                (0, (landing_dir / name).stat().st_mtime - days_old * 86_400),
            )
        job = TransferFileIngest(spark, f"{tmp_path}/job", str(landing_dir))
        process_available_batches(job, [], crash_after_writing=files is first_batch)

    expected_undated = [
        (name, "unknown", 1, 0, 0.0) for name in ("a.csv.gz", "_a.csv", ".b.csv.gz")
    ]
    assert_same_rows(
        job.result(),
        [
            ("b.csv", "train", 2, 2, 10.0),
            ("b.csv", "rejected", 1, 0, 0.0),
            *expected_undated,
        ],
    )
    assert_same_rows(
        job.log().quarantined(), [("b.csv", 4, "wrong_field_count", "garbage")]
    )
