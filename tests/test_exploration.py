"""Tests for exploration job outputs and sketch error bounds."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    local_timestamp,
    connect_duckdb,
    collect_rows,
    settings,
    table,
)
from transfer_risk.exploration import queries
from transfer_risk.exploration.charts import log_amount_histogram
from transfer_risk.exploration.ordering import export_sorted_logs
from transfer_risk.exploration.report import write_exploration
from transfer_risk.exploration.sketches import (
    find_heavy_hitters,
    build_daily_sketches,
    estimate_rolling_activity,
)
from transfer_risk.exploration.spending import category_totals
from transfer_risk.exploration.summary import split_summary
from transfer_risk.functions.calendar import with_split
from transfer_risk.sources.tables import (
    CARD_TXNS_SCHEMA,
    TRANSFERS_SCHEMA,
    read_cards,
    read_transfers,
)
from transfer_risk.sources.versions import VersionedOutput


def test_exported_files_are_in_time_order_when_read_by_name(
    spark, awkward_bank, tmp_path
):
    transfers = read_transfers(spark, awkward_bank)
    cards = read_cards(spark, awkward_bank)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_sorted_logs(transfers, cards, str(tmp_path))

    def read_in_name_order(log_name):
        files = sorted(
            Path(VersionedOutput(spark, str(tmp_path)).latest().path, log_name).glob(
                "part-*"
            )
        )
        assert len(files) > 1
        return [row for file in files for row in pq.read_table(file).to_pylist()]

    assert [row["log_position"] for row in read_in_name_order("transfers")] == list(
        range(transfers.count())
    )
    exported = read_in_name_order("cards")
    sort_keys = [
        [(row[name] is None, row[name] or "") for name in ("event_time", "user_id")]
        for row in exported
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == cards.count()


def test_single_value_histogram_widens_range_and_integrates_to_one(spark):
    transfers = table(
        spark,
        TRANSFERS_SCHEMA,
        [(1, "a", None, "b", 0.0, "RUB", 1), (2, "a", None, "b", -1.0, "RUB", 0)],
    )
    bins = sorted(log_amount_histogram(transfers).collect())
    assert [(row.is_fraud, row.bin_no) for row in bins] == [
        (1, bin_no) for bin_no in range(50)
    ]
    assert (bins[0].bin_low, bins[-1].bin_high) == pytest.approx((-0.5, 0.5))
    assert sum(
        row.density * (row.bin_high - row.bin_low) for row in bins
    ) == pytest.approx(1)


def test_summaries_include_empty_groups(spark):
    transfers = table(
        spark,
        TRANSFERS_SCHEMA,
        [(1, "a", local_timestamp("03-01 00:00"), "b", 1.0, "RUB", None)],
    )
    splits = split_summary(with_split(transfers))
    assert_same_rows(
        splits, [("train", 0, 0, None), ("val", 1, 0, None), ("test", 0, 0, None)]
    )
    assert_same_rows(
        category_totals(table(spark, CARD_TXNS_SCHEMA, [])),
        [("all", None, None, 0, 0.0, None, 0, None)],
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, small_bank):
    amounts = {
        (log_name, currency): values
        for log_name, source in (("transfers", "transfers"), ("cards", "card_txns"))
        for currency, values in connect_duckdb(small_bank)
        .sql(
            f"SELECT currency, list(amount ORDER BY amount) FROM {source} WHERE isfinite(amount) GROUP BY currency"
        )
        .fetchall()
        if currency is not None
    }
    estimates = collect_rows(queries.approx_amount_quantiles(spark, small_bank))
    assert len(estimates) == 4 * len(amounts)
    for log_name, currency, per_mille, row_count, estimate in estimates:
        values = amounts[log_name, currency]
        assert row_count == len(values)
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        assert (
            min(abs(rank - row_count * per_mille / 1000) for rank in ranks)
            <= row_count / 2000 + 1
        )


def test_weekly_activity_estimates_are_close_to_exact_counts(spark, awkward_bank):
    synthetic_transfers = spark.range(80_000).selectExpr(
        "string(id) AS user_id",
        "string(id % 999) AS recipient_id",
        "timestamp_seconds(1612137600 + 5 * id) AS event_time",
    )
    transfers = (
        read_transfers(spark, awkward_bank)
        .select(*synthetic_transfers.columns)
        .union(synthetic_transfers)
    )
    rows = [
        (time.astimezone(local_timestamp("01-01 00:00").tzinfo).date(), *pair)
        for *pair, time in collect_rows(transfers)
        if time
    ]
    estimates = estimate_rolling_activity(build_daily_sketches(transfers)).collect()
    assert sorted(row.event_date for row in estimates) == sorted(
        {day for day, *_ in rows}
    )
    for window_end, row_count, *distinct_counts in estimates:
        window_rows = [
            (sender, recipient)
            for day, sender, recipient in rows
            if 0 <= (window_end - day).days < 7
        ]
        senders, recipients = (set(accounts) - {None} for accounts in zip(*window_rows))
        pairs = {pair for pair in window_rows if None not in pair}
        assert row_count == len(window_rows)
        assert distinct_counts == pytest.approx(
            [len(senders), len(recipients), len(pairs)], rel=0.03
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 = 1 THEN -2 WHEN id % 600 = 4 THEN -3 WHEN id % 3 = 1 THEN id END"
    keys = spark.range(150_000).selectExpr(f"{key_expr} AS merchant_id")
    events = keys.selectExpr(
        "*", "string(merchant_id) AS user_id", "string(NULL) AS recipient_id"
    )
    actual = {
        (kind, value): (row_count, total)
        for kind, value, row_count, total in find_heavy_hitters(
            events, events
        ).collect()
    }
    expected = {"-1": (50_000, 100_000), "-2": (1000, 100_000)}
    assert actual.keys() == {
        (kind, value)
        for kind in ("sender", "card_user", "merchant")
        for value in expected
    }
    assert all(
        counts == pytest.approx(expected[value], abs=250)
        for (_, value), counts in actual.items()
    )
