"""Tests for the feature table: hand-computed values, data leakage and physical plans."""

import math
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    local_timestamp,
    physical_plan,
    collect_rows,
    table,
)
from transfer_risk.features.attempts import sessionize_payments
from transfer_risk.features.diagnostics import fraud_rate_by_prior_transfers
from transfer_risk.features.history import history_feature_exprs
from transfer_risk.features.point_in_time import card_profile_at_transfers
from transfer_risk.features.profiles import card_profile, filter_warmup_rows
from transfer_risk.features.queries import authentication_step_stats
from transfer_risk.features.roles import RECIPIENT, SENDER
from transfer_risk.features.table import (
    FEATURES,
    SCHEMA,
    build_features,
    profile_feature_names,
)
from transfer_risk.functions.calendar import in_warmup, timestamp_literal
from transfer_risk.settings import Periods
from transfer_risk.sources.tables import (
    CARD_TXNS_SCHEMA,
    TRANSFERS_SCHEMA,
    read_cards,
    read_transfers,
)

# Transfers 2 and 3 share a timestamp and sort by recipient; 6 and 7 tie on every sort key except the ID.
SAMPLE_TRANSFERS = [
    (1, "a", local_timestamp("01-31 23:00"), "b", 100.0, "RUB", 0),
    (2, "a", local_timestamp("02-01 00:00"), "c", 50.0, "RUB", 0),
    (3, "a", local_timestamp("02-01 00:00"), "b", 300.0, "RUB", 1),
    (4, "d", local_timestamp("02-06 12:00"), "b", 0.0, "RUB", 0),
    (5, "d", local_timestamp("03-01 00:00"), "c", 20.0, "RUB", 0),
    (6, "b", local_timestamp("03-16 00:00"), "a", 10.0, "RUB", 1),
    (7, "b", local_timestamp("03-16 00:00"), "a", math.nan, "RUB", 0),
    (8, "b", local_timestamp("03-16 00:30"), "a", 30.0, "RUB", 0),
    (9, None, local_timestamp("03-17 00:00"), None, -1.0, None, None),
    (10, "a", None, "b", 5.0, "RUB", 0),
]
SAMPLE_CARDS = [
    ("a", local_timestamp("01-05 10:00"), "k", 1, "Groceries", 10.0, "RUB", "RU", True),
    (
        "a",
        local_timestamp("01-06 10:00"),
        "k",
        2,
        "Groceries",
        30.0,
        "RUB",
        "RU",
        False,
    ),
    (
        "a",
        local_timestamp("01-07 10:00"),
        "k",
        None,
        "Transport",
        None,
        "RUB",
        "RU",
        True,
    ),
    ("b", local_timestamp("01-10 10:00"), "k", 1, "Groceries", None, "RUB", "RU", True),
    ("c", local_timestamp("02-01 00:00"), "k", 3, "Education", 99.0, "RUB", "RU", True),
    (None, local_timestamp("01-10 10:00"), "k", 1, "Groceries", 1.0, "RUB", "RU", True),
]
NULL_FEATURES = (None,) * 6


def build_sample_features(spark, periods=Periods()):
    return build_features(
        table(spark, TRANSFERS_SCHEMA, SAMPLE_TRANSFERS),
        table(spark, CARD_TXNS_SCHEMA, SAMPLE_CARDS),
        periods,
    )


@pytest.fixture(scope="module")
def features(spark):
    return build_sample_features(spark).toArrow()


def test_columns_match_declared_schema(spark):
    assert len(FEATURES) == 30
    assert (
        ", ".join(
            f"{name} {dtype}" for name, dtype in build_sample_features(spark).dtypes
        )
        == SCHEMA
    )


def test_sender_history(features):
    assert_same_rows(
        features.select(
            [
                "transfer_id",
                *history_feature_exprs(SENDER),
                "amount_to_sender_mean_ratio",
            ]
        ),
        [
            (2, 2, 400.0, 200.0, 0.0, 1, 0.25),
            (3, 1, 100.0, 100.0, 1.0, 1, 3.0),
            (4, 0, 0.0, None, None, 0, None),
            (5, 1, 0.0, 0.0, 540.0, 1, None),
            (6, 0, 0.0, None, None, 0, None),
            (7, 1, None, None, 0.0, 1, None),
            (8, 2, 10.0, 5.0, 0.5, 1, 6.0),
            (9, *NULL_FEATURES),
        ],
    )


def test_recipient_history(features):
    assert_same_rows(
        features.select(
            [
                "transfer_id",
                *history_feature_exprs(RECIPIENT),
                "amount_to_recipient_mean_ratio",
            ]
        ),
        [
            (2, 0, 0.0, None, None, 0, None),
            (3, 1, 100.0, 100.0, 1.0, 1, 3.0),
            (4, 2, 400.0, 200.0, 132.0, 1, 0.0),
            (5, 1, 50.0, 50.0, 672.0, 1, 0.4),
            (6, 0, 0.0, None, None, 0, None),
            (7, 1, None, None, 0.0, 1, None),
            (8, 2, 10.0, 5.0, 0.5, 1, 6.0),
            (9, *NULL_FEATURES),
        ],
    )


def test_card_profiles_use_only_rows_before_warmup_cutoff(features):
    profiles = {"a": (3, 20.0, 40.0, 2, 2, 2 / 3), "b": (1, None, 0.0, 1, 1, 1.0)}
    for role in (SENDER, RECIPIENT):
        actual = collect_rows(
            features.select([role.account, *profile_feature_names(role)])
        )
        assert_same_rows(
            actual,
            [
                (account, *profiles.get(account, NULL_FEATURES))
                for account, *_ in actual
            ],
        )


def test_splits_and_calendar_features_use_bank_time_zone(features):
    columns = [
        "transfer_id",
        "split",
        "event_hour",
        "event_dayofweek",
        "event_day",
        "is_weekend",
        "amount_log1p",
    ]
    assert_same_rows(
        [
            row
            for row in collect_rows(features.select(columns))
            if row[0] in (2, 4, 5, 7, 9)
        ],
        [
            (2, "train", 0, 0, 1, 0, math.log(51)),
            (4, "train", 12, 5, 6, 1, 0.0),
            (5, "val", 0, 0, 1, 0, math.log(21)),
            (7, "test", 0, 1, 16, 0, None),
            (9, "test", 0, 2, 17, 0, None),
        ],
    )


def test_custom_periods_and_time_zone(spark):
    periods = Periods(
        local_timestamp("03-16 00:15"),
        local_timestamp("03-16 12:00"),
        local_timestamp("04-01 00:00"),
        zone="America/Los_Angeles",
    )
    result = build_sample_features(spark, periods).select(
        "transfer_id", "split", "event_hour", "event_day"
    )
    assert_same_rows(result, [(8, "train", 14, 15), (9, "val", 14, 16)])


def test_periods_must_be_ordered_and_time_zone_aware():
    with pytest.raises(ValueError, match="in order"):
        Periods(train_end=local_timestamp("01-01 00:00"))
    with pytest.raises(ValueError, match="offset"):
        Periods(warmup_end=datetime(2021, 2, 1))


def test_features_are_independent_of_future_rows_and_partitioning(spark, awkward_bank):
    transfers = read_transfers(spark, awkward_bank)
    cards = read_cards(spark, awkward_bank)
    before_train_end = f"event_time < {timestamp_literal(Periods.train_end)}"
    assert_same_rows(
        build_features(
            transfers.filter(before_train_end).repartition(5),
            cards.filter(in_warmup(Periods())),
        ),
        build_features(transfers, cards).filter(before_train_end),
    )


def test_plan_shuffles_transfers_once_per_role_and_has_no_python_udfs(
    spark, awkward_bank, either_size
):
    plan = physical_plan(
        build_features(
            read_transfers(spark, awkward_bank), read_cards(spark, awkward_bank)
        )
    )
    # The first FileScan in the printed plan is the source of the wide rows.
    assert plan[: plan.index("FileScan")].count("Exchange") == 2
    assert "Python" not in plan and "Arrow" not in plan


def test_card_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_bank):
    plan = physical_plan(
        card_profile(filter_warmup_rows(read_cards(spark, awkward_bank)))
    )
    assert "LessThan(event_time" in plan and "country" not in plan


def test_retries_after_declines_are_sessionized_into_one_payment(spark):
    attempts = [
        (1, "10:00", False),
        (1, "10:00", False),
        (1, "10:01", False),
        (1, "10:11", True),
        (1, "10:12", True),
        (2, "10:02", False),
        (2, "10:13", None),
    ]
    rows = [
        (
            "a",
            local_timestamp(f"01-05 {time}"),
            "k",
            merchant_id,
            "",
            1.0,
            "RUB",
            "RU",
            approved,
        )
        for merchant_id, time, approved in attempts
    ]
    assert_same_rows(
        sessionize_payments(table(spark, CARD_TXNS_SCHEMA, rows)).select(
            "merchant_id", "approved", "steps"
        ),
        [(1, True, 3), (1, True, 1), (2, False, 1), (2, None, 1)],
    )


def test_step_stats_include_account_active_only_in_march(spark, tmp_path):
    cards = table(
        spark,
        CARD_TXNS_SCHEMA,
        [("late", local_timestamp("03-30 10:00"), "k", 1, "", 1.0, "RUB", "RU", True)],
    )
    cards.write.parquet(f"{tmp_path}/card_txns.parquet")
    assert_same_rows(
        authentication_step_stats(spark, str(tmp_path)).select("user_id", "steps_sum"),
        [("late", 1)],
    )


@pytest.mark.parametrize("job", [build_features, card_profile_at_transfers])
def test_hot_key_handling_scans_each_source_at_most_twice(
    spark, awkward_bank, as_if_large, job
):
    plan = physical_plan(
        job(read_transfers(spark, awkward_bank), read_cards(spark, awkward_bank))
    )
    assert "_slice" in plan
    assert (
        1 <= plan.count("transfers.parquet") <= 2
        and plan.count("card_txns.parquet") <= 2
    )


def test_fraud_rate_by_prior_transfers(spark):
    edges = [("a", "b", 3, 0), ("a", "b", 1, 1), ("a", "b", 2, None), ("a", "b", 4, 1)]
    edges += [("b", "a", 5, 0), (None, "b", 1, 1)]
    rows = [
        (i, sender, local_timestamp(f"02-0{day} 10:00"), recipient, 1.0, "RUB", label)
        for i, (sender, recipient, day, label) in enumerate(edges)
    ]
    rates = fraud_rate_by_prior_transfers(
        table(spark, TRANSFERS_SCHEMA, rows), well_known_from=2
    )
    assert_same_rows(rates, [(0, 2, 1, 0.5), (1, 1, 0, None), (2, 2, 1, 0.5)])
