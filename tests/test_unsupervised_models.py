"""Tests for spending segmentation and card anomaly detection."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import local_timestamp, table
from transfer_risk.models import queries
from transfer_risk.models.card_anomalies import score_card_anomalies
from transfer_risk.models.segments import spending_segments
from transfer_risk.sources.tables import CARD_TXNS_SCHEMA, read_cards


def assert_accounts_assigned_to_nearest_segment(result, cards):
    result = result.toArrow().to_pandas().set_index("user_id").sort_index()
    cards = cards.toArrow().to_pandas()
    counts = pd.crosstab(cards.user_id, cards.merchant_type)
    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(result.segment).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert result.txn_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.distance.tolist() == pytest.approx(
        distances[np.arange(len(result)), result.segment], abs=1e-6
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97


def test_assigns_sample_accounts_to_nearest_segment(spark, small_bank):
    result = queries.spending_segments(spark, small_bank)
    assert_accounts_assigned_to_nearest_segment(result, read_cards(spark, small_bank))


def test_separates_segments_by_rare_merchant_types_at_high_cardinality(
    spark, as_if_large
):
    # Each user has one transaction in each of 2,100 shared merchant types and 400 in a group-specific type.
    cards = spark.range(20 * 2500).selectExpr(
        "string(id % 20) AS user_id",
        "IF(id DIV 20 < 2100, string(id DIV 20), 'rare ' || id % 5) AS merchant_type",
        "1D AS amount",
    )
    result = spending_segments(cards)
    assert_accounts_assigned_to_nearest_segment(result, cards)
    assert max(row.distance for row in result.collect()) < 1e-6


@pytest.mark.parametrize(
    "mixes", [["a"], ["a", "ab", "b"], ["a", "ab", "b", "abb", "aab"]]
)
def test_assigns_one_segment_per_distinct_spending_mix(spark, mixes):
    types_by_user = {
        f"{mix} {i}": mix * (1 + i % 2)
        for mix in mixes
        for i in range(200 if mix == "a" else 2)
    }
    rows = [
        (user, None, "k", 1, merchant_type, None, "RUB", "RU", None)
        for user, types in types_by_user.items()
        for merchant_type in types
    ]
    result = spending_segments(table(spark, CARD_TXNS_SCHEMA, rows)).collect()
    assert len({row.segment for row in result}) == len(mixes)
    assert len({(row.user_id.split()[0], row.segment) for row in result}) == len(mixes)
    assert max(row.distance for row in result) < 1e-6


def test_populates_initially_empty_segments(spark):
    rows = [
        (f"{merchant_type}{i}", None, "k", 1, merchant_type, None, "RUB", "RU", None)
        for merchant_type in "abc"
        for i in range(2)
    ]
    result = spending_segments(table(spark, CARD_TXNS_SCHEMA, rows)).collect()
    assert (
        len({row.segment for row in result})
        == len({(row.user_id[0], row.segment) for row in result})
        == 3
    )


def test_scores_payments_against_cardholder_baseline(spark, either_size):
    rng = random.Random(0)
    profiles = {
        "homebody": (12, 1, "Groceries", 500, "RU"),
        "traveller": (2, 2, "Hotels", 90_000, "TH"),
    }

    def make_payment(user_id, profile, card_id):
        hour, merchant_id, merchant_type, amount, country = profiles[profile]
        event_time = local_timestamp(f"01-01 {hour:02d}:00") + timedelta(
            days=rng.randrange(80)
        )
        return (
            user_id,
            event_time,
            card_id,
            merchant_id,
            merchant_type,
            amount * rng.uniform(0.7, 1.4),
            "RUB",
            country,
            True,
        )

    rows = [
        make_payment(user_id, user_id, "usual")
        for user_id in profiles
        for _ in range(80)
    ]
    # Simulate misuse with a payment that fits the "traveller" profile on the "homebody" account.
    rows += [
        make_payment("homebody", "traveller", "misused"),
        ("newcomer", *[None] * 8),
        (None, *rows[0][1:]),
    ]
    scored = score_card_anomalies(table(spark, CARD_TXNS_SCHEMA, rows)).collect()

    assert len(scored) == len(rows) - 1
    assert [row.card_id for row in scored if row.is_anomaly] == ["misused"]
    assert [row.anomaly_score for row in scored if row.user_id == "newcomer"] == [0.0]


def test_scores_cardholder_with_high_cardinality_merchant_types_and_countries(
    spark, as_if_large
):
    # 3,000 payments share a merchant type and country; 3,000 more have unique ones. merchant_id is always null.
    category_expr = "IF(id < 3000, 'usual', string(id))"
    cards = spark.range(6000).selectExpr(
        "'firm' AS user_id",
        "timestamp(NULL) AS event_time",
        "bigint(NULL) AS merchant_id",
        f"{category_expr} AS merchant_type",
        f"{category_expr} AS country",
        "double(NULL) AS amount",
    )
    scored = (
        score_card_anomalies(cards)
        .groupBy("country_surprise", "merchant_surprise")
        .count()
        .collect()
    )
    half_gap = (np.log(2999 + 5 / 2) - np.log(5 / 6000)) / 2
    assert np.array(sorted(scored)) == pytest.approx(
        np.array([[-half_gap, 0, 3000], [half_gap, half_gap, 3000]])
    )


def test_anomaly_scores_are_finite_for_edge_cases(spark, awkward_bank):
    scores = (
        queries.card_anomaly_model(spark, awkward_bank)
        .toArrow()["anomaly_score"]
        .to_numpy()
    )
    assert (
        len(scores)
        == read_cards(spark, awkward_bank).where("user_id IS NOT NULL").count()
    )
    assert np.isfinite(scores).all()
