"""Tests for graph jobs on topologies that break naive implementations: long chains, hubs and planted communities."""

import random
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, local_timestamp, table
from transfer_risk.graph.communities import detect_communities
from transfer_risk.graph.flows import find_circular_flows, trace_stolen_funds
from transfer_risk.graph.lookalikes import find_similar_accounts
from transfer_risk.graph.proximity import hops_to_known_fraud, propagate_risk
from transfer_risk.graph.rings import find_fraud_rings
from transfer_risk.sources.tables import TRANSFERS_SCHEMA


def transfers(spark, edges):
    """Build transfers from (sender, recipient, label, hours since February 1) tuples, with IDs starting at 0."""
    rows = [
        (
            transfer_id,
            sender,
            local_timestamp("02-01 00:00") + timedelta(hours=hours),
            recipient,
            1.0,
            "RUB",
            label,
        )
        for transfer_id, (sender, recipient, label, hours) in enumerate(edges)
    ]
    return table(spark, TRANSFERS_SCHEMA, rows)


def test_long_chain_star_and_self_loop_form_separate_fraud_rings(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}", 1, 0) for i in range(300)]
    star = [(f"s{i:03d}", "hub", 1, 0) for i in range(300)]
    rings = find_fraud_rings(
        transfers(spark, [*chain, *star, ("loop", "loop", 1, 0), ("hub", "c007", 0, 0)])
    )
    assert_same_rows(
        rings.groupBy("ring_id", "ring_accounts", "ring_transfers").count(),
        [("c000", 301, 300, 301), ("hub", 301, 300, 301), ("loop", 1, 1, 1)],
    )


def test_hops_have_no_depth_limit(spark):
    chain = [(f"n{i + 1}", f"n{i}", int(i == 0), 0) for i in range(12)]
    result = hops_to_known_fraud(transfers(spark, [*chain, ("x", "y", 0, 0)]))
    assert_same_rows(
        result,
        [
            *[(f"n{i}", i, "n0") for i in range(13)],
            ("x", None, None),
            ("y", None, None),
        ],
    )


def test_no_risk_propagates_without_known_fraud(spark):
    no_fraud_transfers = transfers(spark, [("a", "b", 0, 0), ("b", "a", None, 1)])
    assert_same_rows(
        propagate_risk(no_fraud_transfers), [("a", False, 0.0), ("b", False, 0.0)]
    )
    assert_same_rows(
        hops_to_known_fraud(no_fraud_transfers), [("a", None, None), ("b", None, None)]
    )
    assert (
        find_fraud_rings(no_fraud_transfers).isEmpty()
        and trace_stolen_funds(no_fraud_transfers).isEmpty()
    )


def test_circular_flow_may_span_exactly_one_day_but_requires_increasing_timestamps(
    spark,
):
    edges = [
        ("a", "b", 0, 5),
        ("b", "c", 0, 5),
        ("b", "c", 0, 6),
        ("c", "a", 0, 29),
        ("c", "a", 0, 29.001),
    ]
    assert_same_rows(
        find_circular_flows(transfers(spark, edges)), [(0, 2, 3, "a", 86_400.0)]
    )


def test_flow_jobs_avoid_join_explosion_on_hub(spark):
    # Joining the hub's incoming and outgoing transfers would produce 2.5 billion rows.
    hub_transfers = spark.range(100_000).selectExpr(
        "id AS transfer_id",
        "IF(id < 50000, string(id), 'hub') AS user_id",
        "timestamp_millis(1612137600000 + id) AS event_time",
        "IF(id < 50000, 'hub', string(id)) AS recipient_id",
        "int(id < 50000) AS is_fraud",
    )
    closing_transfer = spark.sql(
        "SELECT -1L, '60000', timestamp_seconds(1612140000), '7', 0"
    )
    assert_same_rows(
        find_circular_flows(hub_transfers.union(closing_transfer)).drop(
            "elapsed_seconds"
        ),
        [(7, 60_000, -1, "7")],
    )
    traced = trace_stolen_funds(hub_transfers.union(closing_transfer)).filter(
        "hops > 0"
    )
    assert_same_rows(
        traced.groupBy("hops", "origin_transfer_id").count(),
        [(1, 0, 50_000), (2, 0, 1)],
    )


def test_detects_planted_communities_despite_shared_hub(spark):
    rng = random.Random(0)
    communities = [[f"{prefix}{member}" for member in range(8)] for prefix in "abcdef"]
    edges = [
        (*rng.sample(community, 2), 0, 0)
        for community in communities
        for _ in range(80)
    ]
    edges += [
        (member, "shop", 0, 0)
        for community in communities
        for member in community
        for _ in range(4)
    ]
    edges += [("a0", "b0", 0, 0), ("hermit", "hermit", 0, 0), (None, "a0", 0, 0)]
    actual = {
        row.account_id: row
        for row in detect_communities(transfers(spark, edges)).collect()
    }

    assert all(
        actual[member].community_id == community[0]
        for community in communities
        for member in community
    )
    assert actual["hermit"][1:] == ("hermit", 1, 0, 0, None)
    assert actual["shop"].outside_share == pytest.approx(5 / 6)


def test_label_propagation_converges_or_warns_at_max_iterations(spark):
    # Edge weights decrease along the chain, so the first label propagates one account at a time.
    edges = [
        (f"n{i:02d}", f"n{i + 1:02d}", 0, 0)
        for i in range(16)
        for _ in range(1 if i == 15 else 20 - i)
    ]
    with pytest.warns(UserWarning, match="had not settled after 10"):
        detect_communities(transfers(spark, edges), max_iterations=10)
    assert_same_rows(
        detect_communities(transfers(spark, edges)).groupBy("community_id").count(),
        [("n00", 17)],
    )


def test_circular_flow_detection_scales_with_output_size(spark):
    # Joining the first two legs before filtering on their timestamps would produce 40 billion rows.
    legs = spark.range(400_002).selectExpr(
        "id AS transfer_id",
        "CASE WHEN id = 400001 THEN 'ca' WHEN id BETWEEN 200000 AND 399999 THEN 'ab' ELSE 'bc' END AS leg",
        "left(leg, 1) AS user_id",
        "timestamp_millis(1612137600000 + id) AS event_time",
        "right(leg, 1) AS recipient_id",
        "0 AS is_fraud",
    )
    cycle_counts = (
        find_circular_flows(legs)
        .groupBy("second_transfer_id", "third_transfer_id", "account_id")
        .count()
    )
    assert_same_rows(cycle_counts, [(400_000, 400_001, "a", 200_000)])


def test_account_similarity_counts_hub_without_join_explosion(spark):
    # Self-joining the hub's customers would produce five billion rows.
    customers = spark.range(100_000).selectExpr(
        "string(id) AS user_id", "'hub' AS recipient_id", "0 AS is_fraud"
    )
    edges = [("a", neighbor, 0, 0) for neighbor in ("hub", "x", "y", "p")] + [
        ("x", "c", 0, 0),
        ("c", "y", 0, 0),
    ]
    edges += [
        (neighbor, "b", 1, 0) for neighbor in ("hub", "x", "y", "y", "q", "r", "b")
    ]
    actual = find_similar_accounts(
        customers.union(transfers(spark, edges).select(customers.columns))
    )
    assert_same_rows(actual, [("a", "b", 4, 5, 3, 0.5, 1), ("x", "y", 3, 3, 3, 1.0, 0)])
