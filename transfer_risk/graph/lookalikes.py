"""Find accounts with mostly the same counterparties, such as one person's accounts or a money mule and its successor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.values import aliased_columns
from transfer_risk.graph.edges import build_indexed_graph, join_node_attributes
from transfer_risk.operators.joins import lookup_join
from transfer_risk.operators.running import agg_preceding, with_running_aggregates
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import Slicing
from transfer_risk.sources.scratch import materialize


def find_similar_accounts(
    transfers: DataFrame, min_shared: int = 3, min_percent: int = 50
) -> DataFrame:
    """Find account pairs with at least ``min_shared`` shared contacts and ``min_percent`` percent Jaccard similarity.

    Uses prefix filtering (Xiao et al., PPJoin, 2008): each account's contacts are sorted by ascending degree, and a
    contact generates a candidate pair only if both accounts have enough contacts left to reach the required overlap.
    No qualifying pair is missed, and a hub connected to every account sorts last and generates no candidates.
    """
    nodes, edges = build_indexed_graph(
        transfers.filter("user_id <> recipient_id"),
        to_source="any(is_fraud <=> 1 AND recipient_id < user_id)",
        to_target="any(is_fraud <=> 1 AND recipient_id > user_id)",
    )
    bidirectional_expr = "stack(2, source, target, to_source, target, source, to_target) AS (source, target, fraud)"
    contacts = materialize(edges.selectExpr(bidirectional_expr))
    account_stats = materialize(
        contacts.groupBy("source").agg(
            *aliased_columns(has="struct(count(*) AS size, any(fraud) AS fraud)")
        )
    )
    with_degrees = materialize(
        join_node_attributes(contacts, account_stats)
        .selectExpr(
            "source", "target", "source_has.size AS size", "target_has.size AS degree"
        )
        .filter(f"size >= {min_shared}")
    )
    ranked_contacts = with_running_aggregates(
        with_degrees,
        Slicing.plan(with_degrees, ["source"], ["degree", "target"]),
        rarer=agg_preceding("sum", "1"),
    )
    prefixes = materialize(
        ranked_contacts.selectExpr("*", "size - rarer AS overlap")
        .filter(
            f"degree > 1 AND overlap >= {min_shared} AND 100 * overlap >= {min_percent} * size"
        )
        .selectExpr(
            "target AS contact",
            "source",
            "size",
            f"overlap * {100 + min_percent} DIV {min_percent} - size",
        )
        .toDF("contact", "source", "size", "largest_partner")
    )
    target_prefixes = prefixes.toDF(
        "contact", "target", "target_size", "target_largest_partner"
    )
    candidates = materialize(
        lookup_join(
            target_prefixes,
            prefixes.filter("size <= largest_partner"),
            ["contact"],
            ["target"],
            "inner",
        )
        .filter("size < target_size OR (size = target_size AND source < target)")
        .filter("target_size <= largest_partner AND size <= target_largest_partner")
        .select("source", "target")
        .distinct()
    )

    # Expand only the smaller contact set of each pair, then semi-join it against the larger one.
    pairs = materialize(
        lookup_join(
            candidates,
            contacts.selectExpr("source", "target AS contact"),
            ["source"],
            ["target"],
            "inner",
        )
        .join(
            contacts.selectExpr("source AS target", "target AS contact"),
            ["target", "contact"],
            "left_semi",
        )
        .groupBy("source", "target")
        .agg(*aliased_columns(shared="count(*)"))
        .filter(f"shared >= {min_shared}")
    )
    node_attributes = account_stats.join(nodes.toDF("account_id", "source"), "source")
    node_attributes = materialize_if_large(
        node_attributes.selectExpr(
            "source", "struct(account_id, has.size, has.fraud) AS has"
        )
    )
    union_size_expr = "(a.size + b.size - shared)"
    return (
        join_node_attributes(pairs, node_attributes)
        .selectExpr(
            "least(source_has, target_has) AS a",
            "greatest(source_has, target_has) AS b",
            "shared",
        )
        .filter(f"100 * shared >= {min_percent} * {union_size_expr}")
        .selectExpr(
            "a.account_id AS account_a",
            "b.account_id AS account_b",
            "a.size AS contacts_a",
            "b.size AS contacts_b",
            "shared AS shared_contacts",
            f"shared / {union_size_expr} AS similarity",
            "int(a.fraud) + int(b.fraud) AS fraud_recipients",
        )
    )
