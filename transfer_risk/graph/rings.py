"""Fraud rings: the connected components of the graph of fraudulent transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL
from transfer_risk.functions.aggregates import AMOUNT_SUM
from transfer_risk.functions.values import aliased_columns, with_finite_amount
from transfer_risk.graph.edges import BIDIRECTIONAL_EDGES, join_node_attributes
from transfer_risk.operators.joins import lookup_join
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative of its ``component``. Edges must be bidirectional.

    The graph is contracted until no edges remain: each node merges into the minimum of itself and its
    neighbours under a pseudo-random ordering (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each step removes a constant fraction of the nodes, so even a long chain needs
    only a logarithmic number of progressively cheaper steps.
    """
    edges = edges.filter("source <> target").selectExpr("source", "target")
    contractions: list[DataFrame] = []
    while True:
        edges, edge_count = materialize_with_metrics(edges.distinct(), "count(*)")
        if not edge_count:
            break
        # Use each seed for two steps: a hub first merges with its lowest-hash neighbour, then absorbs the others.
        seed = len(contractions) // 2
        sort_keys = ", ".join(
            f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS node)"
            for endpoint in ("source", "target")
        )
        contractions.append(
            materialize_if_large(
                edges.groupBy("source").agg(
                    *aliased_columns(merged=f"min(least({sort_keys})).node")
                )
            )
        )
        mapped_edges = join_node_attributes(edges, contractions[-1])
        edges = mapped_edges.selectExpr(
            "source_merged AS source", "target_merged AS target"
        ).filter("source <> target")

    labels = edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction.toDF("member", "node"), labels, ["node"], ["member"]
        )
        labels = resolved.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return labels


def find_fraud_rings(transfers: DataFrame) -> DataFrame:
    """Return each account in a fraudulent transfer with its ring's minimum account id, size, transfer count and amount."""
    fraud_transfers = with_finite_amount(transfers).filter(
        f"is_fraud = 1 AND {BOTH_PARTIES_NOT_NULL}"
    )
    components = connected_components(fraud_transfers.selectExpr(BIDIRECTIONAL_EDGES))
    accounts = materialize(
        fraud_transfers.selectExpr(
            "stack(2, user_id, 1, amount, recipient_id, 0, NULL) AS (node, sent, amount)"
        )
        .groupBy("node")
        .agg(*aliased_columns(sent="sum(sent)", amount=AMOUNT_SUM))
        .join(components, "node", "left")
        .selectExpr(
            "node AS account_id",
            "coalesce(component, node) AS component",
            "sent",
            "amount",
        )
    )
    ring_aggregates = {
        "ring_id": "min(account_id)",
        "ring_accounts": "count(*)",
        "ring_transfers": "sum(sent)",
        "ring_amount": AMOUNT_SUM,
    }
    rings = accounts.groupBy("component").agg(*aliased_columns(**ring_aggregates))
    return lookup_join(accounts, rings, ["component"], ["account_id"]).selectExpr(
        "account_id", *ring_aggregates
    )
