"""Measure each account's graph proximity to known fraud accounts, defined as recipients of fraudulent transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL, UNPIVOT_PARTIES
from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.graph.edges import (
    BIDIRECTIONAL_EDGES,
    ITERATIONS_PER_PLAN,
    iterate,
    message_passing,
)
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.sources.scratch import materialize, materialize_with_metrics


def _build_account_nodes(transfers: DataFrame) -> tuple[DataFrame, int]:
    """Return the accounts with their ``is_known`` flag and ``sent`` count, and the number of known fraud accounts."""
    received_fraud = "party_role = 'recipient' AND is_fraud <=> 1"
    accounts = (
        transfers.selectExpr(UNPIVOT_PARTIES, "is_fraud")
        .groupBy("account_id")
        .agg(
            *aliased_columns(
                is_known=f"any({received_fraud})",
                sent="count_if(party_role = 'sender')",
            )
        )
    )
    return materialize_with_metrics(accounts, "count_if(is_known)")


def hops_to_known_fraud(transfers: DataFrame) -> DataFrame:
    """Return each account's nearest known fraud account (minimum id on ties) and its undirected distance in ``hops``.

    Both are null if no known fraud account is reachable. This is a multi-source breadth-first search with
    no depth limit. A small frontier is broadcast, and the edges of visited accounts are pruned whenever
    those accounts make up at least a quarter of the remaining graph.
    """
    valid_transfers = transfers.filter(BOTH_PARTIES_NOT_NULL)
    accounts, frontier_size = _build_account_nodes(valid_transfers)
    edges = materialize(valid_transfers.selectExpr(BIDIRECTIONAL_EDGES).distinct())
    frontier = accounts.filter("is_known").selectExpr(
        "account_id", "0 AS hops", "account_id AS nearest_known"
    )
    compacted_levels = []
    levels = [frontier]
    recently_visited = frontier
    remaining_count = accounts.count()
    visited_count = 0
    while frontier_size:
        messages = frontier.withColumnRenamed("account_id", "source")
        neighbours = (
            lookup_join(edges, messages, ["source"], ["target"], "inner")
            .groupBy(*aliased_columns(account_id="target"))
            .agg(
                *aliased_columns(
                    hops="min(hops) + 1", nearest_known="min(nearest_known)"
                )
            )
        )
        visited_count += frontier_size
        # The graph is undirected, so any neighbour already visited is in one of the last two levels.
        next_frontier, frontier_size = materialize_with_metrics(
            neighbours.join(recently_visited, "account_id", "left_anti"), "count(*)"
        )
        if frontier_size and 4 * visited_count >= remaining_count:
            visited = union_by_name([*compacted_levels, *levels]).select("account_id")
            pruned_edges = lookup_join(
                edges, visited.toDF("source"), ["source"], ["target"], "left_anti"
            )
            edges = materialize(
                lookup_join(
                    pruned_edges,
                    visited.toDF("target"),
                    ["target"],
                    ["source"],
                    "left_anti",
                    edges,
                )
            )
            remaining_count = remaining_count - visited_count
            visited_count = 0
        recently_visited = union_by_name([frontier, next_frontier])
        frontier = next_frontier
        levels.append(next_frontier)
        if len(levels) > ITERATIONS_PER_PLAN:
            compacted_levels = [*compacted_levels, materialize(union_by_name(levels))]
            levels = []
    return accounts.select("account_id").join(
        union_by_name([*compacted_levels, *levels]), "account_id", "left"
    )


def propagate_risk(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute personalised PageRank seeded from the known fraud accounts, ignoring self-transfers.

    In each iteration an account distributes a ``damping`` fraction of its ``risk`` to its recipients, weighted
    by transfer count. The remainder, or all of it for a dangling node, teleports uniformly to the known fraud
    accounts. Scores sum to 1, or are all 0 if there are no known fraud accounts.
    """
    valid_transfers = transfers.filter("user_id <> recipient_id")
    accounts, seed_count = _build_account_nodes(valid_transfers)
    if not seed_count:
        return accounts.selectExpr("account_id", "is_known", "0D AS risk")

    # Teleported risk is held in a virtual node whose outgoing edges are the average of the seed accounts' edges.
    # Each iteration is then a single join and sum, and needs no global total from the previous one.
    # Account ids are prefixed so that they cannot collide with the virtual node's empty id.
    pair_counts = materialize_if_large(
        valid_transfers.groupBy(
            *aliased_columns(account_id="user_id"), "recipient_id"
        ).agg(*aliased_columns(transfers="count(*)"))
    )
    transfer_edges = lookup_join(
        pair_counts, accounts, ["account_id"], ["recipient_id"]
    ).selectExpr(
        "account_id",
        "is_known",
        "'@' || recipient_id AS target",
        f"{double(damping)} * transfers / sent AS share",
    )
    teleport_edges = accounts.selectExpr(
        "account_id",
        "is_known",
        "'' AS target",
        f"IF(sent > 0, {double(1 - damping)}, 1D) AS share",
    )
    transitions = union_by_name([transfer_edges, teleport_edges]).selectExpr(
        f"stack(2, '@' || account_id, share, '', IF(is_known, share / {seed_count}, NULL)) AS (source, share)",
        "target",
    )

    initial_risk = transfers.sparkSession.sql("SELECT '' AS source, 1D AS risk")
    edges = (
        transitions.filter("share IS NOT NULL")
        .groupBy("source", "target")
        .agg(*aliased_columns(share="sum(share)"))
    )
    with message_passing(materialize(edges)) as send_messages:

        def update_risk(risk: DataFrame, _: int) -> DataFrame:
            return (
                send_messages(risk)
                .groupBy("target")
                .agg(*aliased_columns(risk="sum(risk * share)"))
                .toDF("source", "risk")
            )

        risk, teleport_risk = materialize_with_metrics(
            iterate(initial_risk, update_risk, iterations),
            "sum(IF(source = '', risk, 0D))",
        )

    account_risk = risk.filter("source <> ''").selectExpr(
        "substr(source, 2) AS account_id", "risk"
    )
    return accounts.join(account_risk, "account_id", "left").selectExpr(
        "account_id",
        "is_known",
        f"coalesce(risk, 0D) + IF(is_known, {double(teleport_risk / seed_count)}, 0D) AS risk",
    )
