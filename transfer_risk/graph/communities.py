"""Community detection by label propagation, to find groups of accounts that mostly transact with each other."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame

from transfer_risk.functions.values import aliased_columns
from transfer_risk.graph.edges import (
    ITERATIONS_PER_PLAN,
    message_passing,
    build_indexed_graph,
)
from transfer_risk.operators.joins import lookup_join, union_by_name
from transfer_risk.operators.sizes import is_small
from transfer_risk.operators.slicing import Slicing
from transfer_risk.sources.scratch import materialize, materialize_with_metrics

# One in this many accounts skips its label update in each iteration; otherwise two neighbours could oscillate forever.
SKIP_UPDATE_ONE_IN = 5

# Vote weights are scaled to integers so that their sums, and therefore ties, do not depend on summation order.
VOTE_WEIGHT_SCALE = 1e9


def detect_communities(transfers: DataFrame, max_iterations: int = 500) -> DataFrame:
    """Assign each account to a community and count its transfers inside and outside that community.

    Each account starts with a unique label and repeatedly adopts the label with the highest weighted vote
    among its neighbours (Raghavan, Albert and Kumara, 2007). A vote's weight is ``log1p`` of the pair's
    transfer count divided by the square root of the voter's degree, so a hub does not merge all communities
    into one. Edge direction and self-transfers are ignored. A community's id is its minimum account id.

    Iteration stops once every account has its winning label. If ``max_iterations`` is reached first, a warning
    reports how many accounts have not converged. Votes can only change next to an unconverged (``outvoted``)
    account, so once few of those remain, only their neighbourhoods are recomputed.
    """
    nodes, links = build_indexed_graph(transfers, transfers="count(*)")
    bidirectional_expr = "stack(2, source, target, target, source) AS (source, target)"
    # Add a self-loop so that each account receives its own label and id during message passing.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0L AS transfers", "account_id"
    )
    edges = materialize(
        union_by_name(
            [
                links.filter("source <> target").selectExpr(
                    bidirectional_expr, "transfers"
                ),
                self_loops,
            ]
        )
    )
    initial_labels = edges.groupBy("source").agg(
        *aliased_columns(
            neighbours="count(*)", label=_self_loop_value("xxhash64(account_id)")
        )
    )
    slicing = Slicing.plan(edges, ["source"], ["target"])

    with message_passing(edges) as send_messages:

        def update_labels_incrementally(labels: DataFrame, iteration: int) -> DataFrame:
            affected_nodes = (
                send_messages(labels.filter("outvoted").select("source"))
                .selectExpr("target AS source")
                .distinct()
            )
            incoming_edges = send_messages(affected_nodes).selectExpr(
                "target AS source", "source AS target", "transfers", "account_id"
            )
            messages = slicing.assign(incoming_edges).join(
                slicing.replicate(labels), slicing.partition
            )
            updates = _update_labels(messages, iteration).selectExpr(
                "source", "label AS new_label", "outvoted"
            )
            merged = labels.drop("outvoted").join(updates, "source", "left")
            return merged.selectExpr(
                "source",
                "neighbours",
                "coalesce(new_label, label) AS label",
                "outvoted",
            )

        labels, unconverged_count, iteration, mostly_converged = (
            initial_labels,
            0,
            0,
            False,
        )
        while iteration < max_iterations:
            if mostly_converged and not is_small(edges):
                labels, iteration = (
                    update_labels_incrementally(labels, iteration),
                    iteration + 1,
                )
            else:
                for _ in range(min(ITERATIONS_PER_PLAN, max_iterations - iteration)):
                    labels, iteration = (
                        _update_labels(send_messages(labels), iteration),
                        iteration + 1,
                    )
            labels, unconverged_count, mostly_converged = materialize_with_metrics(
                labels,
                "count_if(outvoted)",
                "2 * sum(IF(outvoted, neighbours, 0)) < count(*)",
            )
            if not unconverged_count:
                break
        if unconverged_count:
            warnings.warn(
                f"{unconverged_count} accounts had not settled after {max_iterations} iterations",
                stacklevel=2,
            )

        transfer_counts = materialize(
            send_messages(labels)
            .groupBy("target", "label")
            .agg(
                *aliased_columns(
                    is_own="any(source = target)", transfers="sum(transfers)"
                )
            )
            .groupBy(*aliased_columns(node="target"))
            .agg(
                *aliased_columns(
                    label="max(IF(is_own, label, NULL))",
                    transfers_inside="sum(IF(is_own, transfers, 0))",
                    transfers_outside="sum(IF(is_own, 0, transfers))",
                )
            )
        )
    members = transfer_counts.join(nodes, "node")
    communities = members.groupBy("label").agg(
        *aliased_columns(community_id="min(account_id)", community_accounts="count(*)")
    )
    return lookup_join(
        members, communities, ["label"], ["node"], sample_from=transfer_counts
    ).selectExpr(
        "account_id",
        "community_id",
        "community_accounts",
        "transfers_inside",
        "transfers_outside",
        "try_divide(transfers_outside, transfers_inside + transfers_outside) AS outside_share",
    )


def _self_loop_value(value_expr: str) -> str:
    """Build an aggregate expression that selects ``value_expr`` from an account's self-loop."""
    return f"max(IF(source = target, {value_expr}, NULL))"


def _update_labels(messages: DataFrame, iteration: int) -> DataFrame:
    """Compute the next label of each ``target`` from the labels received on all of its edges."""
    skip_update_expr = _self_loop_value(
        f"pmod(xxhash64({iteration}, account_id), {SKIP_UPDATE_ONE_IN}) = 0"
    )
    weight_expr = f"bigint({VOTE_WEIGHT_SCALE}D * log1p(transfers) / sqrt(neighbours))"
    current_label_expr = "max(IF(rests IS NULL, NULL, label))"
    winning_label_expr = "max(struct(votes, label)).label"
    return (
        messages.groupBy("target", "label")
        .agg(
            *aliased_columns(
                rests=skip_update_expr, votes=f"sum({weight_expr})", voters="count(*)"
            )
        )
        .groupBy(*aliased_columns(source="target"))
        .agg(
            *aliased_columns(
                neighbours="sum(voters)",
                own=current_label_expr,
                winner=winning_label_expr,
                resting="any(rests)",
            )
        )
        .selectExpr(
            "source",
            "neighbours",
            "IF(resting, own, winner) AS label",
            "own <> winner AS outvoted",
        )
    )
