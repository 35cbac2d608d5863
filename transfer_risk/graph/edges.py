"""Helpers for edge tables (``source`` and ``target`` columns) and message passing in iterative graph algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from transfer_risk.features.roles import BOTH_PARTIES_NOT_NULL
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import lookup_join
from transfer_risk.operators.slicing import SLICE, Slicing
from transfer_risk.sources.scratch import materialize

# Maximum number of iterations in one query plan before its lineage is truncated.
ITERATIONS_PER_PLAN = 5

# SQL generator expression that expands a transfer into one edge per direction.
BIDIRECTIONAL_EDGES = (
    "stack(2, user_id, recipient_id, recipient_id, user_id) AS (source, target)"
)


def join_node_attributes(stored_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the last column of ``nodes`` to both endpoints of each edge, prefixed ``source_`` and ``target_``.

    The second-to-last column is the node id, and any earlier columns are additional join keys. Edges
    with an endpoint missing from ``nodes`` are dropped.
    """
    *join_keys, _, attribute_col = nodes.columns
    edges = stored_edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        attributes = nodes.toDF(*join_keys, endpoint, f"{endpoint}_{attribute_col}")
        edges = lookup_join(
            edges,
            attributes,
            [*join_keys, endpoint],
            [other_endpoint],
            "inner",
            sample_from=stored_edges,
        )
    return edges


def build_indexed_graph(
    transfers: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from ``account_id`` to a unique numeric ``node`` id, and one edge per transacting pair.

    Each edge has the ``aggregates`` of the transfers in both directions; ``source`` is the account with the smaller id.
    Numeric ids are much more compact than account ids in downstream shuffles. Their order is arbitrary.
    """
    endpoints = aliased_columns(
        source="least(user_id, recipient_id)", target="greatest(user_id, recipient_id)"
    )
    edges = materialize(
        transfers.filter(BOTH_PARTIES_NOT_NULL)
        .groupBy(*endpoints)
        .agg(*aliased_columns(**aggregates))
    )
    accounts = edges.selectExpr(
        "explode(array(source, target)) AS account_id"
    ).distinct()
    nodes = materialize(
        accounts.selectExpr("account_id", "monotonically_increasing_id() AS node")
    )
    return nodes, join_node_attributes(edges, nodes).selectExpr(
        "source_node AS source", "target_node AS target", *aggregates
    )


@contextmanager
def message_passing(
    stored_edges: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins messages keyed by ``source`` to each node's outgoing edges.

    The edges are partitioned, sorted and cached once, with skewed keys split into slices, so each iteration
    shuffles only its messages. If an executor is lost, its cached partitions are recomputed from ``stored_edges``.
    """
    slicing = Slicing.plan(stored_edges, ["source"], ["target"])
    partitioned_edges = (
        slicing.assign(stored_edges)
        .repartition(*slicing.partition)
        .sortWithinPartitions(*slicing.partition)
    )
    partitioned_edges.persist()
    try:
        yield lambda messages: partitioned_edges.join(
            slicing.replicate(messages).hint("merge"), slicing.partition
        ).drop(SLICE)
    finally:
        partitioned_edges.unpersist()


def iterate(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step(state, iteration)`` repeatedly, materializing the state periodically to truncate its lineage."""
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            state = materialize(state)
        state = step(state, iteration)
    return state
