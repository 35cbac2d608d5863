"""Temporal money flow analysis: tracing stolen funds and detecting circular flows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.calendar import DAY, SECOND, time_bucket
from transfer_risk.functions.values import aliased_columns
from transfer_risk.graph.edges import join_node_attributes
from transfer_risk.operators.joins import as_of_join, lookup_join, union_by_name
from transfer_risk.operators.running import agg_preceding, with_running_aggregates
from transfer_risk.operators.sizes import is_small, materialize_if_large
from transfer_risk.operators.slicing import Slicing
from transfer_risk.operators.trailing import aggregate_trailing_window
from transfer_risk.sources.scratch import materialize, materialize_with_metrics

_LINK_KEYS = ["window", "source", "target"]


def _bucket_transfers(transfers: DataFrame, bucket_micros: int) -> DataFrame:
    """Select timestamped transfers between distinct accounts and add their time bucket as ``block``."""
    return transfers.filter(
        "event_time IS NOT NULL AND user_id <> recipient_id"
    ).selectExpr(
        "transfer_id",
        "user_id",
        "recipient_id",
        "event_time",
        "is_fraud",
        f"{time_bucket('unix_micros(event_time)', bucket_micros)} AS block",
    )


def trace_stolen_funds(
    transfers: DataFrame, max_hops: int = 5, max_gap: int = DAY
) -> DataFrame:
    """Return transfers that may carry stolen funds, with their minimum ``hops`` from a fraudulent transfer.

    A transfer extends a path if the previous transfer's recipient sends it later, within ``max_gap``
    microseconds. ``origin_transfer_id`` is the minimum starting id among the shortest paths. Paths are never
    enumerated: each hop is a trailing-window minimum over the sender's incoming transfers, so the cost of
    a hub is proportional to its row count.
    """
    bucketed_transfers = _bucket_transfers(transfers, max_gap)
    passthrough_cols = ["recipient_id", "event_time", "block"]
    fraud_transfers = materialize_if_large(bucketed_transfers.filter("is_fraud = 1"))
    frontier = fraud_transfers.selectExpr(
        "transfer_id",
        "0 AS hops",
        "transfer_id AS origin_transfer_id",
        *passthrough_cols,
    )
    min_origin_agg = {"origin": ("min", "origin_transfer_id")}
    levels = [frontier]
    for hops in range(1, max_hops + 1):
        incoming = frontier.withColumnRenamed("recipient_id", "user_id")
        candidate_keys = incoming.selectExpr(
            "user_id", "explode(array(block, block + 1)) AS block"
        ).distinct()
        candidates = lookup_join(
            bucketed_transfers,
            candidate_keys,
            ["user_id", "block"],
            ["transfer_id"],
            "left_semi",
        )
        unvisited = materialize_if_large(
            candidates.join(union_by_name(levels), "transfer_id", "left_anti")
        )
        with_origin = aggregate_trailing_window(
            unvisited, incoming, ["user_id"], max_gap, "transfer_id", min_origin_agg
        )
        frontier, frontier_size = materialize_with_metrics(
            with_origin.filter("origin IS NOT NULL").selectExpr(
                "transfer_id",
                f"{hops} AS hops",
                "origin AS origin_transfer_id",
                *passthrough_cols,
            ),
            "count(*)",
        )
        if not frontier_size:
            break
        levels.append(frontier)
    return union_by_name(levels).drop("event_time", "block")


def find_circular_flows(transfers: DataFrame, max_duration: int = DAY) -> DataFrame:
    """Find all time-ordered transfer cycles A -> B -> C -> A that complete within ``max_duration`` microseconds.

    Account triangles are found first, on edges that aggregate all of a pair's transfers in a window of two
    time buckets. The transfers on those edges are then numbered chronologically. Each first transfer is matched
    to the latest third transfer within the time limit, which bounds the range of second transfers that complete
    a cycle. Only these ranges are exploded, so the cost scales with the number of cycles.
    """
    windowed_transfers = _filter_triangle_candidates(
        _bucket_transfers(transfers, max_duration).drop("is_fraud")
    ).selectExpr(
        "transfer_id",
        "user_id AS source",
        "recipient_id AS target",
        "unix_micros(event_time) AS micros",
        # A cycle belongs to the window that starts at the time bucket of its first transfer.
        "explode(array(block - 1, block)) AS window",
        "block",
    )
    time_range_agg = aliased_columns(
        times="struct(min(micros) AS first, max(micros) AS last)"
    )
    edges = windowed_transfers.groupBy("window", "source", "target").agg(
        *time_range_agg
    )
    triangles = materialize(
        _find_triangles(materialize_if_large(edges)).filter(
            f"ab.first < bc.last AND bc.first < ca.last AND ca.first - ab.last <= {max_duration}"
        )
    )
    triangle_edges = triangles.selectExpr(
        "window", "stack(3, a, b, b, c, c, a) AS (source, target)"
    ).distinct()
    legs = materialize(
        lookup_join(
            windowed_transfers, triangle_edges, _LINK_KEYS, ["transfer_id"], "left_semi"
        )
    )
    legs = materialize(
        with_running_aggregates(
            legs,
            Slicing.plan(legs, _LINK_KEYS, ["micros", "transfer_id"]),
            place=agg_preceding("sum", "1"),
        )
    )

    def select_leg(
        leg_name: str, source: str, target: str, condition: str = "true"
    ) -> DataFrame:
        endpoints = f"source AS {source}", f"target AS {target}"
        return legs.filter(condition).selectExpr(
            "window",
            *endpoints,
            "place",
            f"transfer_id AS {leg_name}_transfer_id",
            f"micros AS {leg_name}",
        )

    def join_latest_transfer(
        paths: DataFrame,
        source: str,
        target: str,
        as_of: str,
        output_col: str,
        inclusive: bool = True,
    ) -> DataFrame:
        """Add the edge's latest transfer up to the time ``as_of`` as ``output_col``."""
        probe_exprs = (
            f"{source} AS source",
            f"{target} AS target",
            f"{as_of} AS micros",
            "first_transfer_id AS transfer_id",
        )
        probes = materialize_if_large(paths).selectExpr("*", *probe_exprs)
        matched = as_of_join(
            probes, legs, _LINK_KEYS, "micros", "transfer_id", inclusive
        )
        return matched.selectExpr(*paths.columns, f"matched AS {output_col}")

    def extend_paths(
        paths: DataFrame, leg_name: str, source: str, target: str, after: str
    ) -> DataFrame:
        """Extend each path with every transfer on the edge later than ``after``, up to its ``last_<leg_name>``."""
        lower_bound = "coalesce(too_early.place + 1, 0)"
        upper_bound = f"last_{leg_name}.place"
        ranges = join_latest_transfer(paths, source, target, after, "too_early").filter(
            f"{lower_bound} <= {upper_bound}"
        )
        exploded_paths = materialize(
            ranges.selectExpr(
                *paths.columns,
                f"explode(sequence({lower_bound}, {upper_bound})) AS place",
            )
        )
        join_keys = ["window", source, target, "place"]
        return lookup_join(
            exploded_paths,
            select_leg(leg_name, source, target),
            join_keys,
            ["first_transfer_id"],
            "inner",
        ).drop("place")

    paths = (
        lookup_join(
            select_leg("first", "a", "b", "block = window"),
            triangles,
            ["window", "a", "b"],
            ["first_transfer_id"],
            "inner",
        )
        .filter(f"first < bc.last AND ca.first - first <= {max_duration}")
        .drop("ab", "bc", "ca", "place")
    )
    paths = join_latest_transfer(
        paths, "c", "a", f"first + {max_duration}", "last_third"
    ).filter("last_third.micros > first")
    paths = join_latest_transfer(
        paths, "b", "c", "last_third.micros", "last_second", inclusive=False
    )
    return extend_paths(
        extend_paths(paths, "second", "b", "c", after="first"),
        "third",
        "c",
        "a",
        after="second",
    ).selectExpr(
        "first_transfer_id",
        "second_transfer_id",
        "third_transfer_id",
        "a AS account_id",
        f"(third - first) / {SECOND} AS elapsed_seconds",
    )


def _filter_triangle_candidates(transfers: DataFrame) -> DataFrame:
    """Prefilter to a superset of the transfers that lie on a triangle, using compact hashes of the account ids.

    Hash collisions only add false positives. A triangle could collapse to a single hash, so transfers
    whose endpoints have the same hash are always kept.
    """
    if is_small(transfers):
        return transfers
    hashed = transfers.selectExpr(
        "*", "hash(user_id) AS source", "hash(recipient_id) AS target"
    )
    edges = (
        hashed.selectExpr(
            "explode(array(block - 1, block)) AS window", "source", "target", "block"
        )
        .groupBy(*_LINK_KEYS)
        .agg(*aliased_columns(times="min(block - window)"))
    )
    # A cycle starts in the first time bucket of its window.
    unpivot_expr = "stack(5, window, a, b,  window, b, c,  window + 1, b, c,  window, c, a,  window + 1, c, a)"
    triangle_edges = (
        _find_triangles(materialize(edges))
        .filter("ab = 0")
        .selectExpr(f"{unpivot_expr} AS (block, source, target)")
        .distinct()
    )
    candidates = lookup_join(
        hashed.filter("source <> target"),
        triangle_edges,
        triangle_edges.columns,
        ["transfer_id"],
        "left_semi",
    )
    return materialize(
        union_by_name([candidates, hashed.filter("source = target")]).select(
            *transfers.columns
        )
    )


def _find_triangles(edges: DataFrame) -> DataFrame:
    """Find each window's directed triangles ``a``, ``b``, ``c``, in all three rotations, with their edges' times.

    Wedges (two-edge paths) are built only at a triangle's lowest-degree account and closed by joining the
    third edge. This avoids a cross product of a hub's incoming and outgoing edges.
    """
    degrees = materialize_if_large(
        edges.selectExpr(
            "window", "stack(2, source, true, target, false) AS (account, sends)"
        )
        .groupBy("window", "account")
        .agg(
            *aliased_columns(degree="count(*)", relays="any(sends) AND any(NOT sends)")
        )
        .filter("relays")
        .drop("relays")
    )
    edges = join_node_attributes(edges, degrees)
    ascending_degree_expr = "source_degree < target_degree OR (source_degree = target_degree AND source < target)"
    edges = materialize(
        edges.selectExpr(
            "window", "source", "target", "times", f"{ascending_degree_expr} AS climbs"
        )
    )

    def select_edges(source: str, target: str, condition: str = "true") -> DataFrame:
        return edges.filter(condition).selectExpr(
            "window",
            f"source AS {source}",
            f"target AS {target}",
            f"times AS {source}{target}",
        )

    wedges = select_edges("u", "v", "NOT climbs").join(
        select_edges("v", "w", "climbs"), ["window", "v"]
    )
    return wedges.join(select_edges("w", "u"), ["window", "w", "u"]).selectExpr(
        "window",
        "stack(3, u, v, w, uv, vw, wu,  v, w, u, vw, wu, uv,  w, u, v, wu, uv, vw) AS (a, b, c, ab, bc, ca)",
    )
