"""K-means segmentation of card holders by their share of payments per merchant type.

Vectors and centroids are stored in long format, one row per merchant type, to support any number of types.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from transfer_risk.features.profiles import merchant_type_mix
from transfer_risk.functions.values import double, aliased_columns, text
from transfer_risk.operators.joins import lookup_join
from transfer_risk.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Squared distances below this are rounding error: the account coincides with a centroid.
EPSILON = 1e-14

# Distances are summed as fixed-point integers, so equal vectors get equal results regardless of summation order.
FIXED_POINT_SCALE = "1e18D"


@stored_result
def spending_segments(
    cards: DataFrame, segments: int = 5, max_misplaced: float = 0.02, seed: int = 0
) -> DataFrame:
    """Return each account's ``segment`` and its Euclidean ``distance`` to that segment's centroid.

    Lloyd's algorithm runs until the fraction of accounts closer to another centroid is at most ``max_misplaced``.
    All accounts start in one segment. Each empty segment is seeded with an account sampled with weight equal to
    its squared distance, as in k-means++, so a segment stays empty only if there are too few distinct vectors.
    """
    shares = materialize(merchant_type_mix(cards))
    assignments, num_accounts = materialize_with_metrics(
        shares.selectExpr("user_id", "0 AS segment").distinct(), "count(*)"
    )
    segment_sizes = [num_accounts, *[0] * (segments - 1)]
    sampled_user_id = None
    for iteration in count():
        assigned_shares = lookup_join(
            shares, assignments, ["user_id"], ["merchant_type"]
        )
        uniform_expr = f"(pmod(xxhash64({seed}, {iteration}, user_id), {1 << 40}) + 0.5D) / {1 << 40}"
        distances, num_misplaced, next_sampled_user_id, *next_segment_sizes = (
            materialize_with_metrics(
                _compute_centroid_distances(
                    assigned_shares, segment_sizes, sampled_user_id
                ),
                "count_if(nearest <> segment)",
                f"min_by(user_id, IF(squares[nearest] > {double(EPSILON)}, -ln({uniform_expr}) / squares[nearest], NULL))",
                *(f"count_if(nearest = {segment})" for segment in range(segments)),
            )
        )
        seeding_complete = all(segment_sizes) or (
            sampled_user_id is None and next_sampled_user_id is None
        )
        if seeding_complete and num_misplaced <= max_misplaced * num_accounts:
            distance_expr = "sqrt(greatest(0D, squares[segment])) AS distance"
            return distances.selectExpr(
                "user_id", "txn_count", "segment", distance_expr
            )
        assignments = distances.selectExpr("user_id", "nearest AS segment")
        segment_sizes = next_segment_sizes
        sampled_user_id = None if all(segment_sizes) else next_sampled_user_id


def _compute_centroid_distances(
    assigned_shares: DataFrame, segment_sizes: list[int], sampled_user_id: str | None
) -> DataFrame:
    """Compute each account's squared distances to all centroids (``squares``) and its ``nearest`` segment.

    Ties keep the current segment. Each distance starts from the centroid's squared norm and is adjusted
    for the merchant types that the account uses.
    """
    coordinates = [
        f"try_divide(sum(IF(segment = {k}, share, 0D)), {size})"
        for k, size in enumerate(segment_sizes)
    ]
    if sampled_user_id is not None:
        coordinates[segment_sizes.index(0)] = (
            f"sum(IF(user_id = {text(sampled_user_id)}, share, 0D))"
        )
    centroids, *squared_norms = materialize_with_metrics(
        assigned_shares.groupBy("merchant_type").agg(
            *aliased_columns(centre=f"array({', '.join(coordinates)})")
        ),
        *(
            f"coalesce(sum(centre[{k}] * centre[{k}]), 0D)"
            for k in range(len(segment_sizes))
        ),
    )
    squared_distances = (
        f"{double(squared_norm)} + sum(bigint({FIXED_POINT_SCALE} * share * (share - 2 * centre[{k}]))) / {FIXED_POINT_SCALE}"
        for k, squared_norm in enumerate(squared_norms)
    )
    nearest_expr = "IF(squares[segment] = array_min(squares), segment, int(array_position(squares, array_min(squares))) - 1)"
    return (
        lookup_join(assigned_shares, centroids, ["merchant_type"], ["user_id"])
        .groupBy("user_id", "segment")
        .agg(
            *aliased_columns(
                txn_count="sum(txn_count)",
                squares=f"array({', '.join(squared_distances)})",
            )
        )
        .selectExpr("*", f"{nearest_expr} AS nearest")
    )
