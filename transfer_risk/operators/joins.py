"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from transfer_risk.operators.running import agg_preceding, with_running_aggregates
from transfer_risk.operators.sizes import (
    estimated_bytes,
    is_small,
    materialize_if_large,
)
from transfer_risk.operators.slicing import SLICE, Slicing


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key; ``how`` must be inner or one of the left joins.

    The lookup table is broadcast if a size check finds it small. Otherwise both sides are shuffled, with
    hot keys salted by ``salt_cols``. If ``df`` is expensive to compute, pass an upstream version of the
    same rows as ``sample_from`` for hot key detection.
    """
    lookup_df = materialize_if_large(lookup_df)
    if is_small(lookup_df):
        _require_same_key_types(df, lookup_df, keys)
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_cols, how, sample_from)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run the shuffle variant of ``lookup_join``, for a lookup table that grows with ``df``."""
    _require_same_key_types(df, lookup_df, keys)
    slicing = Slicing.plan(df if sample_from is None else sample_from, keys, salt_cols)
    return (
        slicing.assign(df)
        .join(slicing.replicate(lookup_df), slicing.partition, how)
        .drop(SLICE)
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    if (
        len({tuple(dict(side.dtypes)[key] for key in keys) for side in (left, right)})
        > 1
    ):
        raise TypeError(
            f"{', '.join(keys)} must have the same types on both sides, or hot keys would hash apart"
        )


def prefilter_for_join(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``lookup_df`` to the join keys of ``df``, so that a large lookup table is only scanned.

    The filter is skipped if ``lookup_df`` is small, or if ``df`` is larger, as shuffling its keys would
    then cost more than it saves.
    """
    if is_small(lookup_df) or estimated_bytes(df) > estimated_bytes(lookup_df):
        return lookup_df
    return lookup_df.join(df.selectExpr(*keys).distinct(), list(keys), "left_semi")


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add the latest preceding event with the same key to each row, as the struct ``matched`` (null if none).

    Both sides must have the columns ``keys``, ``time_col`` and ``tie_break_col``. Among events with the same
    time, the greatest ``tie_break_col`` is the latest. Events at the row's own time match only if ``inclusive``.
    The two sides are unioned and sorted together, so no row is ever paired with more than one event.
    """
    payload = f"struct({', '.join(column for column in events.columns if column not in keys)})"
    merged = union_by_name(
        [
            df.selectExpr("*", f"{inclusive} AS _second"),
            events.selectExpr(
                *keys,
                time_col,
                tie_break_col,
                f"{not inclusive} AS _second",
                f"{payload} AS _event",
            ),
        ]
    )
    slicing = Slicing.plan(merged, keys, [time_col, "_second", tie_break_col])
    matched = with_running_aggregates(
        merged, slicing, matched=agg_preceding("nearest", "_event")
    )
    return matched.filter(f"_second = {inclusive}").selectExpr(*df.columns, "matched")
