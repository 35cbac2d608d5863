"""Exact running aggregates over ordered groups of any size.

Rows are shuffled once, by key and slice, and a regular window function runs within each slice. Each slice
of a hot key is also reduced to one partial aggregate. These few rows are accumulated across slices,
broadcast back and merged with each slice's local results.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.slicing import (
    SLICE,
    UNSLICED,
    Slicing,
    materialize_hot_key_rows,
)

_FIRST_IN_SLICE_FLAG = "_new_in_slice"

# SQL templates that merge a slice's local aggregate with the carry-over from the other slices.
_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "nearest": "coalesce({}, {})",
}


class WindowAggregate(NamedTuple):
    frame: str
    function: str
    value: str


def agg_preceding(function: str, value: str) -> WindowAggregate:
    """Aggregate the SQL expression ``value`` over the group's preceding rows, ignoring nulls.

    ``function`` is ``sum`` (0 for an empty frame), ``min``, ``max``, ``nearest`` (the closest non-null
    value) or ``count_distinct`` (exact; ``value`` must then be a column name).
    """
    return WindowAggregate("before", function, value)


def agg_following(function: str, value: str) -> WindowAggregate:
    """Aggregate ``value`` over the group's following rows with ``sum``, ``min``, ``max`` or ``nearest``."""
    return WindowAggregate("after", function, value)


def agg_overall(function: str, value: str) -> WindowAggregate:
    """Aggregate ``value`` over the whole group with ``sum``, ``min`` or ``max``."""
    return WindowAggregate("overall", function, value)


def with_running_aggregates(
    rows: DataFrame, slicing: Slicing, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate to ``rows``."""
    rereads_hot_rows = any(
        aggregate.function == "count_distinct" for aggregate in aggregates.values()
    )
    return with_sliced_running_aggregates(
        rows,
        materialize_hot_key_rows(rows, slicing) if rereads_hot_rows else rows,
        slicing,
        aggregates,
    ).drop(SLICE)


def with_sliced_running_aggregates(
    rows: DataFrame,
    source: DataFrame,
    slicing: Slicing,
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    """Like ``with_running_aggregates``, but keep the result partitioned by ``slicing.partition`` for chaining.

    ``source`` needs only the hot-key rows (see ``materialize_hot_key_rows``) and the columns that the aggregates
    read. Per-slice aggregates are computed from it, to avoid recomputing the columns added to ``rows``.
    """
    distinct_cols = {
        name: value
        for name, (_, function, value) in aggregates.items()
        if function == "count_distinct"
    }
    aggregates = {
        **aggregates,
        **{name: agg_preceding("sum", f"_new_{name}") for name in distinct_cols},
    }
    local_exprs = {
        name: _window_aggregate_sql(aggregate, slicing.partition, slicing.order)
        for name, aggregate in aggregates.items()
    }
    if not slicing.cuts:
        result_exprs = [
            _merge_sql(name, aggregate, local_exprs[name], "NULL")
            for name, aggregate in aggregates.items()
        ]
        return _flag_first_occurrences(
            slicing.shuffle(rows), slicing, distinct_cols
        ).selectExpr(*rows.columns, *result_exprs)

    window_input = slicing.assign(rows)
    partial_agg_input = hot_rows = slicing.assign(
        source.filter(slicing.is_hot)
    ).selectExpr("*", "true AS _is_row")
    for name, column in distinct_cols.items():
        markers = _find_first_slices(hot_rows, slicing, column)
        window_input = window_input.unionByName(
            markers.selectExpr("*", f"true AS {_FIRST_IN_SLICE_FLAG}"),
            allowMissingColumns=True,
        )
        partial_agg_input = partial_agg_input.unionByName(
            markers.selectExpr("*", f"1 AS _new_{name}"), allowMissingColumns=True
        )

    windowed = _flag_first_occurrences(
        slicing.shuffle(window_input), slicing, distinct_cols
    ).selectExpr("*", *[f"{sql} AS _local_{name}" for name, sql in local_exprs.items()])
    # Safe to broadcast: one row per hot-key slice, so at most about 2 * MAX_SLICES rows regardless of data size.
    carryover = broadcast(
        _aggregate_other_slices(
            partial_agg_input, slicing, aggregates, from_markers=distinct_cols
        )
    )
    join_condition = " AND ".join(
        f"{column} <=> _of_{column}" for column in slicing.partition
    )
    result_exprs = [
        _merge_sql(name, aggregate, f"_local_{name}", f"_carried_{name}")
        for name, aggregate in aggregates.items()
    ]
    return windowed.join(carryover, expr(join_condition), "left").selectExpr(
        *rows.columns, SLICE, *result_exprs
    )


def _merge_sql(
    name: str, aggregate: WindowAggregate, local_expr: str, carryover_expr: str
) -> str:
    return f"{_MERGE_TEMPLATES[aggregate.function].format(local_expr, carryover_expr)} AS {name}"


def _window_spec_sql(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    direction: str = "ASC NULLS LAST",
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(f'{column} {direction}' for column in order_by)}"


def _window_aggregate_sql(
    aggregate: WindowAggregate, partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return a SQL window expression that computes the aggregate in linear time."""
    frame, function, value = aggregate
    ascending_window = _window_spec_sql(partition_by, order_by)
    if frame == "overall":
        return f"{function}({value}) OVER ({ascending_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    if frame == "after" and function == "nearest":
        return f"lead({value}) IGNORE NULLS OVER ({ascending_window})"
    # Spark recomputes a shrinking frame for every row, so reverse the sort order and use a growing frame instead.
    window = (
        ascending_window
        if frame == "before"
        else _window_spec_sql(partition_by, order_by, "DESC NULLS FIRST")
    )
    agg_expr = (
        f"last({value}, true)" if function == "nearest" else f"{function}({value})"
    )
    return (
        f"{agg_expr} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _find_first_slices(hot_rows: DataFrame, slicing: Slicing, column: str) -> DataFrame:
    """Find the first slice containing each value of ``column`` per hot key, which cannot be determined within a slice."""
    return (
        hot_rows.filter(f"{column} IS NOT NULL")
        .groupBy(*slicing.keys, column)
        .agg(F.min(SLICE).alias(SLICE))
    )


def _flag_first_occurrences(
    rows: DataFrame, slicing: Slicing, distinct_cols: dict[str, str]
) -> DataFrame:
    """Flag each value's first occurrence with 1; the running sum of the flags is the distinct count.

    For a hot key, the first occurrence is the row that follows the value's marker from ``_find_first_slices``.
    """
    has_markers = bool(slicing.cuts and distinct_cols)
    flags = []
    for name, column in distinct_cols.items():
        window = _window_spec_sql(
            [*slicing.partition, column],
            [_FIRST_IN_SLICE_FLAG, *slicing.order] if has_markers else slicing.order,
        )
        is_first = f"row_number() OVER ({window}) = 1"
        if has_markers:
            is_first = f"IF({SLICE} = {UNSLICED}, {is_first}, lag({_FIRST_IN_SLICE_FLAG}) OVER ({window}))"
        flags.append(f"int({column} IS NOT NULL AND {is_first}) AS _new_{name}")
    flagged = rows.selectExpr("*", *flags)
    return flagged.filter(f"{_FIRST_IN_SLICE_FLAG} IS NULL") if has_markers else flagged


def _aggregate_other_slices(
    hot_rows: DataFrame,
    slicing: Slicing,
    aggregates: dict[str, WindowAggregate],
    from_markers: Collection[str],
) -> DataFrame:
    """For each slice of a hot key, compute each aggregate's carry-over from the key's other slices."""
    partial_exprs, carryover_exprs = {}, []
    for name, (frame, function, value) in aggregates.items():
        partial_expr = f"{function}({value})"
        if function == "nearest":
            partial_expr = f"{'max_by' if frame == 'before' else 'min_by'}({value}, {slicing.position})"
        if name not in from_markers:
            partial_expr += f" FILTER (WHERE _is_row AND isnotnull({value}))"
        partial_exprs[f"_total_{name}"] = partial_expr
        preceding_expr, following_expr = (
            (
                _window_aggregate_sql(
                    WindowAggregate(side, function, f"_total_{name}"),
                    ["_key_hash", *slicing.keys],
                    [SLICE],
                )
                if frame in (side, "overall")
                else "NULL"
            )
            for side in ("before", "after")
        )
        carryover_exprs.append(
            _merge_sql(
                f"_carried_{name}", aggregates[name], preceding_expr, following_expr
            )
        )
    return (
        hot_rows.groupBy(*slicing.partition)
        .agg(*aliased_columns(_key_hash=f"max({slicing.key_hash})", **partial_exprs))
        .selectExpr(
            *[f"{column} AS _of_{column}" for column in slicing.partition],
            *carryover_exprs,
        )
    )
