"""Exact aggregates over a trailing time window, without a range join.

Time is divided into blocks of the window length, so the window ending at a probe row covers a prefix
of the probe's block and a suffix of the previous block. Each event is assigned to its own block and
replicated to the next at the same offset; forward and backward running aggregates then cover both
parts. The cost is linear regardless of the number of events per window. No subtraction is used, so
a very large amount cannot cause precision loss in windows that do not contain it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from transfer_risk.functions.calendar import time_bucket
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.running import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from transfer_risk.operators.slicing import Slicing

_MERGE_TEMPLATES = {"sum": "{} + {}", "min": "least({}, {})", "max": "greatest({}, {})"}


def aggregate_trailing_window(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    window_micros: int,
    tiebreaker: str,
    aggregations: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """For each probe row, aggregate events with the same key over the preceding ``window_micros`` microseconds.

    The window includes its start and excludes the probe's timestamp. Both inputs need ``keys`` and a
    non-null ``event_time``. ``tiebreaker`` is a column that distinguishes rows with equal timestamps; it is
    optional in ``events_df``. ``aggregations`` maps output names to (function, SQL expression over events).
    Supported functions are ``sum`` and ``count_distinct`` (both 0 for an empty window), ``min`` and ``max``.
    """
    micros_expr = "unix_micros(event_time)"
    block_exprs = [
        f"{time_bucket(micros_expr, window_micros)} AS _block",
        f"pmod({micros_expr}, {window_micros}L) AS _offset",
    ]
    value_exprs = [
        f"{expr} AS _value_{name}" for name, (_, expr) in aggregations.items()
    ]
    distinct_cols = [
        f"_value_{name}"
        for name, (function, _) in aggregations.items()
        if function == "count_distinct"
    ]
    tiebreaker_cols = [tiebreaker] if tiebreaker in events_df.columns else []

    replicated_df = events_df.selectExpr(
        *keys,
        *tiebreaker_cols,
        *block_exprs,
        *value_exprs,
        "explode(array(false, true)) AS _carried",
    )
    replicated_df = replicated_df.withColumn(
        "_block", replicated_df["_block"] + replicated_df["_carried"].cast("int")
    )
    combined_df = union_by_name(
        [
            probes_df.selectExpr("*", *block_exprs, "false AS _is_event"),
            replicated_df.drop(*distinct_cols).selectExpr("*", "true AS _is_event"),
        ]
    )
    slicing = Slicing.plan(
        combined_df, [*keys, "_block"], ["_offset", "_is_event", tiebreaker]
    )
    combined_df = union_by_name(
        [
            combined_df,
            *[
                _deduplicate_window_events(replicated_df, keys, tiebreaker_cols, column)
                for column in distinct_cols
            ],
        ]
    )

    partial_aggs, result_exprs = {}, []
    for name, (function, _) in aggregations.items():
        function = "sum" if function == "count_distinct" else function
        partial_aggs[f"_own_{name}"] = agg_preceding(
            function, f"IF(_carried, NULL, _value_{name})"
        )
        partial_aggs[f"_previous_{name}"] = agg_following(
            function, f"IF(_carried, _value_{name}, NULL)"
        )
        result_exprs.append(
            _MERGE_TEMPLATES[function].format(f"_own_{name}", f"_previous_{name}")
            + f" AS {name}"
        )
    return (
        with_running_aggregates(combined_df, slicing, **partial_aggs)
        .filter("NOT _is_event")
        .selectExpr(*probes_df.columns, *result_exprs)
    )


def _deduplicate_window_events(
    events_df: DataFrame,
    keys: Sequence[str],
    tiebreaker_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Reduce each distinct value to at most two events per key and block, so no probe counts it twice.

    A probe counts a value if it falls after the value's first event in its block, or at or before the last
    event carried over from the previous block. Capping the latter offset at the former makes the cases disjoint.
    """
    offset_aggs = {
        "_first": "min(IF(_carried, NULL, _offset))",
        "_last": "max(IF(_carried, _offset, NULL))",
    }
    unpivot_expr = "stack(2, false, _first, true, IF(_first < _last, _first, _last)) AS (_carried, _offset)"
    return (
        events_df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, "_block", value_col)
        .agg(
            *aliased_columns(
                **offset_aggs, **{name: f"min({name})" for name in tiebreaker_cols}
            )
        )
        .selectExpr(*keys, "_block", *tiebreaker_cols, unpivot_expr)
        .filter("_offset IS NOT NULL")
        .selectExpr("*", f"1 AS {value_col}", "true AS _is_event")
    )
