"""Exact row numbers, top-N rows and medians, computed without loading a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.operators.joins import lookup_join
from transfer_risk.operators.running import (
    agg_preceding,
    agg_overall,
    with_running_aggregates,
)
from transfer_risk.operators.sizes import is_small, materialize_if_large
from transfer_risk.operators.slicing import Slicing

# Fraction of rows that a bracket covers on each side of its quantile: ten times the sketch's maximum error.
BRACKET_MARGIN = 0.002
BRACKET_ACCURACY = 5000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` (ascending, nulls last) and add consecutive row numbers from 0, in one shuffle."""
    numbered = with_running_aggregates(
        df, Slicing.plan(df, [], order_by), **{output_col: agg_preceding("sum", "1")}
    )
    return numbered.sortWithinPartitions(output_col)


def top_n_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by the ascending SQL expressions ``order_by``, with a leading 1-based ``rank_no``.

    Each task keeps only its local top rows, so the ranking window processes at most ``limit`` rows.
    """
    top_rows = df.orderBy(*map(expr, order_by)).limit(limit)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS rank_no", "*"
    )


def coarsen_for_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    among: str = "true",
) -> DataFrame:
    """Bin values that are far from all ``quantiles``, to reduce the shuffle when counting by value.

    A quantile sketch of each group's rows matching ``among`` gives a narrow bracket around every quantile.
    Values outside the brackets are rounded up to the lower bound of the next one. This preserves the exact
    quantiles and each value's order relative to them.
    """
    if is_small(df):
        return df
    percentiles = ", ".join(
        double(quantile + sign * BRACKET_MARGIN)
        for quantile in sorted(quantiles)
        for sign in (-1, 1)
    )
    bounds_expr = (
        f"percentile_approx({value_col}, array({percentiles}), {BRACKET_ACCURACY})"
    )
    brackets = df.filter(among).groupBy(*keys).agg(*aliased_columns(_ends=bounds_expr))
    if keys:
        bracketed = lookup_join(df, brackets, keys, [value_col])
    else:
        bracketed = df.withColumn(
            "_ends", lit(brackets.first()[0]).cast("array<double>")
        )
    lower_bound_indices = range(0, 2 * len(quantiles), 2)
    cases = (
        f"WHEN {value_col} <= _ends[{i + 1}] THEN greatest({value_col}, _ends[{i}])"
        for i in lower_bound_indices
    )
    coarsened_expr = (
        f"CASE {' '.join(cases)} WHEN {value_col} IS NOT NULL THEN double('inf') END"
    )
    return bracketed.withColumn(value_col, expr(coarsened_expr)).drop("_ends")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group of non-null keys, ignoring null values.

    For an even count, the two middle values are averaged. Groups without values are omitted, but empty
    ``keys`` always returns one row.
    """
    values = coarsen_for_quantiles(
        df.filter(f"{value_col} IS NOT NULL").selectExpr(*keys, value_col),
        keys,
        value_col,
        [0.5],
    )
    value_counts = materialize_if_large(
        values.groupBy(*keys, value_col).agg(*aliased_columns(copies="count(*)"))
    )
    ranked = with_running_aggregates(
        value_counts,
        Slicing.plan(value_counts, keys, [value_col]),
        below=agg_preceding("sum", "copies"),
        total=agg_overall("sum", "copies"),
    )
    middle_values = ranked.filter(
        "2 * below <= total AND total <= 2 * (below + copies)"
    )
    return middle_values.groupBy(*keys).agg(
        *aliased_columns(**{output_col: f"min({value_col}) / 2 + max({value_col}) / 2"})
    )
