"""Threshold sweep used to compute curves and ranking metrics and to select thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from transfer_risk.functions.values import IS_LABELLED, is_finite, aliased_columns
from transfer_risk.operators.running import (
    agg_following,
    agg_preceding,
    agg_overall,
    with_running_aggregates,
)
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import Slicing

CLASS_COUNTS = {"pos": "count_if(is_fraud = 1)", "neg": "count_if(is_fraud = 0)"}

PRECISION = "tp / (tp + fp)"
RECALL = "coalesce(try_divide(tp, total_pos), 1D)"


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite score and a label of 0 or 1."""
    return scores.filter(f"{is_finite('score')} AND {IS_LABELLED}")


def count_classes_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``CLASS_COUNTS`` over valid rows by group and score, materializing large results for reuse."""
    return materialize_if_large(
        filter_valid_scores(scores)
        .groupBy(*group_cols, "score")
        .agg(*aliased_columns(**CLASS_COUNTS))
    )


def sweep_thresholds(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row of class counts per group and distinct score, using the score as the ``threshold``.

    ``pos`` and ``neg`` count the fraudulent and legitimate rows at exactly that score, ``tp`` and ``fp``
    count those at or above it, and ``total_pos`` and ``total_neg`` are the group totals. ``next_pos`` and
    ``next_neg`` are the counts at the next lower score. Large groups are partitioned by score range and
    aggregated in parallel, without binning or rounding.
    """
    counts = count_classes_by_score(scores, group_cols).selectExpr(
        "* EXCEPT (score)", "-score AS descending"
    )
    points = with_running_aggregates(
        counts,
        Slicing.plan(counts, group_cols, ["descending"]),
        pos_above=agg_preceding("sum", "pos"),
        neg_above=agg_preceding("sum", "neg"),
        total_pos=agg_overall("sum", "pos"),
        total_neg=agg_overall("sum", "neg"),
        next_pos=agg_following("nearest", "pos"),
        next_neg=agg_following("nearest", "neg"),
    )
    return points.selectExpr(
        "* EXCEPT (descending, pos_above, neg_above)",
        "0 - descending AS threshold",
        "pos_above + pos AS tp",
        "neg_above + neg AS fp",
    )
