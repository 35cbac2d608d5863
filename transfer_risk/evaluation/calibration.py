"""Isotonic calibration of raw model scores to fraud probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transfer_risk.evaluation.sweep import count_classes_by_score, filter_valid_scores
from transfer_risk.functions.values import is_finite, aliased_columns
from transfer_risk.operators.joins import as_of_join
from transfer_risk.operators.sizes import materialize_if_large
from transfer_risk.operators.slicing import Slicing


def fit_isotonic(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing step function of the score that minimizes squared error against the label.

    Each output row is a step whose ``probability`` applies from its ``score`` up to the next step.
    The pool adjacent violators algorithm (PAVA) is independent of merge order, so each score range of
    a large group is pooled in its own task, then the remaining steps are pooled in a final pass.
    Step rates are distinct fractions, so a range of n rows yields at most about n ** (2 / 3) steps.
    """
    steps = count_classes_by_score(scores, group_cols)
    slicing = Slicing.plan(steps, group_cols, ["score"])
    if slicing.cuts:
        steps = _pool_adjacent_violators(slicing.assign(steps), slicing.partition)
    return _pool_adjacent_violators(steps, group_cols).selectExpr(
        *group_cols, "score", "pos / (pos + neg) AS probability"
    )


def _pool_adjacent_violators(
    steps: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    def pool_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("score")
        # Stack of (start index, positives, negatives). Each block is popped at most once, so the loop is O(n).
        blocks: list[tuple[int, int, int]] = []
        for start, (pos, neg) in enumerate(
            zip(table["pos"].to_pylist(), table["neg"].to_pylist())
        ):
            while blocks and blocks[-1][1] * neg >= pos * blocks[-1][2]:
                start, prev_pos, prev_neg = blocks.pop()
                pos, neg = pos + prev_pos, neg + prev_neg
            blocks.append((start, pos, neg))
        starts, pos, neg = map(np.array, zip(*blocks))
        return (
            table.take(starts)
            .drop_columns(["pos", "neg"])
            .append_column("pos", [pos])
            .append_column("neg", [neg])
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in steps.dtypes)
    return steps.groupBy(*partition_cols).applyInArrow(pool_group, schema)


def calibrate(
    scores: DataFrame, steps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return rows with finite scores, adding the ``probability`` of the matching isotonic step.

    Scores below the lowest step use that step. Groups with no steps get a null probability.
    """
    is_lowest = f"score = min(score) OVER (PARTITION BY {', '.join(group_cols)})"
    step_lookup = steps.selectExpr(
        *group_cols,
        f"IF({is_lowest}, double('-inf'), score) AS score",
        "0L AS transfer_id",
        "probability",
    )
    joined = as_of_join(
        scores.filter(is_finite("score")),
        materialize_if_large(step_lookup),
        group_cols,
        "score",
        "transfer_id",
        inclusive=True,
    )
    return joined.selectExpr(*scores.columns, "matched.probability")


def reliability_curve(
    scores: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate in equal-width score bins over [0, 1].

    ``brier_score`` is the bin's mean squared error. Scores outside [0, 1] are assigned to the nearest bin.
    """
    return (
        filter_valid_scores(scores)
        .groupBy(
            *group_cols,
            *aliased_columns(
                bin_no=f"int(least(greatest(score * {bins}, 0), {bins - 1}))"
            ),
        )
        .agg(
            *aliased_columns(
                row_count="count(*)",
                mean_score="avg(score)",
                fraud_rate="avg(is_fraud)",
                brier_score="avg(pow(score - is_fraud, 2))",
            )
        )
    )
