"""Approximate ROC-AUC and average precision from a bounded-size histogram, without sorting or shuffling scores.

Both metrics depend only on the ranks of the fraudulent rows, so the bin edges are quantiles of their
scores. A score equal to an edge gets its own bin and is counted exactly. Every other bin contains at
most about 1/2048 of the fraudulent rows, which bounds the error regardless of class imbalance or
score distribution: under 0.001 for ROC-AUC and under 0.01 for average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from transfer_risk.evaluation.metrics import RANKING_METRICS
from transfer_risk.evaluation.sweep import CLASS_COUNTS, PRECISION, filter_valid_scores
from transfer_risk.functions.values import aliased_columns, safe_divide
from transfer_risk.operators.joins import lookup_join

NUM_BIN_EDGES = 2047
QUANTILE_ACCURACY = 20_000


def score_histogram(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return class counts per group and ``bin``. Bins are ordered by score; odd bins hold scores equal to an edge."""
    valid_scores = filter_valid_scores(scores)
    quantile_levels = ",".join(
        str(i / (NUM_BIN_EDGES - 1)) for i in range(NUM_BIN_EDGES)
    )
    quantiles_expr = f"percentile_approx(score, CAST(split('{quantile_levels}', ',') AS array<double>), {QUANTILE_ACCURACY})"
    bin_edges = (
        valid_scores.filter("is_fraud = 1")
        .groupBy(*group_cols)
        .agg(*aliased_columns(edges=f"array_distinct({quantiles_expr})"))
    )

    scores_with_edges = lookup_join(
        valid_scores, bin_edges, group_cols, ["transfer_id"]
    ).selectExpr("*", "0 AS edges_below")
    for bit in reversed(range(NUM_BIN_EDGES.bit_length())):
        step = 1 << bit
        binary_search_expr = (
            f"edges_below + IF(get(edges, edges_below + {step - 1}) < score, {step}, 0)"
        )
        scores_with_edges = scores_with_edges.withColumn(
            "edges_below", expr(binary_search_expr)
        )
    bin_expr = "2 * edges_below + int(get(edges, edges_below) <=> score)"
    return scores_with_edges.groupBy(*group_cols, *aliased_columns(bin=bin_expr)).agg(
        *aliased_columns(**CLASS_COUNTS)
    )


def estimate_ranking_metrics(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate ROC-AUC and average precision from a ``score_histogram``.

    Assumes the classes are uniformly mixed within each bin.
    """
    descending_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY bin DESC)"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(pos) {descending_window} AS tp",
        f"sum(neg) {descending_window} AS fp",
    )
    mid_tp = "(tp - (pos - 1) / 2)"
    precision_expr = (
        f"IF(bin % 2 = 1, {PRECISION}, {mid_tp} / ({mid_tp} + fp - neg / 2))"
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        *aliased_columns(
            row_count=RANKING_METRICS["row_count"],
            fraud_count=RANKING_METRICS["fraud_count"],
            roc_auc_estimate=RANKING_METRICS["roc_auc"],
            average_precision_estimate=safe_divide(
                f"sum(pos * {precision_expr})", "sum(pos)"
            ),
        )
    )
