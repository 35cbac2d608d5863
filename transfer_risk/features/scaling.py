"""Imputation, standardisation and class weighting, using statistics from the training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr

from transfer_risk.functions.values import double, aliased_columns
from transfer_risk.sources.files import read_json, write_json


def fill_missing(feature: str, fill_value: float) -> str:
    """Return SQL that casts the feature to double and replaces null and NaN with ``fill_value``."""
    return f"nanvl(coalesce(double({feature}), {double(fill_value)}), {double(fill_value)})"


class FeatureScale(NamedTuple):
    """A feature's mean and population standard deviation; the scale of a constant feature is 1."""

    mean: float
    scale: float
    is_constant: bool


@dataclass(frozen=True)
class Scaling:
    """Feature scaling parameters and class counts fitted on one set of rows."""

    features: dict[str, FeatureScale]
    fill_value: float
    rows: int
    fraud_rows: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.fraud_rows < self.rows

    def class_weight(self, label: int) -> float:
        """Return the balanced row weight, which gives each class half of the total weight."""
        class_count = self.fraud_rows if label else self.rows - self.fraud_rows
        return self.rows / (2 * class_count) if class_count else 0.0

    def standardised(self, features: Sequence[str]) -> str:
        """Return a SQL array of the imputed, centred and scaled features."""
        scaled_exprs = (
            f"({fill_missing(name, self.fill_value)} - {double(mean)}) / {double(scale)}"
            for name, (mean, scale, _) in zip(
                features, map(self.features.get, features)
            )
        )
        return f"array({', '.join(scaled_exprs)})"

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters to a JSON file so that they can be applied to other data."""
        features = {name: scale._asdict() for name, scale in self.features.items()}
        write_json(spark, path, {**vars(self), "features": features})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaling:
        params = read_json(spark, path)
        return cls(
            {
                name: FeatureScale(**scale)
                for name, scale in params.pop("features").items()
            },
            **params,
        )


def fit_scalings(
    df: DataFrame,
    features: Sequence[str],
    conditions: Sequence[str],
    fill_value: float = 0.0,
) -> list[Scaling]:
    """Fit one scaling per SQL condition on the rows that match it. Statistics are unweighted.

    Rows are aggregated once, grouped by which conditions they match. The few partial aggregates are then merged.
    """
    condition_mask = (
        f"concat({', '.join(f'IF({condition}, 1, 0)' for condition in conditions)})"
    )
    feature_vector = array_to_vector(
        expr(f"array({', '.join(fill_missing(name, fill_value) for name in features)})")
    )
    group_stats = (
        df.select(
            *aliased_columns(met=condition_mask, is_fraud="is_fraud <=> 1"),
            feature_vector.alias("values"),
        )
        .groupBy("met", "is_fraud")
        .agg(
            Summarizer.metrics("count", "mean", "variance", "min", "max")
            .summary(col("values"))
            .alias("summary")
        )
        .selectExpr("met", "is_fraud", "summary.count AS rows", "summary.*")
        .collect()
    )
    group_stats.sort(key=lambda stats: (stats.met, stats.is_fraud))
    scalings = []
    for condition_index in range(len(conditions)):
        matching_stats = [
            stats for stats in group_stats if stats.met[condition_index] == "1"
        ]
        row_count = sum(stats.rows for stats in matching_stats)
        fraud_count = sum(stats.rows for stats in matching_stats if stats.is_fraud)
        scales = {
            name: _merge_feature_stats(matching_stats, index)
            for index, name in enumerate(features)
        }
        scalings.append(Scaling(scales, fill_value, row_count, fraud_count))
    return scalings


def _merge_feature_stats(group_stats: list[Row], feature_index: int) -> FeatureScale:
    # Detect constant features by comparing min and max, as rounding can leave a tiny non-zero variance.
    min_value = min((stats.min[feature_index] for stats in group_stats), default=0.0)
    if min_value == max(
        (stats.max[feature_index] for stats in group_stats), default=0.0
    ):
        return FeatureScale(float(min_value), 1.0, is_constant=True)
    counts, means, variances = np.array(
        [
            (stats.rows, stats.mean[feature_index], stats.variance[feature_index])
            for stats in group_stats
        ]
    ).T
    mean = np.average(means, weights=counts)
    stddev = np.sqrt(
        np.average(
            variances * (counts - 1) / counts + (means - mean) ** 2, weights=counts
        )
    )
    return FeatureScale(float(mean), float(stddev) or 1.0, is_constant=False)


def fit_scaling(
    df: DataFrame, features: Sequence[str], fill_value: float = 0.0
) -> Scaling:
    return fit_scalings(df, features, ["true"], fill_value)[0]


def build_design_matrix(labelled_df: DataFrame, scaling: Scaling) -> DataFrame:
    """Convert labelled rows to training input with a ``class_weight`` and an array of standardised ``features``."""
    return labelled_df.selectExpr(
        "transfer_id",
        "split",
        "is_fraud",
        f"IF(is_fraud = 1, {double(scaling.class_weight(1))}, {double(scaling.class_weight(0))}) AS class_weight",
        f"{scaling.standardised(list(scaling.features))} AS features",
    )
