"""A class-balanced random forest, as a non-linear challenger to the logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from transfer_risk.features.scaling import fill_missing
from transfer_risk.features.table import FEATURES
from transfer_risk.functions.aggregates import FRAUD_COUNT
from transfer_risk.functions.values import IS_LABELLED, aliased_columns
from transfer_risk.models.logistic import OneClassError


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_array = expr(
        f"array({', '.join(fill_missing(name, 0.0) for name in features)})"
    )
    return df.withColumn("features", array_to_vector(feature_array))


def fit_forest(
    feature_table: DataFrame,
    features: Sequence[str] = FEATURES,
    num_trees: int = 64,
    max_depth: int = 6,
    seed: int = 0,
) -> RandomForestClassificationModel:
    """Fit a random forest on the labelled rows of a stored feature table, with balanced class weights."""
    labelled = feature_table.filter(IS_LABELLED)
    row_count, fraud_count = labelled.agg(
        *aliased_columns(rows="count(*)", fraud=FRAUD_COUNT)
    ).first()
    if not 0 < fraud_count < row_count:
        raise OneClassError(
            f"cannot fit a forest: {fraud_count} of {row_count} labelled rows are fraud"
        )
    weighted = _with_feature_vector(labelled, features).selectExpr(
        "features",
        "is_fraud AS label",
        f"{row_count} / 2 / IF(is_fraud = 1, {fraud_count}, {row_count - fraud_count}) AS weight",
    )
    forest = RandomForestClassifier(
        weightCol="weight", numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(weighted)
    # Copy to drop the training summary. It references the session, which is not serializable after any Observation.
    return forest.copy()


def score_with_forest(
    forest: RandomForestClassificationModel,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add ``score``, the fraud probability of the row's leaf averaged over all trees."""
    predictions = forest.transform(_with_feature_vector(df, features))
    return predictions.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )
