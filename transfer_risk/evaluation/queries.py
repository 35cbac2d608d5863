"""Per-model evaluation reports over the ``transfer_scores`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.evaluation import (
    calibration,
    curves,
    estimates,
    metrics,
    monitoring,
    thresholds,
)
from transfer_risk.evaluation.sweep import sweep_thresholds
from transfer_risk.functions.calendar import with_split
from transfer_risk.sources.tables import read_scores, read_transfers

BY_MODEL = ("model_name",)
REPORTED_THRESHOLDS = (0.5, 0.9, 0.99)
REVIEW_COST = 500.0


def _sweep_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_thresholds(read_scores(spark, data_dir), BY_MODEL)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return curves.precision_recall_curve(_sweep_model_scores(spark, data_dir), BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(_sweep_model_scores(spark, data_dir), BY_MODEL)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC and average precision."""
    return metrics.ranking_metrics(_sweep_model_scores(spark, data_dir), BY_MODEL)


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard error and 95% confidence interval of each model's ROC-AUC."""
    return metrics.roc_auc_intervals(_sweep_model_scores(spark, data_dir), BY_MODEL)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision from a compact histogram, for very large score logs."""
    histogram = estimates.score_histogram(read_scores(spark, data_dir), BY_MODEL)
    return estimates.estimate_ranking_metrics(histogram, BY_MODEL)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived rates at thresholds 0.5, 0.9 and 0.99."""
    return metrics.metrics_at_thresholds(
        read_scores(spark, data_dir), BY_MODEL, REPORTED_THRESHOLDS
    )


def threshold_recall_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises precision subject to at least 70% recall."""
    best_thresholds = thresholds.choose_thresholds(
        _sweep_model_scores(spark, data_dir), BY_MODEL, ["max_precision_at_recall"]
    )
    return best_thresholds.drop("distance")


def threshold_knee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold at the knee of the precision-recall curve."""
    best_thresholds = thresholds.choose_thresholds(
        _sweep_model_scores(spark, data_dir), BY_MODEL, ["distance_to_line"]
    )
    return best_thresholds.drop("min_recall_constraint")


def threshold_nearest_ideal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold closest to perfect precision and recall."""
    best_thresholds = thresholds.choose_thresholds(
        _sweep_model_scores(spark, data_dir), BY_MODEL, ["distance_to_ideal"]
    )
    return best_thresholds.drop("min_recall_constraint")


def threshold_by_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximises net savings at a review cost of 500 per alert."""
    return thresholds.choose_max_savings_threshold(
        read_scores(spark, data_dir), read_transfers(spark, data_dir), REVIEW_COST
    )


def threshold_methods_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each method's threshold on the validation split and evaluate it on validation and test."""
    return thresholds.compare_methods_on_holdout(
        with_split(read_scores(spark, data_dir)), BY_MODEL
    )


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reliability curve, which shows how well the raw scores are calibrated."""
    return calibration.reliability_curve(read_scores(spark, data_dir), BY_MODEL)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate test scores to fraud probabilities using isotonic regression fitted on the validation split."""
    scores = with_split(read_scores(spark, data_dir))
    isotonic_steps = calibration.fit_isotonic(scores.filter("split = 'val'"), BY_MODEL)
    test_scores = scores.filter("split = 'test'").selectExpr(
        "model_name", "transfer_id", "score"
    )
    return calibration.calibrate(test_scores, isotonic_steps, BY_MODEL)


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert volume and ranking metrics to monitor model degradation."""
    return monitoring.daily_metrics(read_scores(spark, data_dir))


def review_budget_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraud detected when analysts review only the top 0.1% to 10% of transfers."""
    return monitoring.compute_review_gains(
        read_scores(spark, data_dir), read_transfers(spark, data_dir)
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the true and false positives gained or lost by replacing one model with another."""
    return monitoring.compute_model_disagreement(read_scores(spark, data_dir))
