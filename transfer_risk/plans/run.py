"""Run all four pipeline stages end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.models.training import read_report
from transfer_risk.plans import stages
from transfer_risk.session import run_concurrently
from transfer_risk.settings import Periods, TrainingConfig


def run_pipeline(
    spark: SparkSession,
    transfer_exports: str,
    card_exports: str,
    output: str,
    periods: Periods = Periods(),
    training: TrainingConfig = TrainingConfig(),
    resume: bool = False,
    iso_times: bool = False,
) -> dict[str, stages.StageOutput]:
    """Run the pipeline from CSV exports to a saved model and report, and return outputs keyed by stage name.

    With ``resume``, stages completed by a previous attempt are skipped and their outputs reused.
    """
    prepared = stages.prepare(
        spark, transfer_exports, card_exports, output, periods, resume, iso_times
    )
    exploration, features = run_concurrently(
        spark,
        lambda: stages.explore(spark, prepared.folder, output, periods, resume),
        lambda: stages.featurize(spark, prepared.folder, output, periods, resume),
    )
    trained = stages.train(
        spark, features.folder, output, exploration.folder, training, resume
    )
    return {
        "prepare": prepared,
        "eda": exploration,
        "features": features,
        "train": trained,
    }


def read_report_metrics(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the key metrics of a saved run report as one flat row for a run-tracking table."""
    return read_report(spark, model_dir).selectExpr(
        "model_name",
        "eda_summary.p2p_rows",
        "eda_summary.trans_rows",
        "eda_summary.fraud_count",
        "eda_summary.unique_senders",
        "eda_summary.median_amount",
        "split_summary.train.rows AS train_rows",
        "split_summary.val.rows AS val_rows",
        "split_summary.test.rows AS test_rows",
        "threshold_selection.method AS threshold_method",
        "selected_threshold",
        "validation_metrics.roc_auc AS val_roc_auc",
        "validation_metrics.average_precision AS val_average_precision",
        "test_metrics.roc_auc AS test_roc_auc",
        "test_metrics.average_precision AS test_average_precision",
        "test_metrics.precision_at_threshold AS test_precision",
        "test_metrics.recall_at_threshold AS test_recall",
        "feature_columns",
    )
