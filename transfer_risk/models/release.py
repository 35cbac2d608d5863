"""Champion/challenger releases: promote a newly trained model only if it outperforms the active one."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.evaluation.metrics import ranking_metrics
from transfer_risk.evaluation.sweep import sweep_thresholds
from transfer_risk.evaluation.thresholds import choose_thresholds
from transfer_risk.features.table import METADATA_TYPES, feature_columns
from transfer_risk.models.linear import LinearModel
from transfer_risk.models.logistic import Fit, OneClassError, fit_logistic
from transfer_risk.models.training import TRAIN, TRAIN_AND_VAL, VAL
from transfer_risk.operators.joins import union_by_name
from transfer_risk.session import run_concurrently, records_to_df
from transfer_risk.settings import TrainingConfig
from transfer_risk.sources.files import read_json, write_json
from transfer_risk.sources.scratch import intermediates, materialize
from transfer_risk.sources.versions import VersionedOutput, publish

VERSIONS_SCHEMA = """version_no int, fit_rows bigint, val_rows bigint, roc_auc double, average_precision double,
              threshold double, precision_at_threshold double, recall_at_threshold double, in_service boolean"""

RELEASE_TRAINING_CONFIG = TrainingConfig(threshold_method="max_precision_at_recall")


class ModelRegistry:
    """Tracks model versions, their thresholds and validation metrics, and which version is active.

    A release takes effect only once it is fully written, so a failed release leaves the active model unchanged.
    Before the first release, ``deployed`` is active as version 1.
    """

    def __init__(self, spark: SparkSession, path: str, deployed: LinearModel):
        self.spark = spark
        self.path = path
        self.deployed = deployed
        self.releases = VersionedOutput(spark, f"{path}/releases")

    def versions(self) -> DataFrame:
        """Return one row per version, with the metrics from the last release that evaluated it."""
        return records_to_df(self.spark, self._records(), VERSIONS_SCHEMA)

    def in_service(self) -> tuple[int, LinearModel]:
        (record,) = (record for record in self._records() if record["in_service"])
        return record["version_no"], (
            LinearModel.load(self.spark, record["file"])
            if "file" in record
            else self.deployed
        )

    @intermediates()
    def release(
        self, feature_table: DataFrame, config: TrainingConfig = RELEASE_TRAINING_CONFIG
    ) -> None:
        """Fit a challenger on the train split of a stored feature table, and evaluate both models on its val split.

        The model with the higher average precision becomes active; ties keep the champion. No version is added
        if an earlier release used the same train and val rows and config.
        """
        fingerprint = _fingerprint(feature_table.filter(TRAIN_AND_VAL), config)
        if any(release.label == fingerprint for release in self.releases.finished()):
            return
        records = {record["version_no"]: record for record in self._records()}
        champion_version, champion_model = self.in_service()
        (fitted,) = fit_logistic(
            feature_table, [Fit(TRAIN, feature_columns(feature_table))], config
        )
        challenger_version = len(records) + 1
        records[challenger_version] = {
            "version_no": challenger_version,
            "fit_rows": fitted.rows,
        }
        models = {champion_version: champion_model, challenger_version: fitted.model}
        metrics = _evaluate_models(models, feature_table.filter(VAL), config)
        best_version = max(
            models, key=lambda version: metrics[version]["average_precision"]
        )
        with self.releases.writing(fingerprint) as release:
            for version, model in models.items():
                model_path = f"{release.path}/model-{version}.json"
                replace(model, threshold=metrics[version]["threshold"]).save(
                    self.spark, model_path
                )
                records[version] |= metrics[version] | {
                    "file": model_path,
                    "in_service": version == best_version,
                }
            write_json(
                self.spark, f"{release.path}/versions.json", list(records.values())
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Score feature rows with the active model, and publish the scores with its ``version_no``."""
        version, model = self.in_service()
        scored = model.score(df).selectExpr(
            *METADATA_TYPES, f"{version} AS version_no", "score", "flagged"
        )
        return publish(scored, f"{self.path}/scores")

    def _records(self) -> list[dict[str, Any]]:
        if latest := self.releases.latest():
            return read_json(self.spark, f"{latest.path}/versions.json")
        return [{"version_no": 1, "in_service": True}]


def _evaluate_models(
    models: dict[int, LinearModel], val_df: DataFrame, config: TrainingConfig
) -> dict[int, dict[str, Any]]:
    scored = [
        model.score(val_df).selectExpr(f"{version} AS version_no", "is_fraud", "score")
        for version, model in models.items()
    ]
    curve_points = materialize(
        sweep_thresholds(materialize(union_by_name(scored)), ["version_no"])
    )
    metric_rows, threshold_rows = run_concurrently(
        val_df.sparkSession,
        ranking_metrics(curve_points, ["version_no"])
        .withColumnRenamed("row_count", "val_rows")
        .collect,
        choose_thresholds(
            curve_points, ["version_no"], [config.threshold_method], config.min_recall
        ).collect,
    )
    if not metric_rows or any(row.roc_auc is None for row in metric_rows):
        raise OneClassError(
            "cannot compare the models: the validation period lacks fraudulent or legitimate rows"
        )
    thresholds_by_version = {row.version_no: row.asDict() for row in threshold_rows}
    return {
        row.version_no: row.asDict() | thresholds_by_version[row.version_no]
        for row in metric_rows
    }


def _fingerprint(df: DataFrame, config: TrainingConfig) -> str:
    """Hash the data and config, ignoring row order. Sums and means are excluded, as their rounding varies between runs."""
    deterministic_cols = [
        name for name, dtype in df.dtypes if dtype != "double" or name == "amount"
    ]
    digest = df.selectExpr(
        "count(*)", f"bit_xor(xxhash64({', '.join(deterministic_cols)}))"
    ).first()
    return hashlib.sha256(repr((*digest, df.columns, config)).encode()).hexdigest()[:16]
