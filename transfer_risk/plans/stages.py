"""Pipeline stages. Each takes input paths and returns an output path, so any scheduler can run them as tasks.

A stage writes a new version under ``<output>/<stage>/``, adds a completion marker last, and rejects inputs
without that marker. With ``resume``, it reuses the latest version if that version was built from
the same input paths and parameters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.exploration.report import read_summary, write_exploration
from transfer_risk.features.table import (
    METADATA_TYPES,
    build_features,
    read_features,
    write_features,
)
from transfer_risk.functions.aggregates import AMOUNT_SUM
from transfer_risk.functions.values import aliased_columns
from transfer_risk.models.training import read_model, write_training
from transfer_risk.session import run_concurrently
from transfer_risk.settings import Periods, TrainingConfig
from transfer_risk.sources.files import store
from transfer_risk.sources.ingested import (
    CARD_LOG,
    TRANSFER_LOG,
    ingest_cards,
    ingest_transfers,
)
from transfer_risk.sources.scratch import intermediates
from transfer_risk.sources.versions import VersionedOutput, require_finished


class StageOutput(NamedTuple):
    folder: str
    reused: bool


def prepare(
    spark: SparkSession,
    transfer_exports: str,
    card_exports: str,
    output: str,
    periods: Periods = Periods(),
    resume: bool = False,
    iso_times: bool = False,
) -> StageOutput:
    """Ingest the transfer and card CSV exports, quarantine invalid records, and write transfers by split."""

    def write(output_dir: str) -> None:
        run_concurrently(
            spark,
            lambda: ingest_transfers(
                spark, transfer_exports, f"{output_dir}/transfers", periods, iso_times
            ),
            lambda: ingest_cards(spark, card_exports, f"{output_dir}/cards", iso_times),
        )

    return _run_stage(
        spark,
        f"{output}/prepare",
        (transfer_exports, card_exports, periods, iso_times),
        resume,
        write,
    )


def explore(
    spark: SparkSession,
    prepared: str,
    output: str,
    periods: Periods = Periods(),
    resume: bool = False,
) -> StageOutput:
    """Write the EDA summary and chart tables for the prepared logs."""
    transfers_df, cards_df = read_prepared(spark, prepared)

    def write(output_dir: str) -> None:
        write_exploration(transfers_df, cards_df, output_dir, periods.zone)

    return _run_stage(spark, f"{output}/eda", (prepared, periods.zone), resume, write)


def featurize(
    spark: SparkSession,
    prepared: str,
    output: str,
    periods: Periods = Periods(),
    resume: bool = False,
) -> StageOutput:
    """Write the feature table and feature list for the prepared logs, including any extra numeric columns."""
    require_finished(spark, prepared)

    def write(output_dir: str) -> None:
        write_features(
            build_features(*read_prepared(spark, prepared, widened=True), periods),
            output_dir,
        )

    return _run_stage(spark, f"{output}/features", (prepared, periods), resume, write)


def train(
    spark: SparkSession,
    features: str,
    output: str,
    exploration: str | None = None,
    training: TrainingConfig = TrainingConfig(),
    resume: bool = False,
) -> StageOutput:
    """Train and save the final model with its test curves and run report, including the EDA summary if given."""
    for input_dir in filter(None, (features, exploration)):
        require_finished(spark, input_dir)

    def write(output_dir: str) -> None:
        summary = read_summary(spark, exploration) if exploration else None
        write_training(read_features(spark, features), output_dir, training, summary)

    return _run_stage(
        spark, f"{output}/train", (features, exploration, training), resume, write
    )


def score(
    spark: SparkSession, features: str, trained: str, output: str, resume: bool = False
) -> StageOutput:
    """Run batch inference on any saved feature table with a deployed model and write the scores."""
    for input_dir in (features, trained):
        require_finished(spark, input_dir)

    def write(output_dir: str) -> None:
        scored_df = read_model(spark, trained).score(read_features(spark, features))
        store(
            scored_df.select(*METADATA_TYPES, "amount", "score", "flagged"), output_dir
        )

    return _run_stage(spark, f"{output}/score", (features, trained), resume, write)


def _run_stage(
    spark: SparkSession,
    path: str,
    inputs: tuple,
    resume: bool,
    write: Callable[[str], None],
) -> StageOutput:
    versions = VersionedOutput(spark, path)
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()[:12]
    if resume and (latest := versions.latest()) and latest.label == fingerprint:
        return StageOutput(latest.path, reused=True)
    with intermediates(), versions.writing(fingerprint) as version:
        write(version.path)
    return StageOutput(version.path, reused=False)


def read_prepared(
    spark: SparkSession, prepared: str, widened: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the valid transfer and card records. ``transfer_id`` is the record's position in the exports."""
    require_finished(spark, prepared)
    transfer_log = TRANSFER_LOG.stored(spark, f"{prepared}/transfers")
    transfers_df = (
        transfer_log.widened() if widened else transfer_log.accepted()
    ).withColumnRenamed("line_id", "transfer_id")
    cards_df = CARD_LOG.stored(spark, f"{prepared}/cards").accepted().drop("line_id")
    return transfers_df.drop("file_name", "file_line"), cards_df.drop(
        "file_name", "file_line"
    )


def summarise_prepared(spark: SparkSession, prepared: str) -> DataFrame:
    """Return row count, total amount and time range per log and split (``all`` for cards, ``rejected`` if invalid)."""
    require_finished(spark, prepared)
    transfers_df = TRANSFER_LOG.stored(spark, f"{prepared}/transfers").records
    cards_df = CARD_LOG.stored(spark, f"{prepared}/cards").records
    return (
        transfers_df.selectExpr(
            "'transfers' AS log_name", "split", "amount", "event_time"
        )
        .union(
            cards_df.selectExpr(
                "'cards'",
                "IF(reason IS NULL, 'all', 'rejected')",
                "amount",
                "event_time",
            )
        )
        .groupBy("log_name", "split")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                amount_sum=AMOUNT_SUM,
                first_time="min(event_time)",
                last_time="max(event_time)",
            )
        )
    )
