"""Transfer version history with validity intervals, for reproducing past training sets and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.functions.calendar import timestamp_literal
from transfer_risk.maintenance.corrections import (
    with_correction_columns,
    apply_corrections,
    get_latest_corrections,
)
from transfer_risk.operators.running import (
    agg_following,
    agg_preceding,
    with_running_aggregates,
)
from transfer_risk.operators.slicing import Slicing
from transfer_risk.sources.batch_tables import AppendTable
from transfer_risk.sources.tables import TRANSFER_COLUMNS, TRANSFER_CORRECTIONS_SCHEMA


class TransferVersions:
    """Stores each version once. Version numbers and intervals are derived on read, so late corrections need no rewrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, TRANSFER_CORRECTIONS_SCHEMA, bucket_by=["transfer_id"]
        )

    def create(self, transfers: DataFrame) -> None:
        """Store the original transfer log. Subsequent calls are no-ops."""
        self.table.append(with_correction_columns(transfers), "original")

    def apply(self, corrections: DataFrame, batch_id: str) -> None:
        """Append corrections that are not yet stored. They may be out of order or duplicated, within or across batches."""
        stored = self.table.read_for(corrections).filter("correction_id IS NOT NULL")
        new_corrections = corrections.dropDuplicates(["correction_id"]).join(
            stored, "correction_id", "left_anti"
        )
        self.table.append(new_corrections, batch_id)

    def history(self) -> DataFrame:
        """Return each transfer's versions, numbered from 1: the original, undated corrections, then the rest in issue order."""
        versions = self.table.read().selectExpr(
            "*",
            "correction_id IS NOT NULL AS is_correction",
            "corrected_at IS NOT NULL AS is_dated",
        )
        version_order = ["is_correction", "is_dated", "corrected_at", "correction_id"]
        slicing = Slicing.plan(versions, ["transfer_id"], version_order)
        windowed = with_running_aggregates(
            versions,
            slicing,
            earlier=agg_preceding("sum", "1"),
            next=agg_following("nearest", "struct(corrected_at)"),
        )
        return windowed.selectExpr(
            "transfer_id",
            "int(earlier) + 1 AS version_no",
            "correction_id",
            "corrected_at AS known_from",
            "next.corrected_at AS known_to",
            "next IS NULL AS is_latest",
            "is_void IS TRUE AS is_void",
            *TRANSFER_COLUMNS[1:],
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the log with corrections issued at or before ``timestamp`` applied. Undated corrections always apply."""
        versions = self.table.read()
        corrections = versions.filter(
            f"correction_id IS NOT NULL AND (corrected_at > {timestamp_literal(timestamp)}) IS NOT TRUE"
        )
        return apply_corrections(
            versions.filter("correction_id IS NULL"),
            get_latest_corrections(corrections),
        )
