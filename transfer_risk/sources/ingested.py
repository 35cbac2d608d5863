"""Storage for parsed exports. Accepted and quarantined records are written as two partitions in a single pass."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from transfer_risk.functions.calendar import split_expr
from transfer_risk.functions.values import aliased_columns
from transfer_risk.settings import Periods
from transfer_risk.sources.csv_exports import (
    CARD_EXPORT,
    NUMBER,
    TRANSFER_EXPORT,
    Export,
    reparse_rejected,
    parse_lines,
    read_lines,
)
from transfer_risk.sources.versions import VersionedOutput

TRANSFER_RECORDS_SCHEMA = f"{TRANSFER_EXPORT.schema}, outcome string, split string"
CARD_RECORDS_SCHEMA = f"{CARD_EXPORT.schema}, outcome string"

_QUARANTINED = "outcome = 'quarantined'"


class IngestedLog(NamedTuple):
    """One row per export record, with an ``outcome`` of accepted, quarantined, or recovered (by a replay)."""

    records: DataFrame

    def accepted(self) -> DataFrame:
        return self.records.filter(f"NOT {_QUARANTINED}").drop(
            "outcome", "reason", "line_text", "header", "extras"
        )

    def quarantined(self) -> DataFrame:
        return self.records.filter(_QUARANTINED).select(
            "file_name", "file_line", "reason", "line_text"
        )

    def widened(self) -> DataFrame:
        """Return the ``accepted`` records with a column added for each all-numeric extra field, in name order."""
        numeric_extras_df = (
            self.records.selectExpr("inline(extras)")
            .groupBy("name")
            .agg(*aliased_columns(is_numeric=f"every({NUMBER.fits('value')})"))
            .filter("is_numeric")
        )
        used_names = {name.lower() for name in self.records.columns}
        extra_columns = []
        for name in sorted(row.name for row in numeric_extras_df.collect()):
            value = get(F.filter("extras", lambda extra: extra["name"] == name), 0)[
                "value"
            ]
            alias = name
            while alias.lower() in used_names:
                alias = f"extra_{alias}"
            used_names.add(alias.lower())
            extra_columns.append(value.cast("double").alias(alias))
        return IngestedLog(self.records.select("*", *extra_columns)).accepted()


@dataclass(frozen=True)
class LogFormat:
    """Parsing and storage settings for the transfer or card log. With ``periods``, rows also get a dataset split."""

    export: Export
    schema: str
    periods: Periods | None = None

    def labelled(
        self, parsed_df: DataFrame, success_outcome: str = "accepted"
    ) -> DataFrame:
        """Add ``outcome`` and, if ``periods`` is set, ``split``, which is ``rejected`` for quarantined records."""
        split_columns = (
            [f"IF(reason IS NULL, {split_expr(self.periods)}, 'rejected') AS split"]
            if self.periods
            else []
        )
        return parsed_df.selectExpr(
            "*",
            f"IF(reason IS NULL, '{success_outcome}', 'quarantined') AS outcome",
            *split_columns,
        )

    def ingest(
        self,
        spark: SparkSession,
        source_path: str,
        log_dir: str,
        iso_times: bool = False,
    ) -> IngestedLog:
        """Parse the files at ``source_path`` and write the records to a new directory, ``log_dir``."""
        self._write(
            self.labelled(
                parse_lines(read_lines(spark.read, source_path), self.export, iso_times)
            ),
            log_dir,
        )
        return self.stored(spark, log_dir)

    def replay(self, spark: SparkSession, log_dir: str, iso_times: bool) -> IngestedLog:
        """Reprocess a stored log's quarantined records without rereading the exports or rewriting accepted rows.

        The result replaces the previous quarantine only once it is committed, so an interrupted replay has
        no effect. Repeating a replay with the same parsing rules is a no-op.
        """
        replays = VersionedOutput(spark, f"{log_dir}/_replays")
        rules_label = "iso-times" if iso_times else "plain-times"
        if (
            not (latest_replay := replays.latest())
            or latest_replay.label != rules_label
        ):
            records_df = self.stored(spark, log_dir).records
            reparsed_df = self.labelled(
                reparse_rejected(
                    records_df.filter(_QUARANTINED), self.export, iso_times
                ),
                "recovered",
            )
            with replays.writing(rules_label) as version:
                self._write(
                    reparsed_df.unionByName(records_df.filter("outcome = 'recovered'")),
                    version.path,
                )
        return self.stored(spark, log_dir)

    def stored(self, spark: SparkSession, log_dir: str) -> IngestedLog:
        records_df = spark.read.schema(self.schema).parquet(log_dir)
        if latest_replay := VersionedOutput(spark, f"{log_dir}/_replays").latest():
            replayed_df = spark.read.schema(self.schema).parquet(latest_replay.path)
            records_df = records_df.filter(f"NOT {_QUARANTINED}").unionByName(
                replayed_df
            )
        return IngestedLog(records_df)

    def _write(self, records_df: DataFrame, output_dir: str) -> None:
        records_df.write.partitionBy(
            "outcome", *(["split"] if self.periods else [])
        ).parquet(output_dir)


TRANSFER_LOG = LogFormat(TRANSFER_EXPORT, TRANSFER_RECORDS_SCHEMA, Periods())
CARD_LOG = LogFormat(CARD_EXPORT, CARD_RECORDS_SCHEMA)


def ingest_transfers(
    spark: SparkSession,
    source_path: str,
    log_dir: str,
    periods: Periods = Periods(),
    iso_times: bool = False,
) -> IngestedLog:
    return replace(TRANSFER_LOG, periods=periods).ingest(
        spark, source_path, log_dir, iso_times
    )


def ingest_cards(
    spark: SparkSession, source_path: str, log_dir: str, iso_times: bool = False
) -> IngestedLog:
    return CARD_LOG.ingest(spark, source_path, log_dir, iso_times)
