"""Streaming ingestion of transfer exports from a landing directory into the prepared log."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from transfer_risk.functions.aggregates import AMOUNT_SUM, FRAUD_COUNT
from transfer_risk.functions.values import aliased_columns
from transfer_risk.settings import Periods
from transfer_risk.sources.batch_tables import AppendTable
from transfer_risk.sources.csv_exports import parse_lines, read_lines
from transfer_risk.sources.hidden_files import list_hidden_exports, read_hidden_lines
from transfer_risk.sources.ingested import TRANSFER_LOG, IngestedLog
from transfer_risk.sources.scratch import intermediates
from transfer_risk.streaming.job import StreamingJob


class TransferFileIngest(StreamingJob):
    """Ingests each file in ``landing_dir`` exactly once, regardless of age. Files must be delivered atomically.

    Spark ignores file names that begin with ``_`` or ``.``, so these hidden files are ingested with the next
    micro-batch or the next time the job starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing_dir: str,
        periods: Periods = Periods(),
        iso_times: bool = False,
    ):
        super().__init__(spark, path)
        self.landing = landing_dir
        self.iso_times = iso_times
        self.format = replace(TRANSFER_LOG, periods=periods)
        self.records = AppendTable(spark, f"{path}/records", self.format.schema)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        self._add_hidden_files()
        return super().start(read_lines(self.spark.readStream, self.landing), **trigger)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self._add(batch_df, batch_id)
        self._add_hidden_files()

    def log(self) -> IngestedLog:
        """Return all ingested records, keyed by file name and line because files may arrive out of order."""
        return IngestedLog(self.records.read().drop("line_id"))

    def result(self) -> DataFrame:
        """Return totals per file and split, with quarantined lines counted under the ``rejected`` split."""
        agg_exprs = aliased_columns(
            row_count="count(*)", fraud_count=FRAUD_COUNT, amount_sum=AMOUNT_SUM
        )
        return self.records.read().groupBy("file_name", "split").agg(*agg_exprs)

    def _add_hidden_files(self) -> None:
        for uri in list_hidden_exports(self.spark, self.landing):
            file_name = uri.rpartition("/")[2]
            self._add(
                read_hidden_lines(self.spark, [uri]),
                f"file-{hashlib.sha256(file_name.encode()).hexdigest()}",
            )

    @intermediates()
    def _add(self, lines_df: DataFrame, batch_id: str) -> None:
        if not self.records.has(batch_id):
            self.records.append(
                self.format.labelled(
                    parse_lines(lines_df, self.format.export, self.iso_times)
                ),
                batch_id,
            )
