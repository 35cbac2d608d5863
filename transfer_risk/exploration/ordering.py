"""Chronological exports of the transfer and card logs, for tools that read them sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from transfer_risk.features.history import LOG_ORDER
from transfer_risk.functions.calendar import with_split
from transfer_risk.operators.ranks import with_global_row_number
from transfer_risk.session import run_concurrently
from transfer_risk.settings import Periods
from transfer_risk.sources.files import store
from transfer_risk.sources.versions import VersionedOutput


def sort_transfers(transfers: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Sort transfers by ``LOG_ORDER``, adding a zero-based ``log_position`` and the ``split``."""
    return with_split(
        with_global_row_number(transfers, LOG_ORDER, "log_position"), periods
    )


def sort_cards(cards: DataFrame) -> DataFrame:
    """Sort card transactions by event time and account, with nulls last."""
    # Break ties by partition ID so that a heavily skewed sort key can be split across tasks.
    return cards.orderBy(
        asc_nulls_last("event_time"), asc_nulls_last("user_id"), spark_partition_id()
    )


def export_sorted_logs(
    transfers: DataFrame, cards: DataFrame, path: str, periods: Periods = Periods()
) -> DataFrame:
    """Write both logs so that rows are chronological when read in filename order; return the stored transfers."""
    spark = transfers.sparkSession
    with VersionedOutput(spark, path).writing() as version:
        stored_transfers, _ = run_concurrently(
            spark,
            lambda: store(
                sort_transfers(transfers, periods), f"{version.path}/transfers"
            ),
            lambda: store(sort_cards(cards), f"{version.path}/cards"),
        )
    return stored_transfers
