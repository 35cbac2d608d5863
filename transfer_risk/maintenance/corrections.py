"""Apply late-arriving corrections to the transfer log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from transfer_risk.functions.calendar import DAY, time_bucket
from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.sizes import is_small
from transfer_risk.sources.batch_tables import KeyedTable
from transfer_risk.sources.scratch import materialize
from transfer_risk.sources.tables import TRANSFER_COLUMNS, TRANSFER_CORRECTIONS_SCHEMA

# Nulls sort first in a struct, so a correction without a timestamp is treated as the oldest.
_RECENCY = "struct(corrected_at, correction_id)"

# Bitmap size for ``split_by_correction_bitmap``, in 64-bit words: a few megabytes regardless of the correction count.
BITMAP_WORDS = 1 << 18


def with_correction_columns(transfers: DataFrame) -> DataFrame:
    """Add default correction columns so that transfers and corrections can share one table."""
    return transfers.selectExpr(
        "*",
        "bigint(NULL) AS correction_id",
        "timestamp(NULL) AS corrected_at",
        "false AS is_void",
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return each transfer's latest correction by ``corrected_at``, breaking ties by highest ``correction_id``."""
    latest_expr = f"max_by(struct({', '.join(corrections.columns)}), {_RECENCY})"
    return (
        corrections.groupBy("transfer_id")
        .agg(*aliased_columns(winner=latest_expr))
        .selectExpr("winner.*")
    )


def drop_superseded_corrections(
    latest_corrections: DataFrame, applied: DataFrame, again: bool = False
) -> DataFrame:
    """Keep corrections newer than their transfer's ``applied`` one. If ``again`` is set, keep the applied one too."""
    candidates = latest_corrections.join(
        applied.selectExpr("transfer_id", f"{_RECENCY} AS applied"),
        "transfer_id",
        "left",
    )
    return candidates.filter(
        f"applied IS NULL OR applied {'<=' if again else '<'} {_RECENCY}"
    ).drop("applied")


def apply_corrections(transfers: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Return the log with transfers replaced, inserted or voided by the output of ``get_latest_corrections``."""
    upserts = latest_corrections.filter("is_void IS NOT TRUE").selectExpr(
        *TRANSFER_COLUMNS
    )
    return (
        transfers.join(latest_corrections, "transfer_id", "left_anti")
        .selectExpr(*TRANSFER_COLUMNS)
        .union(upserts)
    )


def split_by_correction_bitmap(
    transfers: DataFrame, latest_corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the log, without shuffling it, into definitely uncorrected and possibly corrected transfers.

    Each correction sets one bit in a broadcast bitmap (a single-hash Bloom filter), so only the second
    DataFrame needs an exact join.
    """
    if is_small(transfers):
        return transfers.limit(0), transfers
    id_hash = "xxhash64(bigint(transfer_id))"
    word_index = f"pmod({id_hash}, {BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int(shiftrightunsigned({id_hash}, 58)))"
    bitmap = materialize(
        latest_corrections.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({bit_mask})")
        )
    )
    joined_df = transfers.selectExpr("*", f"{word_index} AS _word").join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = expr(f"(coalesce(_bits, 0) & {bit_mask}) <> 0")
    return joined_df.filter(~is_set).select(transfers.columns), materialize(
        joined_df.filter(is_set).select(transfers.columns)
    )


def fraud_label_delay(transfers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the distribution of whole days from transfer to fraud report, for fraud the original log missed.

    A transfer is included if its latest correction labels it as fraud and the log did not. The delay is
    measured to the first correction with that label. ``cumulative_share`` shows how long labels must mature
    before they are reliable for training. A report dated before its transfer, for example when the transfer
    time was also corrected, has a delay of 0 because the label was already known at event time.
    """
    fraud_condition = "is_fraud = 1 AND is_void IS NOT TRUE"
    first_reports = (
        corrections.filter(fraud_condition)
        .groupBy("transfer_id")
        .agg(*aliased_columns(reported="min(corrected_at)"))
    )
    delay = time_bucket(
        "greatest(unix_micros(reported) - unix_micros(event_time), 0)", DAY
    )
    # The unpartitioned window processes only one row per day of delay.
    return (
        get_latest_corrections(corrections)
        .filter(f"{fraud_condition} AND event_time IS NOT NULL")
        .join(transfers.filter("is_fraud = 1"), "transfer_id", "left_anti")
        .join(first_reports.filter("reported IS NOT NULL"), "transfer_id")
        .groupBy(*aliased_columns(delay_days=delay))
        .agg(*aliased_columns(transfer_count="count(*)"))
        .selectExpr(
            "*",
            "sum(transfer_count) OVER (ORDER BY delay_days) / sum(transfer_count) OVER () AS cumulative_share",
        )
    )


class TransferLog:
    """A stored transfer log that merges corrections idempotently, regardless of arrival order or batching.

    Corrected rows keep their correction metadata and voided rows remain as tombstones, so a late-arriving
    older correction cannot overwrite either.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, TRANSFER_CORRECTIONS_SCHEMA, ["transfer_id"]
        )

    def create(self, transfers: DataFrame) -> None:
        """Store the uncorrected log. This does nothing if the table already has rows."""
        if not self.table.layers():
            self.table.upsert(with_correction_columns(transfers), "original")

    def merge(self, corrections: DataFrame, batch_id: str) -> None:
        """Upsert the corrections that are newer than those already applied. Only these rows are written."""
        applied = self.table.read_for(corrections).filter("correction_id IS NOT NULL")
        self.table.upsert(
            drop_superseded_corrections(get_latest_corrections(corrections), applied),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current transfers, each with the ``correction_id`` that last updated it, if any."""
        return (
            self.table.read()
            .filter("is_void IS NOT TRUE")
            .selectExpr(*TRANSFER_COLUMNS, "correction_id")
        )
