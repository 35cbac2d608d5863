"""Size estimation used to choose between small-data and scalable query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.sources.scratch import materialize

SMALL_BYTES_SETTING = "spark.transferRisk.smallBytes"
DEFAULT_SMALL_BYTES = 5 << 20

# Target compressed input size per partition; rows take about 10x as much in task memory.
PARTITION_BYTES = 8 << 20
MAX_PARTITIONS = 1 << 15


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast or recompute cheaply.

    Uses the optimizer statistics that Spark uses for join selection. These are derived from input file
    sizes and do not trigger a job. Inputs of unknown size are treated as large.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES))
    )
    return estimated_bytes(df) < threshold_bytes


def estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the shuffle partition count needed to keep partition size bounded as ``df`` grows.

    ``spark.sql.shuffle.partitions`` is both the minimum and the fallback for implausibly large estimates.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    required = estimated_bytes(df) // PARTITION_BYTES
    return required if configured < required <= MAX_PARTITIONS else configured


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for cheap reuse and a known size, unless it is small or already materialized."""
    return df if is_small(df) or _is_materialized(df) else materialize(df)


def _is_materialized(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"
