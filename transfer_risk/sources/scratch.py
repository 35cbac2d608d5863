"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there, never to an executor's own disk, so that losing an executor
costs only the tasks it was running.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps

from pyspark.sql import DataFrame, Observation, SparkSession

from transfer_risk.functions.values import aliased_columns
from transfer_risk.sources.files import resolve_hadoop_path, store

_current_scope: ContextVar[ExitStack | None] = ContextVar("intermediates", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    The files are deleted when the enclosing ``intermediates`` block exits, or at application exit if there is none.
    """
    scratch_path = new_scratch_path(rows.sparkSession, "intermediate")
    materialized_df = store(rows, scratch_path)
    fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, scratch_path)
    if scope := _current_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def intermediates() -> Iterator[None]:
    """Open a scope that, on exit, deletes the files ``materialize`` wrote inside it."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def stored_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to materialize its result and then delete its intermediate files."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with intermediates():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[float, ...]]:
    """Materialize ``rows`` and return the result followed by the SQL aggregate values, computed in the same pass."""
    observation = Observation()
    metric_exprs = {f"measure_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    materialized_df = materialize(
        rows.observe(observation, *aliased_columns(**metric_exprs))
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] for name in metric_exprs)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="transfer-risk-", ignore_cleanup_errors=True
    )
