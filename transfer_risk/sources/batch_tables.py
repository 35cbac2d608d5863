"""Incrementally updated Parquet tables with atomic, idempotent batch writes.

Each batch writes only its own rows to a new directory and is committed once a small manifest lists it, so
its cost does not grow with the number of earlier batches. A job that updates several tables should read each
one ``without`` the current batch; if it fails between writes, a retry computes the same rows and
writes only what is missing. Concurrent readers are supported, but only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transfer_risk.functions.values import aliased_columns
from transfer_risk.operators.joins import prefilter_for_join, union_by_name
from transfer_risk.operators.sizes import estimated_bytes
from transfer_risk.session import records_to_df
from transfer_risk.sources.files import (
    exists,
    list_names,
    write_json_atomically,
    read_json,
)

COMPACTED = "_compacted"
COMPACT_EVERY = 16
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 14
CHANGE_METADATA_SCHEMA = "_removed boolean, _version int"


class Layer(NamedTuple):
    number: int
    label: str
    folder: str
    buckets: int


class BatchTable(ABC):
    """Base class for batch tables. Compaction runs before a write once ``compact_every`` batches have accumulated.

    Compaction is tiered: layers merge like carries in a binary counter, so both the number of active layers and
    write amplification are logarithmic in the number of batches. Compacted layers are hash-bucketed
    on ``bucket_by``, so a small batch reads only the buckets it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int = COMPACT_EVERY,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.compact_every = compact_every
        self.bucket_by = list(bucket_by)
        self._known_layers: list[Layer] = []

    def layers(self) -> list[Layer]:
        """Return active layers, oldest first. Manifest numbers are contiguous, so binary search finds the latest."""
        active_layers = self._known_layers
        latest_version = cached_version = (
            active_layers[-1].number if active_layers else 0
        )
        step = 1
        while exists(self.spark, self._manifest(latest_version + step)):
            latest_version, step = latest_version + step, 2 * step
        while step := step // 2:
            latest_version += step * exists(
                self.spark, self._manifest(latest_version + step)
            )
        if latest_version > cached_version:
            active_layers = self._known_layers = [
                Layer(*layer)
                for layer in read_json(self.spark, self._manifest(latest_version))
            ]
        return active_layers

    def has(self, batch_id: str) -> bool:
        return self._layer_of(batch_id) is not None

    def batches(self) -> list[str]:
        """Return the IDs of all committed batches, oldest first."""
        names = {
            *list_names(self.spark, f"{self.path}/folded"),
            *(layer.label for layer in self._recent()),
        }
        return sorted(
            (name for name in names if not name.startswith(".")), key=self._layer_of
        )

    def read(self, without: str | None = None) -> DataFrame:
        return self._combine(
            [layer for layer in self.layers() if layer.label != without]
        )

    def read_for(self, rows: DataFrame, without: str | None = None) -> DataFrame:
        """Read a superset of the records matching ``rows`` on ``bucket_by``, pruning all other buckets."""
        layers = [layer for layer in self.layers() if layer.label != without]
        bucket_ids = None
        if (max_buckets := max((layer.buckets for layer in layers), default=1)) > 1:
            bucket_ids = [
                row[0]
                for row in rows.selectExpr(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        return prefilter_for_join(
            self._combine(layers, bucket_ids), rows, self.bucket_by
        )

    @abstractmethod
    def _combine(
        self, layers: Sequence[Layer], buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Merge ``layers`` into a table snapshot."""

    def _folded(self, layers: Sequence[Layer]) -> DataFrame:
        """Return the rows of the compacted layer that replaces ``layers``."""
        return self._combine(layers)

    def _recent(self) -> list[Layer]:
        """Return the layers written since the last compaction, which always include the latest batch."""
        return [layer for layer in self.layers() if layer.label != COMPACTED]

    def _layer_of(self, batch_id: str) -> Layer | None:
        if not re.fullmatch(r"[^\W_][\w.-]*", batch_id):
            raise ValueError(
                f"the label {batch_id!r} may hold only letters and digits, and then '_', '.' and '-'"
            )
        active_layer = next(
            (layer for layer in self.layers() if layer.label == batch_id), None
        )
        if active_layer is None and exists(
            self.spark, metadata_path := f"{self.path}/folded/{batch_id}"
        ):
            return Layer(*read_json(self.spark, metadata_path))
        return active_layer

    def _scan(
        self,
        layers: Sequence[Layer],
        buckets: Collection[int] | None = None,
        marks: str = "",
    ) -> DataFrame:
        paths = []
        for layer in layers:
            if layer.buckets == 1 or buckets is None:
                paths.append(f"{self.path}/{layer.folder}")
            else:
                bucket_paths = {
                    f"{self.path}/{layer.folder}/bucket={bucket % layer.buckets}"
                    for bucket in buckets
                }
                paths += [path for path in bucket_paths if exists(self.spark, path)]
        schema = f"{self.schema}, {marks}" if marks else self.schema
        if not paths:
            return records_to_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _due_for_folding(self) -> list[Layer]:
        """Select layers to compact, if due: recent batches, plus older layers spanning no more versions than all newer ones."""
        layers = self.layers()
        recent_layers = self._recent()
        if len(recent_layers) < self.compact_every:
            return []
        start_versions = [0, *(layer.number for layer in layers)]
        first_idx = len(layers) - len(recent_layers)
        next_version = self._next_number()
        while (
            first_idx
            and start_versions[first_idx] - start_versions[first_idx - 1]
            <= next_version - start_versions[first_idx]
        ):
            first_idx -= 1
        return layers[first_idx:]

    def _fold_if_due(self) -> None:
        """Compact eligible layers into one. Bucket counts are powers of two, so finer buckets nest in coarser ones."""
        if not (layers := self._due_for_folding()):
            return
        for layer in self._recent():
            if not exists(
                self.spark, metadata_path := f"{self.path}/folded/{layer.label}"
            ):
                write_json_atomically(self.spark, metadata_path, layer)
        buckets = (
            1 << (estimated_bytes(self._scan(layers)) // BUCKET_BYTES).bit_length()
            if self.bucket_by
            else 1
        )
        self._commit(self._folded(layers), COMPACTED, layers, min(buckets, MAX_BUCKETS))

    def _commit(
        self,
        rows: DataFrame,
        label: str,
        replaced_layers: Sequence[Layer] = (),
        buckets: int = 1,
    ) -> None:
        version = self._next_number()
        new_layer = Layer(
            version, label, f"v{version:06d}-{uuid.uuid4().hex[:8]}-{label}", buckets
        )
        writer = rows.write
        if buckets > 1:
            writer = (
                rows.selectExpr("*", self._bucket(buckets))
                .repartition("bucket")
                .write.partitionBy("bucket")
            )
        writer.parquet(f"{self.path}/{new_layer.folder}")
        retained_layers = [
            layer for layer in self.layers() if layer not in replaced_layers
        ]
        write_json_atomically(
            self.spark, self._manifest(version), [*retained_layers, new_layer]
        )

    def _next_number(self) -> int:
        return max((layer.number for layer in self.layers()), default=0) + 1

    def _bucket(self, buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.bucket_by)}), {buckets}) AS bucket"

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version}.json"


class AppendTable(BatchTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Append ``rows`` unless the batch is already committed, and return the stored batch."""
        if not self.has(batch_id):
            self._fold_if_due()
            self._commit(rows.selectExpr(*self.columns), batch_id)
        return self._scan([self._layer_of(batch_id)])

    def append_unseen(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Append and return the distinct rows not already in the table. Rows must not contain nulls."""
        existing_df = (
            self.read_for(rows, without=batch_id)
            if self.bucket_by
            else self.read(without=batch_id)
        )
        seen_df = existing_df.selectExpr("*", "true AS _seen")
        # Unlike an anti-join, groupBy deduplicates map-side before the shuffle.
        grouped_df = (
            union_by_name([rows.selectExpr(*self.columns), seen_df])
            .groupBy(*self.columns)
            .agg(*aliased_columns(_seen="max(_seen)"))
        )
        return self.append(grouped_df.filter("_seen IS NULL"), batch_id)

    def _combine(
        self, layers: Sequence[Layer], buckets: Collection[int] | None = None
    ) -> DataFrame:
        return self._scan(layers, buckets)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per non-null key. Reads apply later changes to a base layer.

    The table is bucketed by its first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, path, schema, compact_every, bucket_by=keys[:1])
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, batch_id: str, remove_where: str = "false"
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and delete the keys of rows matching ``remove_where``."""
        if not self.has(batch_id):
            self._fold_if_due()
            metadata_exprs = [
                f"({remove_where}) IS TRUE AS _removed",
                f"{self._next_number()} AS _version",
            ]
            self._commit(rows.selectExpr(*self.columns, *metadata_exprs), batch_id)

    def _combine(
        self, layers: Sequence[Layer], buckets: Collection[int] | None = None
    ) -> DataFrame:
        base_df = self._scan(layers[:1], buckets, "_removed boolean").filter(
            "NOT _removed"
        )
        if len(layers) <= 1:
            return base_df.selectExpr(*self.columns)

        changes_df = self._scan(layers[1:], buckets, CHANGE_METADATA_SCHEMA)
        latest_df = self._newest(changes_df) if len(layers) > 2 else changes_df
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.selectExpr(*self.columns).union(
            latest_df.filter("NOT _removed").selectExpr(*self.columns)
        )

    def _folded(self, layers: Sequence[Layer]) -> DataFrame:
        """Return the compacted rows, retaining tombstones while an older layer may still contain their keys."""
        if layers[0] == self.layers()[0]:
            return self._combine(layers).selectExpr("*", "false AS _removed")
        return self._newest(self._scan(layers, marks=CHANGE_METADATA_SCHEMA))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
        return (
            changes_df.selectExpr("*", f"{row_number_expr} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )


def require_tables_in_sync(tables: Sequence[BatchTable], batch_id: str) -> None:
    """Raise if a batch other than ``batch_id`` has been committed to only some of the tables."""
    latest_batches = {
        layer.label for table in tables for layer in table.layers()[-1:]
    } - {batch_id, COMPACTED}
    if incomplete_batches := sorted(
        name for name in latest_batches if not all(table.has(name) for table in tables)
    ):
        raise RuntimeError(
            f"run {', '.join(incomplete_batches)} again before {batch_id}: it stopped between two writes"
        )
