"""Versioned outputs that are replaced atomically.

Each write goes to a new numbered directory and is committed by adding a marker file. Readers use
the latest committed version, so an interrupted job leaves the previous output in place.
Nothing is deleted: a superseded version may still have readers, so cleanup is left to the storage
retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from transfer_risk.sources.files import exists, list_names, store, write_json

FINISHED_MARKER = "_FINISHED"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)(?:-([\w.-]+))?")


class UnfinishedOutputError(RuntimeError):
    """Raised when a required output is missing or only partially written."""


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedOutput:
    """Manages the versions of one output. Supports concurrent readers, but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._finished: set[Version] = set()

    def finished(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        pending_versions = self._started() - self._finished
        self._finished.update(
            [
                version
                for version in pending_versions
                if is_finished(self.spark, version.path)
            ]
        )
        return sorted(self._finished)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.finished(), default=None)

    @contextmanager
    def writing(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        dir_name = f"v{next_number:06d}-{label}" if label else f"v{next_number:06d}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"the label {label!r} may hold only letters, digits, '_', '.' and '-'"
            )
        version = Version(next_number, label, f"{self.path}/{dir_name}")
        yield version
        write_json(
            self.spark, f"{version.path}/{FINISHED_MARKER}", {"version": next_number}
        )

    def _started(self) -> set[Version]:
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.path)),
        )
        return {
            Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
            for match in matches
        }


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def require_finished(spark: SparkSession, folder: str) -> None:
    if not is_finished(spark, folder):
        raise UnfinishedOutputError(
            f"{folder} is missing or was not written to the end"
        )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``path`` and return a DataFrame that reads it back."""
    with VersionedOutput(rows.sparkSession, path).writing() as version:
        return store(rows, version.path)
