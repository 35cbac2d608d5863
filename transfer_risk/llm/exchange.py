"""Exchange clustering: assign units, such as words, to the classes that best predict each other.

The objective is the likelihood of Brown et al.'s class bigram model (1992). Each task runs Kneser and Ney's
exchange algorithm on its partition of the units, and exact counts are recomputed after every round, as in
Uszkoreit and Brants, "Distributed word clustering" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from transfer_risk.llm.corpus import with_columns
from transfer_risk.llm.words import map_records

# Each unit's preceding and following units with their counts, as packed arrays of NEIGHBOUR_DTYPE.
CONTEXT_SCHEMA = "unit int, before binary, after binary"
NEIGHBOUR_DTYPE = np.dtype([("unit", "<i4"), ("count", "<i8")])

FAN_IN = 64

# Reassigning all units at once could oscillate forever, so each round updates only a subset.
ROUNDS_PER_SWEEP = 2


def count_contexts(unit_ids: np.ndarray, num_units: int) -> pa.RecordBatch:
    """Count the neighbours in a circular sequence of unit IDs, returning a batch with ``CONTEXT_SCHEMA``."""

    def count_and_pack(neighbour_ids: np.ndarray) -> pa.Array:
        keys, counts = np.unique(
            unit_ids * num_units + neighbour_ids, return_counts=True
        )
        offsets = (
            np.searchsorted(
                keys, np.arange(num_units + 1, dtype=keys.dtype) * num_units
            )
            * NEIGHBOUR_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(_build_neighbours(keys % num_units, counts)),
        ]
        return pa.Array.from_buffers(pa.binary(), num_units, buffers)

    unit_ids = unit_ids.astype(np.min_scalar_type(num_units * num_units))
    context_columns = {
        "before": count_and_pack(np.roll(unit_ids, 1)),
        "after": count_and_pack(np.roll(unit_ids, -1)),
    }
    batch = pa.record_batch(
        {"unit": np.arange(num_units, dtype=np.int32), **context_columns}
    )
    return batch.filter(np.bincount(unit_ids, minlength=num_units) > 0)


def aggregate_contexts(
    partial_df: DataFrame, num_units: int, num_salts: int
) -> DataFrame:
    """Tree-aggregate partial counts into one row per unit, starting with ``num_salts`` salt buckets per unit."""

    def sum_contexts(rows: Iterator[dict]) -> Iterator[dict]:
        for (unit, salt), group in groupby(rows, itemgetter("unit", "lane")):
            totals = {
                "before": np.zeros(num_units, np.int64),
                "after": np.zeros(num_units, np.int64),
            }
            for row in group:
                for side, total in totals.items():
                    neighbours = np.frombuffer(row[side], NEIGHBOUR_DTYPE)
                    total[neighbours["unit"]] += neighbours["count"]
            yield {"unit": unit, "lane": salt} | {
                side: _pack_counts(total) for side, total in totals.items()
            }

    contexts = partial_df.withColumn("lane", spark_partition_id())
    while True:
        salted_df = with_columns(contexts, lane=f"lane % {num_salts}").repartition(
            "unit", "lane"
        )
        contexts = map_records(
            salted_df.sortWithinPartitions("unit", "lane"),
            sum_contexts,
            f"{CONTEXT_SCHEMA}, lane int",
        )
        if num_salts == 1:
            return contexts.drop("lane")
        num_salts = math.ceil(num_salts / FAN_IN)


def cluster_units(
    contexts: DataFrame, num_units: int, num_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units from materialized ``contexts``, returning each unit's class and the class pair counts.

    Iterates until a sweep over all units gains at most ``tolerance`` nats per token. The objective is
    bounded by the logarithm of the number of classes, so the loop terminates without an iteration limit.
    """
    assignment = np.arange(num_units, dtype=np.int32) % num_classes
    best = assignment, _count_class_pairs(contexts, assignment, num_classes)
    while True:
        previous_score = mutual_information(best[1])
        for round_index in range(ROUNDS_PER_SWEEP):
            assignment = _reassign_units(
                contexts.filter(
                    f"pmod(hash(unit), {ROUNDS_PER_SWEEP}) = {round_index}"
                ),
                *best,
            )
            candidate = assignment, _count_class_pairs(
                contexts, assignment, num_classes
            )
            best = max(best, candidate, key=lambda state: mutual_information(state[1]))
        if mutual_information(best[1]) - previous_score <= tolerance:
            return best


def mutual_information(pair_counts: np.ndarray) -> float:
    """Return the mutual information of adjacent classes in nats: the class-dependent term of the log likelihood."""
    total = pair_counts.sum()
    return float(
        (
            _x_log_x(pair_counts).sum()
            - 2 * _x_log_x(pair_counts.sum(axis=1)).sum()
            + _x_log_x(total)
        )
        / max(total, 1)
    )


def insertion_gains(
    pair_counts: np.ndarray, before: np.ndarray, after: np.ndarray, self_loops: int
) -> np.ndarray:
    """Return the change in log likelihood from adding a unit to each class. ``pair_counts`` must exclude the unit.

    ``before`` and ``after`` count its neighbours by class, excluding the ``self_loops`` where it follows itself.
    """
    baseline = _x_log_x(pair_counts)
    diag = pair_counts.diagonal()
    class_totals = pair_counts.sum(axis=1) + before
    row_gain = (_x_log_x(pair_counts + after) - baseline).sum(axis=1)
    column_gain = (_x_log_x(pair_counts + before[:, None]) - baseline).sum(axis=0)
    diag_correction = (
        _x_log_x(diag + before + after + self_loops)
        - _x_log_x(diag + before)
        - _x_log_x(diag + after)
        + baseline.diagonal()
    )
    return (
        row_gain
        + column_gain
        + diag_correction
        - 2
        * (_x_log_x(class_totals + after.sum() + self_loops) - _x_log_x(class_totals))
    )


def _reassign_units(
    contexts: DataFrame, assignment: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Reassign each given unit to its best class. Tasks see their own updates immediately and others' next round."""

    def reassign_partition(rows: Iterator[dict]) -> Iterator[dict]:
        local_assignment = assignment.copy()
        local_counts = pair_counts.copy()
        sentinel_class = len(pair_counts)
        for row in rows:
            old_class, local_assignment[row["unit"]] = (
                local_assignment[row["unit"]],
                sentinel_class,
            )
            before, after = (
                _count_neighbours_by_class(
                    row[side], local_assignment, sentinel_class + 1
                )
                for side in ("before", "after")
            )
            neighbour_counts = (
                before[:sentinel_class],
                after[:sentinel_class],
                after[sentinel_class],
            )
            _update_pair_counts(local_counts, old_class, -1, *neighbour_counts)
            gains = insertion_gains(local_counts, *neighbour_counts)
            local_assignment[row["unit"]] = new_class = (
                gains.argmax() if gains.max() > gains[old_class] else old_class
            )
            _update_pair_counts(local_counts, new_class, 1, *neighbour_counts)
            if new_class != old_class:
                yield {"unit": row["unit"], "class": new_class}

    updates = map_records(contexts, reassign_partition, "unit int, class int").toArrow()
    new_assignment = assignment.copy()
    new_assignment[updates["unit"].to_numpy()] = updates["class"].to_numpy()
    return new_assignment


def _count_class_pairs(
    contexts: DataFrame, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    """Count class bigrams. Each task emits one row per class it sees, so at most one row per unit is collected."""

    def count_partition_pairs(rows: Iterator[dict]) -> Iterator[dict]:
        pair_counts = np.zeros((num_classes, num_classes))
        for row in rows:
            pair_counts[assignment[row["unit"]]] += _count_neighbours_by_class(
                row["after"], assignment, num_classes
            )
        yield from (
            {"first": first_class, "counts": counts.tobytes()}
            for first_class, counts in enumerate(pair_counts)
            if counts.any()
        )

    total = np.zeros((num_classes, num_classes))
    for first_class, counts in map_records(
        contexts.select("unit", "after"),
        count_partition_pairs,
        "first int, counts binary",
    ).collect():
        total[first_class] += np.frombuffer(counts)
    return total


def _update_pair_counts(
    pair_counts: np.ndarray,
    class_id: int,
    sign: int,
    before: np.ndarray,
    after: np.ndarray,
    self_loops: int,
) -> None:
    pair_counts[:, class_id] += sign * before
    pair_counts[class_id] += sign * after
    pair_counts[class_id, class_id] += sign * self_loops


def _count_neighbours_by_class(
    packed: bytes, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    neighbours = np.frombuffer(packed, NEIGHBOUR_DTYPE)
    return np.bincount(assignment[neighbours["unit"]], neighbours["count"], num_classes)


def _pack_counts(counts: np.ndarray) -> bytes:
    nonzero_ids = np.flatnonzero(counts > 0)
    return _build_neighbours(nonzero_ids, counts[nonzero_ids]).tobytes()


def _build_neighbours(unit_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    neighbours = np.empty(len(unit_ids), NEIGHBOUR_DTYPE)
    neighbours["unit"], neighbours["count"] = unit_ids, counts
    return neighbours


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
