"""Build a globally sorted index of the captures in many archives using an external merge sort.

Each capture is a CDXJ line, ``url_key timestamp {details}``, so sorting the lines orders them by URL key
and timestamp. Tasks sort bounded runs of lines and split them at shared range boundaries. The runs in each
range are then merged with bounded fan-in, using loser trees that buffer one block per run in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, posexplode, spark_partition_id, split

from transfer_risk.functions.values import aliased_columns
from transfer_risk.llm.corpus import compute_range_offsets, with_columns, with_range_id
from transfer_risk.llm.words import map_records
from transfer_risk.operators.slicing import SLICE, Slicing
from transfer_risk.sources.scratch import materialize, materialize_with_metrics

_BLOCK_SCHEMA = (
    f"{SLICE} int, run bigint, start bigint, needed_after string, lines array<string>"
)


@dataclass(frozen=True)
class ExternalMerge:
    """External merge sort. Each task buffers ``run_lines`` lines to sort and ``fan_in * block_lines`` to merge."""

    run_lines: int = 100_000
    block_lines: int = 256
    fan_in: int = 512

    def form_runs(self, rows: Iterator[dict]) -> Iterator[dict]:
        for run_id, batch in enumerate(
            batched(map(itemgetter(SLICE, "line"), rows), self.run_lines)
        ):
            for range_id, range_rows in groupby(sorted(batch), itemgetter(0)):
                yield from self._blocks(
                    range_id, run_id, map(itemgetter(1), range_rows)
                )

    def merge_runs(self, blocks: Iterator[dict]) -> Iterator[dict]:
        for (range_id, run_id), group in groupby(blocks, itemgetter(SLICE, "run")):
            yield from self._blocks(
                range_id, run_id, merge_sorted_runs(self._open_runs(group))
            )

    def _blocks(
        self, range_id: int, run_id: int, lines: Iterator[str]
    ) -> Iterator[dict]:
        """Split a run into blocks, each tagged with the preceding line. Only the last block is partial or empty."""
        previous_line = None
        for start in count(step=self.block_lines):
            block = list(islice(lines, self.block_lines))
            yield {
                SLICE: range_id,
                "run": run_id,
                "start": start,
                "needed_after": previous_line,
                "lines": block,
            }
            if len(block) < self.block_lines:
                return
            previous_line = block[-1]

    def _open_runs(self, blocks: Iterator[dict]) -> list[Iterator[str]]:
        """Return one reader per run over a shared stream of blocks sorted by their preceding line.

        The merge needs a block right after emitting that line, so whenever a run's buffer is exhausted,
        its next block is at the head of the stream (Knuth's forecasting).
        """
        first_blocks, remaining_blocks = [], iter(())
        for block in blocks:
            if block["needed_after"] is not None:
                remaining_blocks = chain([block], blocks)
                break
            first_blocks.append(block["lines"])

        def read_run(lines: list[str]) -> Iterator[str]:
            yield from lines
            while len(lines) == self.block_lines:
                lines = next(remaining_blocks)["lines"]
                yield from lines

        return [read_run(lines) for lines in first_blocks]


def merge_sorted_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree.

    Each internal node stores the run that lost the comparison at that node. When the winner advances,
    only its path to the root is recomputed, at one comparison per level.
    """
    readers = [iter(run) for run in runs] or [iter(())]
    heads = [next(reader, None) for reader in readers]

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    num_leaves = len(readers)
    losers = [0] * num_leaves
    winners = [*[0] * num_leaves, *range(num_leaves)]
    for node in reversed(range(1, num_leaves)):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(readers[winner], None)
        node = num_leaves + winner
        while node := node // 2:
            winner, losers[node] = compare_runs(winner, losers[node])


def sort_lines(lines: DataFrame, merge: ExternalMerge = ExternalMerge()) -> DataFrame:
    """Assign each ``line`` its zero-based ``position`` in the global sort order."""
    lines = materialize(lines)
    ranges = Slicing.plan(lines, [], ["line"])
    ranged_df = with_range_id(ranges, lines)
    blocks, max_task_id, max_run_id = materialize_with_metrics(
        map_records(ranged_df, merge.form_runs, _BLOCK_SCHEMA).withColumn(
            "task", spark_partition_id()
        ),
        "coalesce(max(task), 0)",
        "coalesce(max(run), 0)",
    )
    blocks = with_columns(blocks, run=f"task * {max_run_id + 1}L + run")
    num_runs = (max_task_id + 1) * (max_run_id + 1)
    while num_runs > 1:
        merge_groups = with_columns(blocks, run=f"run DIV {merge.fan_in}").repartition(
            SLICE, "run"
        )
        sorted_blocks = merge_groups.sortWithinPartitions(
            SLICE, "run", "needed_after", "start"
        )
        blocks = map_records(sorted_blocks, merge.merge_runs, _BLOCK_SCHEMA)
        num_runs = math.ceil(num_runs / merge.fan_in)
    range_offset, _ = compute_range_offsets(ranges, ranged_df)
    exploded_df = blocks.select(
        (range_offset + col("start")).alias("start"), posexplode("lines")
    )
    return exploded_df.selectExpr("start + pos AS position", "col AS line")


def build_index(
    captures: DataFrame, merge: ExternalMerge = ExternalMerge()
) -> DataFrame:
    """Add ``url_key``, ``line`` and ``position`` to ``captures`` (``url``, a 14-digit ``timestamp`` and any details).

    The key is the lowercased URL with its host reversed, its query sorted, and its scheme, user, ``www``,
    default port and fragment removed. Positions are contiguous from 0, ordered by key, timestamp and details.

    A null URL gets the key ``)/`` and a null timestamp sorts first. Ties and duplicate rows get distinct
    positions, and a heavily skewed URL is split across ranges. Empty input produces empty output. Existing
    columns with the same names as the three output columns are overwritten.
    """
    details = captures.drop("url_key", "line", "position").selectExpr(
        "struct(*) AS details"
    )
    url = r"regexp_replace(lower(coalesce(details.url, '')), r'[\x00-\x20]', '%20')"
    url_pattern = r"r'^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*)/?([^?#]*)\??([^#]*)'"
    host, path, query = (
        f"regexp_extract({url}, {url_pattern}, {group})" for group in (1, 2, 3)
    )
    url_key = (
        f"array_join(reverse(split(regexp_replace({host}, ':(80|443)$', ''), '[.]')), ',') || ')/' || {path}"
        f" || coalesce('?' || nullif(array_join(sort_array(split({query}, '&')), '&'), ''), '')"
    )
    lines = details.selectExpr(
        f"concat_ws(' ', {url_key}, coalesce(details.timestamp, '-'), to_json(details)) AS line"
    )
    parsed_details = from_json(
        split("line", " ", 3)[2], details.schema["details"].dataType
    )
    indexed_df = sort_lines(lines, merge).withColumn("details", parsed_details)
    return indexed_df.selectExpr(
        "details.*", "substring_index(line, ' ', 1) AS url_key", "line", "position"
    )


def summarize_captures(index: DataFrame) -> DataFrame:
    """Return the first index position, capture count, and first and last timestamps for each URL key."""
    return index.groupBy("url_key").agg(
        *aliased_columns(
            position="min(position)",
            captures="count(*)",
            first_seen="min(timestamp)",
            last_seen="max(timestamp)",
        )
    )
