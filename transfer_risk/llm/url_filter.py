"""URL allowlists and blocklists of any size, applied with sort-merge range joins. Uses SQL functions only.

Reversing a host's labels makes the key of each parent domain a prefix of the host's key, and all keys
that share a prefix form one contiguous interval. One sorted sweep therefore finds the matching domains
for each URL, and a second sweep, over domain and path, finds the matching paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_risk.functions.values import aliased_columns, text
from transfer_risk.llm.corpus import (
    ROW_KEY,
    ascii_lower,
    join_by_row_key,
    row_key,
    with_columns,
    with_range_id,
)
from transfer_risk.operators.joins import union_by_name
from transfer_risk.operators.slicing import SLICE, Slicing
from transfer_risk.sources.scratch import materialize, stored_result

RULES_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = "'://([^/?#]*)([^?#]*)'"
_HOST_KEY = "binary(array_join(reverse(split(host, '[.]')), '.') || '.')"
_RUNNING_WINDOW = (
    f"(PARTITION BY {SLICE} ORDER BY key, is_point ROWS UNBOUNDED PRECEDING)"
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to ``pages`` (``page_id``, ``url``).

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment.
    A rule (see ``RULES_SCHEMA``) matches its host and all subdomains when its path is a prefix of the URL's
    path. The longest rule takes precedence, with ties broken by the longer host, then by block over allow.
    URLs that match no rule get the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. URLs are never
    truncated, and duplicate rows get the same verdict. Rules without a host or a verdict are ignored, a
    null path matches all paths, and an unknown verdict raises an error. Either input may be empty.
    Existing columns with the same names as the four output columns are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    join_key = row_key("page_id", "url")
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH}, {group}), '')"
        for group in (1, 2)
    )
    parsed_df = with_columns(pages, host=ascii_lower(host), path=path)
    joined_df = join_by_row_key(
        parsed_df,
        join_key,
        _find_best_matching_rules(parsed_df.select(join_key, "host", "path"), rules),
    )
    return with_columns(joined_df, verdict=f"coalesce(verdict, {text(default)})")


@stored_result
def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    validated_verdict = f"IF(verdict IN {VERDICTS}, verdict, raise_error('unknown verdict: ' || verdict))"
    rules = materialize(
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .groupBy(*aliased_columns(host=ascii_lower("host"), path="coalesce(path, '')"))
        .agg(*aliased_columns(verdict=f"max({validated_verdict})"))
        .selectExpr("*", f"{_HOST_KEY} AS domain")
    )
    domain_matches = find_matching_prefixes(
        urls.distinct().selectExpr(ROW_KEY, "path", f"{_HOST_KEY} AS key"),
        rules.selectExpr("domain AS key", "domain AS entry").distinct(),
    )
    path_key = "concat(domain, binary('/' || path)) AS key"
    rule_entry = "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict) AS entry"
    path_matches = find_matching_prefixes(
        domain_matches.selectExpr(
            ROW_KEY, "path", "explode(active) AS domain"
        ).selectExpr(ROW_KEY, path_key),
        rules.selectExpr(path_key, rule_entry),
    )
    best_matches = (
        path_matches.filter("size(active) > 0")
        .groupBy(ROW_KEY)
        .agg(*aliased_columns(best="max(element_at(active, -1))"))
    )
    return best_matches.select(ROW_KEY, "best.rule", "best.verdict")


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``active`` to each point: the ``entry`` of every distinct prefix of its binary ``key``, shortest first.

    Runs a sweep line over the points and the endpoints of the prefix intervals. An interval's start pushes
    its entry onto a stack and its end pops it, so the stack height is a running sum and each level holds the
    entry last pushed at that height. The sorted events are split into balanced ranges, even within a single
    key. Each range first pushes the intervals still open at its start, so ranges are processed independently.
    """
    point_events = materialize(points).selectExpr(
        "*", "true AS is_point", f"xxhash64({ROW_KEY}) AS tie", "0 AS step"
    )
    starts = prefixes.selectExpr("key", "false AS is_point", "0L AS tie", "entry")
    slicing = Slicing.plan(
        union_by_name([point_events, starts]), [], ["key", "is_point", "tie"]
    )

    # 0xFF never occurs in UTF-8, so the end key sorts after all keys with the prefix and before any later key.
    ranged_starts = with_range_id(slicing, starts).withColumnsRenamed(
        {"key": "start", SLICE: "first_range"}
    )
    ends = with_range_id(
        slicing, ranged_starts.selectExpr("*", "concat(start, X'FF') AS key")
    )
    overlapping_ranges = f"explode(sequence(first_range, {SLICE})) AS {SLICE}"
    push_events = ends.selectExpr(
        "start AS key", "is_point", "entry", "1 AS step", overlapping_ranges
    )
    pop_events = ends.selectExpr("key", "is_point", "-1 AS step", SLICE)

    def sweep(*events: DataFrame) -> DataFrame:
        return slicing.shuffle(union_by_name(events)).selectExpr(
            "*", f"int(sum(step) OVER {_RUNNING_WINDOW}) AS height"
        )

    max_height = (
        sweep(push_events, pop_events).selectExpr("coalesce(max(height), 1)").first()[0]
    )
    level_exprs = [
        f"last(IF(step = 1 AND height = {n + 1}, entry, NULL), true) OVER {_RUNNING_WINDOW}"
        for n in range(max_height)
    ]
    events_df = sweep(with_range_id(slicing, point_events), push_events, pop_events)
    stacks_df = with_columns(
        events_df, active=f"slice(array({', '.join(level_exprs)}), 1, height)"
    )
    return stacks_df.filter("is_point").select(*points.columns, "active")
