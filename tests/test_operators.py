"""Tests for the skew-aware operators: correctness against brute-force results and partition balance."""

import random
import statistics
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    local_timestamp,
    physical_plan,
    collect_rows,
    table,
)
from transfer_risk.functions.calendar import HOUR
from transfer_risk.operators.joins import as_of_join, lookup_join
from transfer_risk.operators.ranks import (
    coarsen_for_quantiles,
    exact_median,
    with_global_row_number,
)
from transfer_risk.operators.running import (
    agg_following,
    agg_preceding,
    agg_overall,
    with_running_aggregates,
)
from transfer_risk.operators.slicing import Slicing
from transfer_risk.operators.trailing import aggregate_trailing_window
from transfer_risk.sources.scratch import materialize

KEYS = ["hot"] * 8 + [None] * 4 + ["a", "b", "it's", "back\\slash", "${x}"]
SCHEMA = "key string, step string, id int, value int"


def random_rows(seed, count=300):
    rng = random.Random(seed)
    steps = [None, "", "a", "b'", 'c"', "d\\", "${e}", "я"]
    return [
        (rng.choice(KEYS), rng.choice(steps), i, rng.choice([None, *range(-9, 30)]))
        for i in range(count)
    ]


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[1] is None, row[1] or "", row[2]))


def test_running_aggregates_match_brute_force(spark, either_size):
    rows = random_rows(1)
    expected = []
    for key in set(KEYS):
        group = sort_rows(row for row in rows if row[0] == key)
        for i, row in enumerate(group):
            frames = (group[:i], group[i + 1 :], group)
            preceding, following, overall = (
                [value for *_, value in frame if value is not None] for frame in frames
            )
            expected.append(
                (
                    *row,
                    *(
                        sum(preceding),
                        max(preceding, default=None),
                        preceding[-1] if preceding else None,
                        len(set(preceding)),
                    ),
                    *(
                        sum(following),
                        min(following, default=None),
                        following[0] if following else None,
                    ),
                    *(sum(overall), max(overall, default=None)),
                )
            )

    source_df = table(spark, SCHEMA, rows)
    result = with_running_aggregates(
        source_df,
        Slicing.plan(source_df, ["key"], ["step", "id"]),
        **{
            f"{function}_before": agg_preceding(function, "value")
            for function in ("sum", "max", "nearest", "count_distinct")
        },
        **{
            f"{function}_after": agg_following(function, "value")
            for function in ("sum", "min", "nearest")
        },
        **{
            f"{function}_overall": agg_overall(function, "value")
            for function in ("sum", "max")
        },
    )
    assert_same_rows(result, expected)


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(
    spark, as_if_large
):
    timestamp_expr = "timestamp_micros(1612137600000123) AS instant"
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", timestamp_expr, "id"
    )
    slicing = Slicing.plan(df, ["key"], ["instant", "id"])
    sizes = [
        size
        for *_, size in slicing.assign(df).groupBy(*slicing.partition).count().collect()
    ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 60_000 / 50


def test_uniformly_distributed_keys_are_not_split(spark, as_if_large):
    df = spark.range(60_000).selectExpr("id % 5000 AS key", "id")
    assert not Slicing.plan(df, ["key"], ["id"]).cuts


def test_hot_key_rows_are_deduplicated_with_counts(spark, as_if_large):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "0 AS instant")
    deduplicated = Slicing.plan(df, ["key"], ["instant"]).fold_copies(df)
    assert collect_rows(
        deduplicated.selectExpr("count(*)", "sum(copies)", "max(copies)")
    ) == [(20_001, 30_000, 10_000)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, as_if_large, how):
    df = table(spark, SCHEMA, random_rows(2))
    lookup_df = table(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("absent", 5)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], ["id"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(table(spark, SCHEMA, []), spark.range(3), ["id"], ["step"])


def test_lookup_join_broadcasts_only_small_tables(spark, either_size, request):
    df = table(spark, SCHEMA, random_rows(2))
    joined = lookup_join(
        df, table(spark, "key string, note int", [("hot", 1)]), ["key"], ["id"]
    )
    is_broadcast = "BroadcastHashJoin" in physical_plan(joined)
    assert is_broadcast == (request.node.callspec.id == "small")


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_latest_event(spark, either_size, inclusive):
    rng = random.Random(3)
    probes, events = (
        [(rng.choice("hhhab"), rng.randrange(25), i) for i in range(150)]
        for _ in range(2)
    )
    expected = []
    for key, time, probe_id in probes:
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and event[1] < time + inclusive
        ]
        expected.append((probe_id, max(candidates)[1] if candidates else None))

    input_dfs = (
        table(spark, "key string, time int, id int", rows) for rows in (probes, events)
    )
    joined = as_of_join(*input_dfs, ["key"], "time", "id", inclusive)
    assert_same_rows(joined.selectExpr("id", "matched.id AS found"), expected)


def test_trailing_window_aggregates_match_brute_force(spark, either_size):
    rng = random.Random(4)
    start = local_timestamp("01-01 00:00").replace(year=1970)
    times = [start + timedelta(minutes=15 * quarter_hour) for quarter_hour in range(40)]
    rows = [
        (rng.choice("hhhab"), rng.choice(times), i, rng.choice([None, *range(7)]))
        for i in range(250)
    ]
    expected = []
    for key, time, row_id, _ in rows:
        window_values = [
            r[3]
            for r in rows
            if r[0] == key
            and time - timedelta(hours=1) <= r[1] < time
            and r[3] is not None
        ]
        expected.append(
            (
                row_id,
                sum(window_values),
                min(window_values, default=None),
                len(set(window_values)),
            )
        )

    events = table(spark, "key string, event_time timestamp, id int, value int", rows)
    aggregates = {
        function: (function, "value") for function in ("sum", "min", "count_distinct")
    }
    result = aggregate_trailing_window(
        events.drop("value"), events, ["key"], HOUR, "id", aggregates
    )
    assert_same_rows(result.select("id", *aggregates), expected)


def test_large_amount_causes_no_precision_loss_in_later_windows(spark):
    rows = [
        ("a", local_timestamp("02-01 10:05"), 1, 1e300),
        ("a", local_timestamp("02-01 10:50"), 2, 0.01),
        ("a", local_timestamp("02-01 11:30"), 3, 5.0),
    ]
    events = table(
        spark, "key string, event_time timestamp, id int, amount double", rows
    )
    result = aggregate_trailing_window(
        events.drop("amount"), events, ["key"], HOUR, "id", {"total": ("sum", "amount")}
    )
    assert_same_rows(result.select("id", "total"), [(1, 0.0), (2, 1e300), (3, 0.01)])


def test_global_row_numbers_are_contiguous_with_nulls_last(spark):
    rows = random_rows(5)
    numbered = with_global_row_number(
        table(spark, SCHEMA, rows), ["step", "id"], "position"
    )
    assert_same_rows(
        numbered, [(*row, position) for position, row in enumerate(sort_rows(rows))]
    )


def test_medians_are_exact(spark, either_size):
    rng = random.Random(6)
    groups = {
        "one": [7.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "two plateaus": [0.0] * 6000 + [1.0] * 6000,
        "long tail": [rng.lognormvariate(0, 3) for _ in range(40_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = materialize(table(spark, "key string, value double", rows))
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(exact_median(rows, ["key"], "value", "median").collect()) == expected


def test_coarsening_reduces_cardinality(spark, as_if_large):
    df = spark.range(50_000).selectExpr("sqrt(id) AS value")
    assert coarsen_for_quantiles(df, [], "value", [0.5]).distinct().count() < 300
