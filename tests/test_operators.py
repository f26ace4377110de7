"""Tests comparing the operators with brute-force reference results on skewed data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby
from random import Random
from unittest.mock import patch

import numpy
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from fleetloom.operators import graphs
from fleetloom.operators.dedupe import latest_with_aggregates
from fleetloom.operators.joins import as_of_join, join_facets, skew_join
from fleetloom.operators.nearby import count_events_in_window
from fleetloom.operators.numbering import add_row_numbers
from fleetloom.operators.percentiles import exact_percentiles
from fleetloom.operators.runs import compute_outcome_runs
from fleetloom.operators.sessions import sessionize, with_session_start
from tests.support.faults import session_settings
from tests.support.landing import timestamp_at, rows

# Offset in minutes from June 2025 to just before the Unix epoch, to cover negative timestamps.
UNIX_EPOCH_OFFSET = -29_145_600 - 300


@pytest.fixture
def random():
    return Random(7)


def random_skewed_key(rng: Random) -> str:
    return rng.choice(["hot", "hot", *"abcd"])


def group_by_key(records) -> dict:
    grouped = defaultdict(list)
    for key, *values in records:
        grouped[key].append(values[0] if len(values) == 1 else tuple(values))
    return grouped


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "key string, x int")
    right = spark.createDataFrame([("a", 3), (None, 4)], "key string, y int")
    assert rows(skew_join(left, right, ["key"], "left")) == [
        (None, 2, None),
        ("a", 1, 3),
    ]
    assert rows(skew_join(left, right, ["key"], match_nulls=True)) == [
        (None, 2, 4),
        ("a", 1, 3),
    ]


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_join_facets_keeps_first_occurrence_of_duplicate_columns(spark):
    base = spark.createDataFrame([(1, None), (2, "base")], "id int, name string")
    first = spark.createDataFrame([(1, "first", 10)], "id int, name string, size int")
    second = spark.createDataFrame(
        [(1, 20, True), (3, 30, False)], "id int, size int, ok boolean"
    )
    assert rows(join_facets(base, [first, second], "id")) == [
        (1, None, 10, True),
        (2, "base", None, None),
    ]


def test_deduplication_keeps_latest_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None)], "key string, at int, v string"
    )
    assert rows(latest_with_aggregates(df, ["key"], ["at"], n=count("*"))) == [
        ("a", 2, None, 2)
    ]


@pytest.mark.parametrize("period", [timedelta(hours=5), timedelta(days=400)])
def test_as_of_join_matches_latest_state_at_or_before_event(spark, random, period):
    states = {
        (random_skewed_key(random), timestamp_at(random.randrange(30)))
        for _ in range(40)
    }
    events = [
        (random_skewed_key(random), timestamp_at(random.randrange(-8, 160) / 4))
        for _ in range(400)
    ]
    events += [
        ("hot", None),
        (None, timestamp_at(9)),
        ("unknown", timestamp_at(9)),
        ("hot", timestamp_at(50_000)),
    ]
    joined_df = as_of_join(
        spark.createDataFrame(events, "key string, at timestamp"),
        spark.createDataFrame(list(states), "key string, since timestamp"),
        "key",
        "at",
        "since",
        period,
    )
    state_times = group_by_key(states)
    expected = [
        (
            key,
            ts,
            max(
                (since for since in state_times[key] if ts and since <= ts),
                default=None,
            ),
        )
        for key, ts in events
    ]
    assert Counter(rows(joined_df)) == Counter(expected)


def test_rows_are_numbered_across_partitions(spark, random):
    values = [(random.choice([7, random.randrange(900)]),) for _ in range(3000)]
    df = spark.createDataFrame(values, "value int")
    parts = expr(
        "IF(value % 4 = 0, NULL, slice(array((0, 'a'), (1, 'b')), 1, value % 3))"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_numbers(df, [desc("value")], "number")
        exploded_df = add_row_numbers(
            df.withColumn("parts", parts), ["value"], "number", "parts"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_values = sorted(value for (value,) in values)
    assert rows(numbered_df, "number", "value") == list(
        enumerate(reversed(sorted_values), 1)
    )
    expected = [
        (value, part)
        for value in sorted_values
        if value % 4
        for part in range(value % 3)
    ]
    assert rows(exploded_df, "number", "value", "col1") == [
        (n, *p) for n, p in enumerate(expected, 1)
    ]


def test_percentiles_are_exact(spark, random):
    upper_bounds = [3, 70_000, 10**12] * 300
    data = [
        (random_skewed_key(random), random.randrange(-2, bound))
        for bound in upper_bounds
    ]
    data += [("alone", 5), ("pair", 0), ("pair", 10**9), (None, 1), (None, 4)]
    df = spark.createDataFrame(
        [*data, ("hot", None), ("blank", None)], "key string, value long"
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}
    actual = group_by_key(exact_percentiles(df, ["key"], "value", quantiles).collect())
    assert actual == {
        key: [pytest.approx(tuple(numpy.quantile(values, list(quantiles.values()))))]
        for key, values in group_by_key(data).items()
    }


def test_sessions_split_only_when_gap_is_exceeded(spark, random):
    gap = timedelta(minutes=10)
    events = [
        (
            random_skewed_key(random),
            timestamp_at(minutes=UNIX_EPOCH_OFFSET + 5 * random.randrange(150)),
        )
        for _ in range(400)
    ]
    expected = []
    for key, times in group_by_key(sorted(events)).items():
        starts = [i for i, ts in enumerate(times) if not i or ts - times[i - 1] > gap]
        spans = zip(starts, [*starts[1:], len(times)])
        expected += [
            (key, times[start], times[end - 1], end - start) for start, end in spans
        ]
    df = spark.createDataFrame(events, "key string, at timestamp")
    assert rows(sessionize(df, ["key"], "at", gap)) == expected
    by_session = with_session_start(df, ["key"], "at", gap).groupBy("key", "started_at")
    assert rows(by_session.agg(F.max("at"), count("*"))) == expected


@pytest.mark.parametrize("cell", [timedelta(minutes=1), timedelta(minutes=25)])
def test_outcome_runs_are_merged_across_time_buckets(spark, random, cell):
    events = [
        (
            random_skewed_key(random),
            timestamp_at(minutes=random.randrange(300)),
            f"e{n}",
            random.random() < 0.25,
        )
        for n in range(1500)
    ]
    expected = []
    for key, sorted_events in group_by_key(sorted(events)).items():
        for outcome, group in groupby(sorted_events, key=lambda event: event[2]):
            run = list(group)
            closed_at = next(
                (event[0] for event in sorted_events if event > run[-1]), None
            )
            expected.append(
                (key, outcome, run[0][1], run[0][0], run[-1][0], len(run), closed_at)
            )
    df = spark.createDataFrame(
        events, "key string, at timestamp, id string, ok boolean"
    )
    runs_df = compute_outcome_runs(df, "key", "at", "id", "ok", cell)
    recomputed_df = compute_outcome_runs(
        runs_df.selectExpr("key", "ok", "inline(pieces)"), *df.columns, cell
    )
    assert (
        rows(runs_df.drop("pieces"))
        == rows(recomputed_df.drop("pieces"))
        == sorted(expected)
    )


def test_window_counts_include_bounds_and_exclude_anchor_time(spark, random):
    window = timedelta(hours=1)

    def random_timestamp(jitter_ms: int = 0):
        return timestamp_at(
            minutes=UNIX_EPOCH_OFFSET + 20 * random.randrange(30),
            milliseconds=jitter_ms,
        )

    anchors = Counter(
        (random_skewed_key(random), random.choice("xy"), random_timestamp())
        for _ in range(300)
    )
    events = [
        (random_skewed_key(random), random_timestamp(random.choice([0, 0, 1, -1, 999])))
        for _ in range(400)
    ]
    counts_df = count_events_in_window(
        spark.createDataFrame(
            list(anchors.elements()), "key string, tag string, at timestamp"
        ),
        spark.createDataFrame(events, "key string, at timestamp"),
        "key",
        "at",
        window,
    )
    event_times = group_by_key(events)
    assert rows(
        counts_df, "key", "tag", "at", "copies", "events_before", "events_after"
    ) == [
        (
            *(key, tag, anchor_ts, copies),
            sum(anchor_ts - window <= ts < anchor_ts for ts in event_times[key]),
            sum(anchor_ts < ts <= anchor_ts + window for ts in event_times[key]),
        )
        for (key, tag, anchor_ts), copies in sorted(anchors.items())
    ]


def spy_on_graph_passes():
    return patch.object(
        graphs, "materialize_with_totals", wraps=graphs.materialize_with_totals
    )


def compute_distances(edges: list[tuple], source) -> dict:
    adjacency = group_by_key(edges)
    distances = {source: 0}
    frontier = [source]
    for node in frontier:
        for neighbor in adjacency[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                frontier.append(neighbor)
    return distances


def test_connected_components_converges_quickly_on_long_chains(spark, random):
    shuffled = random.sample(range(1000, 1150), 150)
    edges = [(n, n + 1) for n in range(300)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2999, n) for n in range(2000, 2200)] + [(5, 5), (7, 6), (9000, 9000)]
    edges += [
        (random.randrange(3000, 3200), random.randrange(3000, 3200)) for _ in range(120)
    ]
    with spy_on_graph_passes() as pass_spy:
        components_df = graphs.connected_components(
            spark.createDataFrame(edges, "a int, b int")
        )
    undirected = edges + [(b, a) for a, b in edges]
    roots = {
        node: min(compute_distances(undirected, node))
        for node in {a for a, _ in undirected}
    }
    assert rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
    assert 2 <= pass_spy.call_count <= 12


def test_shortest_hops_handles_branches_and_cycles(spark, random):
    edges = [
        (None, 0),
        (None, 700),
        *[(n, n + 1) for n in range(1000)],
        (1000, 3),
        (4, 4),
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2002, 2003)]
    edges += [(None, 3000), (3000, 3001), (3000, 3002)]
    edges += [
        (random.randrange(3000, 3060), random.randrange(3000, 3060)) for _ in range(130)
    ]
    edges_df = spark.createDataFrame(edges, "origin int, node int").selectExpr(
        "*", "1L AS hops"
    )
    with spy_on_graph_passes() as pass_spy:
        hops_df = graphs.shortest_hops(edges_df)
    assert {None: 0, **dict(rows(hops_df))} == compute_distances(edges, None)
    assert 2 <= pass_spy.call_count <= 16
