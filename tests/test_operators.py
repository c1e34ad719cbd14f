"""Test the generic operators against brute-force results on random data with many ties."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from ridetide.functions.clock import DAY, HOUR, MINUTE
from ridetide.operators import nearest_points, timeline, trailing
from ridetide.operators.components import find_connected_components
from ridetide.operators.nearest_points import find_nearest_neighbours
from ridetide.operators.nearest_time import join_latest, join_nearest
from ridetide.operators.ranking import with_position
from ridetide.operators.skew import KeySet, by_key_size
from ridetide.session import session_settings
from ridetide.sources.periods import Hours
from tests.support import at, make_dataframe, values

START = at("2025-11-01")
TICK = timedelta(microseconds=1)
SERIES_SCHEMA = "key string, collected_at timestamp, minutes int"

# Row-count thresholds at which no key, only the largest key, and every key is treated as hot.
KEY_LIMITS = [10_000, 100, 0]


def generate_series_rows() -> list[dict]:
    rng = random.Random(1)
    steps = [timedelta(0), TICK, MINUTE - TICK, MINUTE / 3, MINUTE, HOUR, DAY]
    rows = []
    for key, row_count in {"large": 400, "small": 40, "single": 1}.items():
        time = START
        for _ in range(row_count):
            time += rng.choice(steps)
            rows.append(
                {
                    "key": key,
                    "collected_at": time,
                    "minutes": rng.choice([None, 5, 5, 9]),
                }
            )
    return rng.sample(rows, len(rows))


def get_max_per_poll(rows: list[dict]) -> dict[str, list[tuple]]:
    polls = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row["collected_at"], row["minutes"] or 0)):
        polls[row["key"]][row["collected_at"]] = row["minutes"]
    return {key: list(by_time.items()) for key, by_time in sorted(polls.items())}


@pytest.mark.parametrize("max_listed", [2, 3])
def test_key_set_filters_identically_as_list_or_table(spark, max_listed):
    keys = KeySet(spark.range(3), max_listed)
    df = spark.range(1, 5)
    assert values(keys.inside(df), "*") == [(1,), (2,)]
    assert values(keys.outside(df), "*") == [(3,), (4,)]


def test_hot_key_is_spread_across_partitions_without_auto_broadcast(spark):
    df = spark.range(6000).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS collected_at"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        polls_df = timeline.sequence_pulls(df, ["key"], count("*"), max_key_rows=100)
        partition_sizes = Counter(
            values(polls_df.withColumn("task", spark_partition_id()), "task")
        )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 3000


def test_keys_are_hot_only_above_threshold(spark):
    def tag_with(kind):
        return lambda df: df.select("key", lit(kind).alias("kind")).distinct()

    df = make_dataframe(spark, SERIES_SCHEMA, generate_series_rows())
    kind_by_key = dict(
        values(by_key_size(df, ["key"], 40, tag_with("ordinary"), tag_with("hot")), "*")
    )
    assert kind_by_key == {"large": "hot", "small": "ordinary", "single": "ordinary"}
    composite_key_df = by_key_size(
        df, ["key", "collected_at"], 40, tag_with("ordinary"), tag_with("hot")
    )
    assert set(values(composite_key_df, "kind")) == {("ordinary",)}


@pytest.mark.parametrize("limit", KEY_LIMITS)
def test_sequence_pulls_adds_lag_and_lead_columns(spark, limit):
    rows = generate_series_rows()
    padding = [(None, None)]
    expected = [
        (key, position, polls[0][0], *previous_poll, *poll, *next_poll)
        for key, polls in get_max_per_poll(rows).items()
        for position, (previous_poll, poll, next_poll) in enumerate(
            zip(padding + polls, polls, polls[1:] + padding), start=1
        )
    ]
    actual_df = timeline.sequence_pulls(
        make_dataframe(spark, SERIES_SCHEMA, rows), ["key"], F.max("minutes"), limit
    )
    prefixes = ("previous_", "", "following_")
    columns = [
        prefix + name for prefix in prefixes for name in ("collected_at", "value")
    ]
    assert (
        values(actual_df, "key", "position", "first_collected_at", *columns) == expected
    )


@pytest.mark.parametrize("limit", KEY_LIMITS)
def test_value_runs_group_consecutive_equal_values(spark, limit):
    rows = generate_series_rows()
    padding = [[(None, None)]]
    expected = []
    for key, polls in get_max_per_poll(rows).items():
        runs = [list(run) for _, run in groupby(polls, key=lambda poll: poll[1])]
        adjacent_runs = zip(padding + runs, runs, runs[1:] + padding)
        expected += [
            (
                key,
                run_number,
                *run[0],
                run[-1][0],
                len(run),
                previous_run[0][1],
                *next_run[0],
            )
            for run_number, (previous_run, run, next_run) in enumerate(
                adjacent_runs, start=1
            )
        ]
    actual_df = timeline.find_value_runs(
        make_dataframe(spark, SERIES_SCHEMA, rows), ["key"], F.max("minutes"), limit
    )
    run_columns = ["key", "run", "first_at", "value", "last_at", "pulls"]
    assert (
        values(
            actual_df, *run_columns, "previous_value", "following_at", "following_value"
        )
        == expected
    )


@pytest.mark.parametrize("limit", [100, 0])
def test_trailing_day_window_bounds_are_inclusive(spark, limit):
    times = [
        START + offset
        for offset in (-TICK, 0 * DAY, HOUR, DAY, DAY + HOUR + TICK, 3 * DAY)
    ]
    rows = [
        {"key": "k", "collected_at": time, "minutes": 2**n}
        for n, time in enumerate(times)
    ]
    agg_exprs = [F.sum("minutes").alias("minutes")]
    reducers = {"minutes": trailing.SUM}
    actual_df = trailing.aggregate_trailing_day(
        make_dataframe(spark, SERIES_SCHEMA, rows), ["key"], agg_exprs, reducers, limit
    )
    assert values(actual_df, "collected_at", "minutes") == list(
        zip(times, [1, 3, 7, 14, 24, 32])
    )


def test_trailing_day_aggregates_are_independent_of_hot_key_threshold(spark):
    df = make_dataframe(spark, SERIES_SCHEMA, generate_series_rows()).dropna()
    reducers = {"sum": trailing.SUM, "max": trailing.MAX, "min": trailing.MIN}
    agg_exprs = [
        reducer.aggregate(col("minutes")).alias(name)
        for name, reducer in reducers.items()
    ]
    none_hot_df, largest_hot_df, all_hot_df = (
        trailing.aggregate_trailing_day(df, ["key"], agg_exprs, reducers, n)
        for n in KEY_LIMITS
    )
    assert (
        values(none_hot_df, "*")
        == values(largest_hot_df, "*")
        == values(all_hot_df, "*")
    )


@pytest.mark.parametrize("join", [join_nearest, join_latest])
def test_as_of_joins_match_brute_force_search(spark, join):
    rng = random.Random(2)
    times = [
        START + 15 * MINUTE * step + TICK * tick
        for step in range(200)
        for tick in (0, 1)
    ]
    reading_times = sorted(rng.sample(times, 25))
    query_times = sorted(times + times[:9])

    def find_expected_reading(time):
        upper_bound = time + HOUR if join is join_nearest else time
        candidates = [
            reading
            for reading in reading_times
            if time - HOUR <= reading <= upper_bound
        ]
        return min(candidates, key=lambda reading: abs(reading - time), default=None)

    queries_df = make_dataframe(
        spark, "asked timestamp", [{"asked": time} for time in query_times]
    )
    readings_df = make_dataframe(
        spark, "taken timestamp", [{"taken": time} for time in reading_times]
    )
    joined_df = join(queries_df, readings_df, "asked", "taken", HOUR)
    assert values(joined_df, "*") == [
        (time, find_expected_reading(time)) for time in query_times
    ]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(500, 600)],
        (700, 700),
    ]
    roots_df = find_connected_components(
        make_dataframe(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert values(roots_df, "node", "root") == sorted(expected.items())


@pytest.mark.parametrize(("size", "cell_size"), [(1, 8), (4, 8), (600, 8), (600, 1000)])
def test_nearest_neighbours_are_exact_for_any_cell_size(spark, size, cell_size):
    points = np.random.default_rng(4).integers(0, 9, (size, 3)).astype(float)
    points[: size // 3] = points[0]
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = [
        (point_id, rank, neighbour_id, distances[point_id, neighbour_id])
        for point_id, sorted_ids in enumerate(np.argsort(distances, kind="stable"))
        for rank, neighbour_id in enumerate(
            sorted_ids[sorted_ids != point_id][:5], start=1
        )
    ]
    rows = [
        {"id": point_id, "point": list(point)} for point_id, point in enumerate(points)
    ]
    actual_df = find_nearest_neighbours(
        make_dataframe(spark, "id int, point array<double>", rows), 5, cell_size
    )
    assert values(actual_df, "*") == expected


def test_cells_are_split_recursively_until_within_size_bounds(spark, monkeypatch):
    monkeypatch.setattr(nearest_points, "HALVINGS_PER_LEVEL", 3)
    points = np.random.default_rng(5).lognormal(0, 3, (4_000, 4))
    points_df = make_dataframe(
        spark, "point array<double>", [{"point": list(point)} for point in points]
    )
    assigned_df, levels = nearest_points._partition_into_cells(
        points_df.withColumn("twin", lit(1)), 6, 60
    )
    cell_sizes = Counter(values(assigned_df, "cell")).values()
    assert (
        len(levels) > 1
        and sum(cell_sizes) == 4_000
        and 6 <= min(cell_sizes)
        and max(cell_sizes) <= 60
    )


def test_approximate_nearest_neighbours_reach_90_percent_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest_points, "BLOCK_POINTS", 300)
    points = np.random.default_rng(6).normal(size=(2_000, 9))
    rows = [
        {"id": point_id, "point": list(point)} for point_id, point in enumerate(points)
    ]
    actual_df = find_nearest_neighbours(
        make_dataframe(spark, "id int, point array<double>", rows), 5, 64, slack=0.5
    )
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points
    ]
    hits = [
        distance <= kth_distances[point_id] + 1e-9
        for point_id, distance in values(actual_df, "id", "distance")
    ]
    assert len(hits) == 10_000 and np.mean(hits) >= 0.9


def test_positions_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = with_position(spark.range(500), desc("id"))
        assert ranked_df.select(spark_partition_id()).distinct().count() > 1
        assert values(ranked_df, "position", "id") == [
            (n, 500 - n) for n in range(1, 501)
        ]


@pytest.mark.parametrize("chosen", [[], [3, 4, 5, 9], list(range(0, 60, 2))])
def test_hours_filter_matches_exactly_the_selected_hours(spark, chosen):
    def make_boundary_df(hours):
        times = [
            START + hour * HOUR + offset
            for hour in hours
            for offset in (0 * HOUR, HOUR - TICK)
        ]
        return make_dataframe(
            spark, SERIES_SCHEMA, [{"collected_at": time} for time in times]
        )

    expected_df = make_boundary_df(chosen)
    actual_df = make_boundary_df(range(60)).filter(
        Hours.of(expected_df).contain("collected_at")
    )
    assert values(actual_df, "*") == values(expected_df, "*")
