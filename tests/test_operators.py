"""Compare shared operators with brute-force results, using inputs that trigger their large-data code paths."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.building import dates, from_arrow
from tests.comparing import assert_same_rows, collect_tuples
from tilth.functions.clock import to_epoch_seconds
from tilth.operators import neighbours
from tilth.operators.components import connected_components
from tilth.operators.levels import fit_levels
from tilth.operators.lookups import join_lookup
from tilth.operators.neighbours import join_within_radius, nearest_neighbours
from tilth.operators.recurrence import map_series
from tilth.operators.sequences import find_runs, join_periods, with_next_event

START = datetime(1969, 12, 20)


def table(spark, columns: str, rows):
    return from_arrow(spark, pa.table(dict(zip(columns.split(), zip(*rows)))))


@pytest.mark.parametrize("block_days", [1, 3, 1000])
def test_find_runs_is_independent_of_block_size(spark, block_days):
    rng = random.Random(1)
    hour_offset, rows = 0, []
    for _ in range(600):
        hour_offset += rng.choices([1, 2, 3, 60], [30, 5, 1, 1])[0]
        label = (
            rows[-1][2]
            if rows and rng.random() < 0.97
            else rng.choice(["a", "b", None])
        )
        rows.append(
            (1, START + timedelta(hours=hour_offset), label, float(hour_offset))
        )
    runs = [[rows[0]]]
    for previous, row in itertools.pairwise(rows):
        if row[1] - previous[1] > timedelta(hours=2) or row[2] != previous[2]:
            runs.append([])
        runs[-1].append(row)
    input_df = table(spark, "key time label size", rows).withColumn(
        "second", to_epoch_seconds("time")
    )
    actual_df = find_runs(input_df, ["key"], 2, {"size": F.sum}, ["label"], block_days)
    assert_same_rows(
        actual_df.select("key", "label", "start_time", "end_time", "length", "size"),
        [
            (1, run[0][2], run[0][1], run[-1][1], len(run), sum(row[3] for row in run))
            for run in runs
        ],
    )


def test_join_periods_matches_days_by_key_and_date_range(spark):
    calendar = dates(date(1969, 12, 20), 30)
    spans = [(0, 29), (11, 12), (5, 5)]
    periods = [
        (period_id, 1, calendar[start], calendar[end])
        for period_id, (start, end) in enumerate(spans)
    ]
    days = [(key, day) for key in (1, 2) for day in calendar[::2]]
    joined_df = join_periods(
        table(spark, "id key a b", periods),
        table(spark, "key date", days),
        ["key"],
        "a",
        "b",
        4,
    )
    assert_same_rows(
        joined_df.groupBy("id").agg(count("date")), [(0, 15), (1, 1), (2, 0)]
    )


def test_next_event_is_found_on_same_or_later_day(spark):
    rng = random.Random(2)
    rows = [
        (rng.randint(0, 3), START + timedelta(hours=rng.randint(0, 200)))
        for _ in range(120)
    ]
    probes, events = rows[:60], rows[60:]
    actual_df = with_next_event(
        table(spark, "key time", probes),
        table(spark, "key time", events),
        ["key"],
        "time",
    )
    expected = [
        (
            key,
            time,
            min(
                (
                    event_time
                    for event_key, event_time in events
                    if event_key == key and event_time >= time
                ),
                default=None,
            ),
        )
        for key, time in probes
    ]
    assert_same_rows(actual_df, expected)


def test_map_series_carries_state_across_batches_but_not_keys(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr("tilth.operators.recurrence.ROWS_AT_ONCE", 3)
    rows = [(1, position, 1.0) for position in (3, 1, 2)] + [
        (2, 7, 1.0),
        (2, 8, 1.0),
        (3, 0, 1.0),
    ]
    totals_df = map_series(
        table(spark, "key position value", rows),
        "key",
        "position",
        lambda series, values: series.scan(
            lambda state, value: (state[0] + value,), [0.0], values
        ),
        ["value"],
        ["total"],
    )
    assert [total for *_, total in sorted(collect_tuples(totals_df))] == [
        1,
        2,
        3,
        1,
        2,
        1,
    ]


def generate_skewed_points(dimensions: int) -> list[tuple]:
    """Generate duplicates (a third of all points), an outlier, dense and sparse clusters, and a grid with many ties."""
    rng = random.Random(dimensions)
    positions = [(0.5,) * dimensions] * 150 + [(-900.0,) * dimensions]
    positions += [
        tuple(rng.gauss(2, 1e-7) for _ in range(dimensions)) for _ in range(100)
    ]
    positions += [
        tuple(float(rng.randint(-2, 2)) for _ in range(dimensions)) for _ in range(100)
    ]
    positions += [tuple(rng.gauss(0, 3) for _ in range(dimensions)) for _ in range(100)]
    rng.shuffle(positions)
    return [(point_id, *position) for point_id, position in enumerate(positions)]


@pytest.mark.parametrize("dimensions, max_distance", [(2, 0.8), (4, 1e9)])
def test_nearest_neighbours_are_exact(spark, settings, dimensions, max_distance):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    points = generate_skewed_points(dimensions)
    axes = "abcd"[:dimensions]
    expected = []
    for point_id, *coords in points:
        candidates = sorted(
            (round(math.dist(coords, other_coords), 13), other_id)
            for other_id, *other_coords in points
            if other_id != point_id
        )
        nearest = enumerate(candidates[:4], 1)
        expected += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in nearest
            if distance <= max_distance
        ]
    actual_df = nearest_neighbours(
        table(spark, f"id {' '.join(axes)}", points), "id", axes, 4, max_distance
    )
    assert_same_rows(actual_df, expected)


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    actual_df = nearest_neighbours(
        table(spark, "id a b", [(1, 0.0, 0.0), (2, 3.0, -4.0)]), "id", "ab", 5
    )
    assert_same_rows(actual_df, [(1, 1, 2, 5.0), (2, 1, 1, 5.0)])


def test_radius_join_splits_skewed_cells_without_dropping_or_duplicating_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TARGETS_PER_TASK", 7)
    points = generate_skewed_points(2)
    actual_df = join_within_radius(
        table(spark, "probe a b", points[:80]),
        table(spark, "target a b", points),
        "ab",
        1.0,
    )
    pairs = [
        (probe_id, target_id, math.dist(probe_coords, target_coords))
        for probe_id, *probe_coords in points[:80]
        for target_id, *target_coords in points
    ]
    assert_same_rows(
        actual_df.select("probe", "target", "distance"),
        [pair for pair in pairs if pair[2] <= 1.0],
    )


def test_connected_components_handles_chain_star_and_pair_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(2000, leaf) for leaf in range(1000, 1100)],
        (501, 500),
        (500, 501),
        (7, 7),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert_same_rows(
        connected_components(table(spark, "a b", edges), "a", "b"),
        [*expected, (501, 500)],
    )


@pytest.mark.parametrize("max_cells", [10**6, 30])
def test_fit_levels_matches_least_squares_with_both_solvers(spark, max_cells):
    rng = random.Random(4)
    calendar = dates(date(1969, 12, 25), 14)
    spans = {
        1: [(0, 5), (3, 9), (8, 10), (0, 10), (12, 14)],
        2: [(0, 4)],
        3: [(0, 14), (0, 14), (0, 14)],
    }
    rows, expected = [], []
    for group, members in spans.items():
        observations = [
            (member, day, rng.gauss(20 + member, 2))
            for member, span in enumerate(members)
            for day in range(*span)
        ]
        design = np.zeros(
            (len(observations) + len(members), len(members) + len(calendar))
        )
        for index, (member, day, _) in enumerate(observations):
            design[index, [member, len(members) + day]] = 1
        design[len(observations) :, : len(members)] = np.eye(len(members))
        solution = np.linalg.lstsq(
            design, [value for *_, value in observations] + [0] * len(members)
        )[0]
        rows += [
            (group, member, calendar[day], value) for member, day, value in observations
        ]
        expected += [
            (
                group,
                member,
                calendar[day],
                solution[member],
                solution[len(members) + day],
            )
            for member, day, _ in observations
        ]
    fitted_df = fit_levels(
        table(spark, "group_id member_id date value", rows), max_cells=max_cells
    )
    assert_same_rows(fitted_df.drop("value"), expected, tolerance=1e-8)


@pytest.mark.parametrize("max_broadcast_rows", [10, 1])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, max_broadcast_rows):
    input_df = table(spark, "key id", [(row_id % 3, row_id) for row_id in range(9)])
    lookup = [(0, 10), (0, 11), (1, 12)]
    joined_df = join_lookup(
        input_df, table(spark, "key value", lookup), "key", "id", max_broadcast_rows
    )
    expected = [
        (key, row_id, value)
        for row_id in range(9)
        for key, value in lookup
        if key == row_id % 3
    ]
    assert_same_rows(joined_df, expected)
