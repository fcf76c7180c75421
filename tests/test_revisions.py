"""Test revision history for readings with too many loads for a single window partition."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from tests.building import LOADED_AT, frame, hour
from tests.comparing import assert_same_rows
from tilth.quality.revisions import build_revision_history

TIME = datetime(1969, 12, 31, 23)


def make_revision_history(site_id: int, values: list) -> tuple[list[dict], list[tuple]]:
    """Return one staged row per value and the versions expected from those rows."""
    loads = [
        (LOADED_AT + timedelta(minutes=minute), value)
        for minute, value in enumerate(values)
    ]
    runs = [list(run) for _, run in itertools.groupby(loads, key=lambda load: load[1])]
    end_times = [run[0][0] for run in runs[1:]] + [None]
    versions = [
        (site_id, TIME, version, run[0][1], len(run), run[0][0], end_time)
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1)
    ]
    return [
        hour(site_id, TIME, ingested_at, rain=value) for ingested_at, value in loads
    ], versions


@pytest.mark.parametrize("max_loads", [3, 1000])
def test_revision_history_is_independent_of_slice_boundaries(
    spark, settings, max_loads
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng = random.Random(0)
    random_values = [rng.choice([None, 0.0, 1.0]) for _ in range(120)]
    histories = [
        make_revision_history(1, random_values + [2.0] * 70 + random_values),
        make_revision_history(2, [None] * 50),
        make_revision_history(3, [1.0, 2.0, 1.0]),
    ]
    staged_df = frame(
        spark, "hourly_data", [row for rows, _ in histories for row in rows * 2]
    )
    assert_same_rows(
        build_revision_history(staged_df, ["rain"], max_loads),
        [row for _, rows in histories for row in rows],
    )
