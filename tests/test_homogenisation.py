"""Test that shifts injected into synthetic series are detected at the right site and date, with no false positives."""

import math
import random
from datetime import date

import numpy as np
import pytest

from tests.building import dates, make_daily_summary_df, frame, hour, make_site
from tests.comparing import collect_tuples
from tilth.climate.homogenisation import ShiftTest, homogenise, record_homogenisation

CALENDAR = dates(date(1969, 9, 1), 240)
ONE_READING_A_DAY = ShiftTest(min_hours=1)


def record(
    site_id: int, shifts: dict[int, float] | None = None, days: range = range(240)
) -> list[dict]:
    rng = random.Random(site_id)

    def simulate_temperature(day: int) -> float:
        baseline = 20 + 8 * math.sin(day / 40) + 3 * math.sin(day)
        return (
            baseline
            + site_id
            + rng.gauss(0, 0.3)
            + sum(
                delta for start_day, delta in (shifts or {}).items() if day >= start_day
            )
        )

    return [
        hour(site_id, CALENDAR[day], temperature_2m=simulate_temperature(day))
        for day in days
    ]


def register(spark, district_by_site: dict[int, int | None]):
    return frame(
        spark,
        "sites",
        [
            make_site(site_id, district_id=district_id)
            for site_id, district_id in district_by_site.items()
        ],
    )


def extract_shifts(adjusted_df) -> dict[tuple[int, int], float]:
    rows = sorted(
        collect_tuples(adjusted_df.select("site_id", "date", "segment", "adjustment"))
    )
    return {
        (current[0], CALENDAR.index(current[1])): previous[3] - current[3]
        for previous, current in zip(rows, rows[1:])
        if previous[0] == current[0] and previous[2] != current[2]
    }


def test_injected_shifts_are_removed_and_rerun_detects_none(spark):
    rows = (
        record(1, {60: 2.0, 150: -3.5}) + record(2) + record(3, {100: 1.5}) + record(4)
    )
    # Sites with different offsets that start or stop reporting mid-series must not be detected as shifts.
    rows += record(8, days=range(80)) + record(9, days=range(120, 240))
    sites_df = register(spark, dict.fromkeys([1, 2, 3, 4, 8, 9], 7))
    adjusted_df = homogenise(
        make_daily_summary_df(spark, rows), sites_df, ONE_READING_A_DAY
    )
    assert extract_shifts(adjusted_df) == pytest.approx(
        {(1, 60): 2.0, (1, 150): -3.5, (3, 100): 1.5}, abs=0.2
    )
    assert adjusted_df.filter(f"date = '{CALENDAR[-1]}' AND adjustment != 0").isEmpty()
    adjusted_rows = [
        hour(row.site_id, row.date, temperature_2m=row.homogenised_temperature)
        for row in adjusted_df.collect()
    ]
    assert len(adjusted_rows) == len(rows)
    assert not extract_shifts(
        homogenise(
            make_daily_summary_df(spark, adjusted_rows), sites_df, ONE_READING_A_DAY
        )
    )


def test_no_adjustment_with_fewer_than_two_neighbours_or_transient_shift(spark):
    few_neighbour_rows = (
        record(1, {100: 3.0})
        + record(2)
        + record(3, {100: 3.0})
        + record(4, {100: 3.0})
    )
    transient_rows = record(5, {100: 5.0, 102: -5.0}) + record(6) + record(7)
    sites_df = register(spark, {1: 1, 2: 1, 3: None, 5: 2, 6: 2, 7: 2})
    adjusted_df = homogenise(
        make_daily_summary_df(spark, few_neighbour_rows + transient_rows),
        sites_df,
        ONE_READING_A_DAY,
    )
    assert collect_tuples(adjusted_df.groupBy("segment", "adjustment").count()) == [
        (1, 0.0, 7 * 240)
    ]


def test_edge_case_data_yields_unique_site_days_with_finite_values(spark, awkward_dir):
    rows = collect_tuples(record_homogenisation(spark, awkward_dir))
    assert len({row[:2] for row in rows}) == len(rows) > 1000
    assert np.isfinite([row[-1] for row in rows]).all()


def test_sites_without_district_are_compared_with_nearby_sites(spark):
    rows = (
        record(1)
        + record(2)
        + record(3)
        + record(4, {90: 2.0})
        + record(5, {120: -2.0})
        + record(6)
        + record(7)
    )
    sites = [
        make_site(
            site_id, 10 + site_id / 100, 20.0, district_id=1 if site_id < 4 else None
        )
        for site_id in range(1, 5)
    ]
    sites += [make_site(site_id, 40 + site_id / 100, 20.0) for site_id in range(5, 8)]
    adjusted_df = homogenise(
        make_daily_summary_df(spark, rows),
        frame(spark, "sites", sites),
        ONE_READING_A_DAY,
    )
    assert extract_shifts(adjusted_df) == pytest.approx(
        {(4, 90): 2.0, (5, 120): -2.0}, abs=0.2
    )
