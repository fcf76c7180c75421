"""Edge-case tests for jobs, with hand-calculated expected results."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests.building import (
    LOADED_AT,
    dates,
    hour,
    append_tables,
    make_response,
    make_site,
)
from tests.comparing import assert_same_rows
from tilth.catalogue import find_jobs

CROP = {
    "crop_id": 1,
    "base_temperature": 10.0,
    "heat_threshold": 30.0,
    "maturity_gdd": 20.0,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables."""
    return lambda job_name, **tables: find_jobs()[job_name].run(
        spark, append_tables(tmp_path, **tables)
    )


def make_daily_series(
    variable: str, start_date: date, values: list, site_id: int = 1
) -> list[dict]:
    """Build one reading per day, skipping days whose value is None."""
    return [
        hour(site_id, day, **{variable: value})
        for day, value in zip(dates(start_date, len(values)), values)
        if value is not None
    ]


def make_day_with_demand(day: date, demand_mm: float, rain_mm: float) -> dict:
    """Build a reading with the given evaporative demand. At 32.2 °C, each mm needs 2.45 / 0.675 MJ/m² of radiation."""
    radiation = demand_mm * 2.45 / 0.675 / 0.0036
    return hour(
        1,
        day,
        temperature_2m=32.2,
        precipitation=rain_mm,
        direct_radiation=radiation,
        diffuse_radiation=0.0,
    )


def test_soil_water_balance_limits_evaporation_overflows_and_resets_after_gap(run):
    days = [*dates(date(1969, 12, 30), 4), date(1970, 1, 4)]
    rows = [
        make_day_with_demand(day, *weather)
        for day, weather in zip(days, [(10, 0), (10, 0), (10, 90), (120, 0), (10, 0)])
    ]
    expected = [
        (10.0, 40.0, 0.0),
        (8.0, 32.0, 0.0),
        (6.4, 100.0, 15.6),
        (120.0, 0.0, 0.0),
        (10.0, 40.0, 0.0),
    ]
    balance_df = run("soil_water_balance", hourly_data=rows).drop(
        "site_id", "demand_mm"
    )
    assert_same_rows(balance_df, [(day, *row) for day, row in zip(days, expected)])


def test_soil_water_balance_matches_reference_loop_over_forty_years(run):
    rng = random.Random(0)
    water = 50.0
    rows = []
    expected = []
    for day in dates(date(1931, 1, 1), 14_610):
        demand = rng.uniform(0, 6)
        rain = rng.choice([0, 0, 0, 11.0])
        water = min(water + rain - demand * min(1, water / 50), 100.0)
        rows.append(make_day_with_demand(day, demand, rain))
        expected.append((day, water))
    assert_same_rows(
        run("soil_water_balance", hourly_data=rows).select("date", "water_mm"), expected
    )


def test_onset_false_start_requires_seven_observed_dry_days(run):
    rows = make_daily_series(
        "precipitation", date(1969, 6, 1), [20, *[0.9] * 7, 1, 9.5, 9.5]
    )
    rows += make_daily_series(
        "precipitation", date(1969, 6, 1), [20, 0, 0, 0, None, 0, 0, 0, 0], site_id=2
    )
    rows += make_daily_series(
        "precipitation", date(1969, 11, 30), [20, *[0] * 7], site_id=3
    )
    expected = [
        (1, 1969, date(1969, 6, 9), 1),
        (2, 1969, date(1969, 6, 1), 0),
        (3, 1969, None, 1),
    ]
    assert_same_rows(run("rainy_season_onset", hourly_data=rows), expected)


def test_five_day_rainfall_window_is_assigned_to_its_end_year(run):
    rows = make_daily_series(
        "precipitation", date(1969, 12, 28), [50, 4, 3, 2, *[1] * 16, None, 0.9]
    )
    rows += make_daily_series("precipitation", date(1969, 1, 1), [0.5], site_id=2)
    expected = [
        (1, 1969, 4, 50.0, None, 4.0, 50.0),
        (1, 1970, 16, 1.0, 60.0, 4.0, 0.0),
        (2, 1969, 0, 0.5, None, None, 0.0),
    ]
    assert_same_rows(run("rainfall_extremes", hourly_data=rows), expected)


def test_crop_can_mature_on_day_180_but_not_day_181(run):
    rows = make_daily_series(
        "temperature_2m", date(1969, 1, 2), [20.1, 5, *[None] * 177, 19.9]
    )
    sowings = [
        (1, date(1969, 1, 2)),
        (1, date(1969, 1, 1)),
        (None, date(1969, 1, 2)),
        (1, None),
    ]
    plantings = [
        {"planting_id": i, "crop_id": 1, "site_id": site_id, "sown_on": sown_on}
        for i, (site_id, sown_on) in enumerate(sowings)
    ]
    expected = [(0, date(1969, 6, 30), 20.0, 3), (1, None, 10.1, 2), (2, None, 0.0, 0)]
    assert_same_rows(
        run("crop_maturity_dates", hourly_data=rows, plantings=plantings, crops=[CROP]),
        expected,
    )


def test_sowing_trial_prioritises_hazard_over_same_day_maturity_and_stops_at_horizon(
    run,
):
    rows = make_daily_series(
        "temperature_2m", date(1969, 1, 1), [20.1, 19.9, 31, 15, -0.1, 30, 15]
    )
    rows += make_daily_series(
        "temperature_2m", date(1969, 1, 31), [10] * 180, site_id=2
    )
    calendar_df = run("sowing_calendar", hourly_data=rows, crops=[CROP]).filter(
        "month <= 2"
    )
    assert_same_rows(
        calendar_df,
        [
            (1, 1, 1, 7, 2, 2, 2, 0, 1, 1.5),
            (2, 1, 1, 1, 0, 0, 0, 1, 0, None),
            (2, 1, 2, 28, 0, 0, 0, 0, 28, None),
        ],
    )


def test_failed_fetch_is_recovered_only_by_later_fetch_covering_full_range(run):
    week = {"start_date": date(1970, 7, 1), "end_date": date(1970, 7, 7)}
    responses = [
        make_response(1, None, **week),
        make_response(2, None, request_id=20, attempt=4, http_status=429, **week),
        make_response(3, None, request_id=20, attempt=5, http_status=None, **week),
        make_response(4, None, end_date=date(1970, 7, 6)),
        make_response(5, None, site_id=2, **week),
        make_response(
            6, None, start_date=date(1970, 1, 1), end_date=date(1970, 12, 31)
        ),
        make_response(7, None, http_status=429),
        make_response(8, None, http_status=500),
    ]
    report_df = run("failed_fetch_report", archive_responses=responses).drop(
        "site_id", "start_date", "end_date"
    )
    assert_same_rows(
        report_df,
        [
            (20, 2, 1, "gave_up", LOADED_AT + timedelta(minutes=6)),
            (7, 1, 1, "pending", None),
            (8, 1, 0, "refused", None),
        ],
    )


def test_sparse_year_counts_toward_solar_distribution_but_is_not_a_candidate(run):
    radiation_by_year = {1968: [1, 2, 3], 1969: [2, 4, 6], 1970: [2, 4, 6], 1971: [5]}
    rows = [
        hour(
            1,
            datetime(year, 7, day, hour_of_day),
            direct_radiation=radiation,
            diffuse_radiation=0,
        )
        for year, daily_values in radiation_by_year.items()
        for day, radiation in enumerate(daily_values, 1)
        for hour_of_day in range(24)
    ]
    # The empirical CDF is 1/3, 2/3 and 1 for both 1969 and 1970, versus 0.4, 0.7 and 1 across all years.
    assert_same_rows(
        run("typical_solar_year", hourly_data=rows), [(1, 7, 3, 1969, 0.1 / 3, 96.0)]
    )


def test_optimal_tilt_equals_latitude_at_equinox_noon_in_both_hemispheres(run):
    radiation_by_site = {1: (500, 0), 2: (500, 0), 3: (0, 1000), 4: (0, 0)}
    rows = [
        hour(
            site_id,
            date(1969, 3, 22),
            direct_radiation=direct,
            diffuse_radiation=diffuse,
        )
        for site_id, (direct, diffuse) in radiation_by_site.items()
    ]
    sites = [
        make_site(site_id, latitude, 0.0)
        for site_id, latitude in zip(radiation_by_site, (60.0, -60.0, 60.0, 60.0))
    ]
    study_df = run("panel_tilt_study", hourly_data=rows, sites=sites).filter(
        "best OR site_id = 3 AND tilt = 60"
    )
    assert_same_rows(
        study_df,
        [
            (1, 60, 1.0, True),
            (2, 60, 1.0, True),
            (3, 0, 1.0, True),
            (3, 60, 0.75, False),
            (4, 0, 0.0, True),
        ],
    )


def test_coverage_gaps_span_year_boundaries_and_extend_to_expected_range_bounds(run):
    timestamps = [
        "1968-01-01T00:30",
        "1968-12-31T22:00",
        "1968-12-31T22:00",
        "1969-01-01T02:00",
        "1969-06-01 00:00",
        "1971-01-01T00:00",
    ]
    sites = [
        make_site(1, first_year=1968, last_year=1969),
        make_site(2, first_year=1968, last_year=1968),
        make_site(3, first_year=1971),
    ]
    assert_same_rows(
        run(
            "coverage_gaps",
            hourly_data=[hour(1, timestamp) for timestamp in timestamps],
            sites=sites,
        ),
        [
            (1, datetime(1968, 1, 1, 1), datetime(1968, 12, 31, 21), 8781),
            (1, datetime(1968, 12, 31, 23), datetime(1969, 1, 1, 1), 3),
            (1, datetime(1969, 1, 1, 3), datetime(1969, 12, 31, 23), 8757),
            (2, datetime(1968, 1, 1), datetime(1968, 12, 31, 23), 8784),
        ],
    )
