"""Tests for planning and quality jobs on small synthetic cases with hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.building import (
    LOADED_AT,
    dates,
    frame,
    hour,
    append_tables,
    make_readings_df,
    make_site,
)
from tests.comparing import assert_same_rows, collect_tuples
from tilth.crops.disease import find_wet_leaf_periods, leaf_wetness_periods
from tilth.crops.irrigation import Pump, size_solar_pumps, solar_irrigation_sizing
from tilth.quality.clocks import check_clocks, load_clock_check
from tilth.quality.repairs import measure_unit_mixups
from tilth.solar.storage import size_storage, solar_storage_sizing

NEW_YEAR = date(1970, 1, 1)


def make_hourly_timestamps(day: date) -> list[datetime]:
    return [
        datetime(day.year, day.month, day.day, hour_of_day) for hour_of_day in range(24)
    ]


def make_uniform_day(day: date, kwh: float, **values) -> list[dict]:
    return [
        hour(1, time, direct_radiation=kwh * 1000 / 24, diffuse_radiation=0.0, **values)
        for time in make_hourly_timestamps(day)
    ]


def test_flags_load_with_clock_ninety_minutes_ahead(spark):
    def make_load(loaded_at: datetime, solar_noon: float) -> list[dict]:
        # The equation of time is close to zero in mid-April.
        sun_factors = {
            time: max(math.cos((time.hour - solar_noon) * math.pi / 12), 0.0)
            for time in make_hourly_timestamps(date(1969, 4, 15))
        }
        return [
            hour(
                1, time, loaded_at, direct_radiation=800 * factor, diffuse_radiation=0.0
            )
            for time, factor in sun_factors.items()
        ]

    staged = frame(
        spark,
        "hourly_data",
        make_load(LOADED_AT, 12.0) + make_load(LOADED_AT + timedelta(days=1), 13.5),
    )
    sites = frame(spark, "sites", [make_site(1, 20.0, 82.5, utc_offset_seconds=19800)])
    actual = collect_tuples(
        check_clocks(staged, sites)
        .orderBy("ingested_at")
        .select("lag_minutes", "suspect")
    )
    assert actual == [
        (pytest.approx(0, abs=1), False),
        (pytest.approx(90, abs=1), True),
    ]


def test_battery_deficit_accumulates_across_partial_recharge(spark):
    days = dates(NEW_YEAR, 7)
    rows = [
        row
        for day, kwh in zip(days, [9, 1, 2, 5, 1, 8, 9])
        for row in make_uniform_day(day, kwh)
    ]
    assert_same_rows(
        size_storage(make_readings_df(spark, rows)),
        [(1, 7, 1.0, 4.0, 3.0 + 2.0 - 1.0 + 3.0, days[4], 1.75)],
    )


def test_battery_deficit_carries_over_short_gap_and_resets_after_long_gap(spark):
    kwh_by_day = {
        date(1970, 1, 1): 1,
        date(1970, 1, 9): 1,
        date(1970, 1, 18): 1,
        date(1970, 1, 19): 17,
    }
    readings = make_readings_df(
        spark,
        [row for day, kwh in kwh_by_day.items() for row in make_uniform_day(day, kwh)],
    )
    assert_same_rows(
        size_storage(readings), [(1, 4, 4 / 11, 4.0, 6.0, date(1970, 1, 9), 1.5)]
    )


def test_rain_reduces_only_subsequent_irrigation_demand(spark):
    rows = [
        row
        for day, mm in zip(dates(NEW_YEAR, 4), [0, 0, 100, 0])
        for row in make_uniform_day(
            day, 4.9, temperature_2m=22.2, precipitation=mm / 24
        )
    ]
    planting = {
        "site_id": 1,
        "crop_id": 1,
        "sown_on": NEW_YEAR,
        "harvested_on": date(1970, 1, 8),
        "area_ha": 2.0,
    }
    actual = size_solar_pumps(
        make_readings_df(spark, rows),
        frame(
            spark,
            "plantings",
            [
                {"planting_id": 1, **planting},
                {"planting_id": 2, **planting, "site_id": None},
            ],
        ),
        frame(spark, "site_soils", [{"site_id": 1, "water_capacity_mm": 10.0}]),
        frame(spark, "crop_water", [{"crop_id": 1, "water_coefficient": 1.25}]),
        Pump(head_m=36.0, efficiency=0.5),
    )
    # The crop uses 4.86 mm a day and the soil supplies 5 mm, so only the second day needs irrigation: 4.72 mm.
    assert_same_rows(
        actual,
        [
            (1, 8, 4, 0.5, 94.4, 188.8, 94.4 * 0.1962 / 4.9),
            (2, 8, 0, 0.0, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        solar_storage_sizing,
        solar_irrigation_sizing,
        load_clock_check,
        leaf_wetness_periods,
    ],
)
def test_results_unaffected_by_units_duplicates_and_missing_night_hour(
    spark, tmp_path, job
):
    def make_reading(time: datetime, is_metric: bool) -> dict:
        celsius = 10.0 + time.hour / 2
        mm = 0.1 * (9 <= time.hour <= 16)
        radiation = max(math.cos((time.hour - 12) * math.pi / 12), 0.0) * (
            200 if 3 <= time.day <= 7 else 900
        )
        values = (
            (celsius, "°C", mm, "mm")
            if is_metric
            else (celsius * 1.8 + 32, "°F", mm / 25.4, "inch")
        )
        columns = (
            "temperature_2m",
            "temperature_2m_unit",
            "precipitation",
            "precipitation_unit",
        )
        return hour(
            1,
            time,
            direct_radiation=radiation,
            diffuse_radiation=0.0,
            **dict(zip(columns, values))
        )

    times = [time for day in dates(NEW_YEAR, 9) for time in make_hourly_timestamps(day)]
    dirty_times = [time for time in times if time != datetime(1970, 1, 5, 2)] + [
        datetime(1970, 1, 2, 9)
    ] * 4
    reference_tables = {
        "sites": [make_site(1, 20.0, 0.0)],
        "plantings": [
            {
                "planting_id": 1,
                "site_id": 1,
                "sown_on": NEW_YEAR,
                "harvested_on": date(1970, 1, 9),
                "area_ha": 1.0,
            }
        ],
        "site_soils": [{"site_id": 1, "water_capacity_mm": 4.0}],
        "crop_water": [],
    }
    expected = job(
        spark,
        append_tables(
            tmp_path / "sound",
            hourly_data=[make_reading(time, True) for time in times],
            **reference_tables
        ),
    )
    actual = job(
        spark,
        append_tables(
            tmp_path / "flawed",
            hourly_data=[make_reading(time, False) for time in dirty_times],
            **reference_tables
        ),
    )
    assert not expected.isEmpty()
    assert_same_rows(actual.drop("coverage"), expected.drop("coverage"))


def test_leaf_wetness_risk_requires_sustained_warmth(spark):
    night_hours = [
        datetime(1969, 12, 31, 20) + timedelta(hours=offset) for offset in range(7)
    ]
    rows = [
        hour(1, time, relative_humidity_2m=90, temperature_2m=20.0)
        for time in night_hours
    ]
    rows += [
        hour(2, time, precipitation=0.5, temperature_2m=-1.0) for time in night_hours
    ]
    rows += [
        hour(3, time, relative_humidity_2m=89 if time.hour == 23 else 100)
        for time in night_hours
    ]
    assert_same_rows(
        find_wet_leaf_periods(make_readings_df(spark, rows)),
        [
            (1, night_hours[0], night_hours[-1], 7, None, 140.0, True),
            (2, night_hours[0], night_hours[-1], 7, 3.5, 0.0, False),
        ],
    )


def test_unit_mixups_exclude_rows_superseded_by_later_load(spark):
    rows = [
        hour(site_id, NEW_YEAR, temperature_2m=68.0, temperature_2m_unit="°F")
        for site_id in (1, 2)
    ]
    rows.append(
        hour(
            2,
            NEW_YEAR,
            LOADED_AT + timedelta(days=1),
            temperature_2m=20.0,
            temperature_2m_unit="°C",
        )
    )
    actual = measure_unit_mixups(frame(spark, "hourly_data", rows))
    assert_same_rows(actual, [(1, 1970, 1, 1, 1, 58.0, 10.0, None, None)])
