"""Synthetic data for a small network of sites, covering every edge case the input schemas allow.

Sites lie near a pole, across the antimeridian and at identical coordinates. Records span the Unix epoch,
a leap day and a daylight saving transition. Some readings are not on the hour, a few have boundary
timestamps, and a third of all hourly rows are duplicates of a single row.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.building import LOADED_AT, dates, document, hour, make_response, make_site

SITES = [
    make_site(
        1, 16.2, 40.2, district_id=1, site_name="Well ", first_year=1968, last_year=1971
    ),
    make_site(2, 16.2, 40.2, district_id=1, site_name="well", utc_offset_seconds=19800),
    make_site(3, 16.5, 40.3, district_id=1),
    make_site(4, 16.85, 40.4, district_id=2),
    make_site(5, 16.3, 40.1),
    make_site(-6, -39.8, 179.95, district_id=3, utc_offset_seconds=43200),
    make_site(5000, -39.8, -179.9, district_id=3, utc_offset_seconds=43200),
    make_site(2**40, -39.9, 180.0, district_id=3, first_year=1971, last_year=1970),
    make_site(9, 89.9, 10.0, district_id=4),
    make_site(10, 89.9, -170.0, district_id=4),
    make_site(11, 0.0, None, district_id=4),
    make_site(12, None, None, first_year=1972, last_year=1972),
    make_site(13, 50.0, 8.0, district_id=5),
]
UNLISTED, UNFETCHED = 99, 13
DATE_RANGES = [
    (date(1968, 2, 27), 4),
    (date(1968, 4, 27), 2),
    (date(1968, 11, 18), 16),
    (date(1969, 10, 20), 76),
    (date(1970, 11, 20), 12),
]
INVALID_TIMES = [
    None,
    "",
    "n/a",
    "1969-02-30T01:00",
    "1969-11-01T24:00",
    "1969-11-01T01:00\n",
    " 1969-11-01T01:00",
    "1969-11-01 01:00",
    "1969-11-1T01:00",
    "1969-11-01T01:00:00",
    "1969-11-01T01:00Z",
    "1969-11-01",
]
BOUNDARY_KEYS = [
    (-(2**63), "0001-01-01T00:00"),
    (1, "1582-10-10T12:00"),
    (2**63 - 1, "9999-12-31T23:00"),
]
NUMERIC_STRINGS = [None, "", "n/a", "21,5", " 21.5 ", "-3", "1e1", ".5", "7d", "18.25"]
CROPS = [
    {
        "crop_id": 1,
        "season_start_month": 6,
        "season_end_month": 11,
        "base_temperature": 10.0,
        "maturity_gdd": 300.0,
    },
    {
        "crop_id": 2,
        "season_start_month": 11,
        "season_end_month": 2,
        "base_temperature": 0.0,
        "maturity_gdd": 90.0,
    },
    {
        "crop_id": 3,
        "season_start_month": 12,
        "season_end_month": 11,
        "base_temperature": 30.0,
        "maturity_gdd": 0.0,
    },
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    staged_site_ids = [
        site["site_id"] for site in SITES if site["site_id"] != UNFETCHED
    ] + [UNLISTED]
    hourly_rows = [
        row
        for site_id in staged_site_ids
        for row in _generate_hourly_rows(rng, site_id)
    ]
    hourly_rows += [hour(98, time, temperature_2m=50.0) for time in INVALID_TIMES]
    hourly_rows += [
        hour(site_id, time, **_values(rng, 38.0, True, False))
        for site_id, time in BOUNDARY_KEYS
    ]
    hourly_rows += [hourly_rows[0]] * (len(hourly_rows) // 2)
    rng.shuffle(hourly_rows)
    return {
        "hourly_data": hourly_rows,
        "daily_data": [
            row
            for site_id in [*staged_site_ids, UNFETCHED]
            for row in _generate_daily_rows(rng, site_id)
        ],
        "archive_responses": _generate_responses(rng),
        "sites": SITES,
        "plantings": [
            _generate_planting(rng, planting_id) for planting_id in range(150)
        ],
        "crops": [
            {**crop, "crop_name": "made up", "heat_threshold": 30.0} for crop in CROPS
        ],
        "site_soils": [
            {"site_id": site_id, "water_capacity_mm": mm}
            for site_id, mm in ((1, 10.0), (2, None), (UNLISTED, 40.0))
        ],
        "crop_water": [{"crop_id": 1, "water_coefficient": 1.2}, {"crop_id": 2}],
    }


def _all_dates() -> list[date]:
    return [
        day
        for start_date, num_days in DATE_RANGES
        for day in dates(start_date, num_days)
    ]


def _random_load_time(rng: random.Random) -> datetime:
    return LOADED_AT + timedelta(
        days=rng.choice([0, 0, 20, 31, 40]), hours=rng.choice([0, 5])
    )


def _generate_hourly_rows(rng: random.Random, site_id: int) -> list[dict]:
    rows, base_temp, rainy = [], 20.0, False
    for day in _all_dates():
        if rng.random() < 0.25:
            base_temp = rng.choice([-2.0, 5.0, 20.0, 35.0, 38.0, 38.0])
        if rng.random() < 0.15:
            rainy = not rainy
        scenario = rng.choices(
            ["whole", "patchy", "stuck", "blank", "missing"], [24, 8, 2, 1, 1]
        )[0]
        times = [
            datetime(day.year, day.month, day.day, hr)
            for hr in range(24 if scenario != "missing" else 0)
        ]
        if scenario == "patchy":
            times = rng.sample(times, 9) + [
                time + timedelta(minutes=30) for time in times[9:13]
            ]
        for ingested_at in sorted(
            {_random_load_time(rng) for _ in range(rng.choice([1, 1, 1, 2, 4]))}
        ):
            for time in times:
                values = (
                    {}
                    if scenario == "blank"
                    else _values(rng, base_temp, rainy, patchy=scenario == "patchy")
                )
                if scenario == "stuck":
                    values["temperature_2m"] = base_temp
                rows.append(hour(site_id, time, ingested_at, **values))
            times = times[: rng.choice([5, 24])]
    return rows + [
        hour(site_id, time, **_values(rng, 40.0, True, False)) for time in INVALID_TIMES
    ]


def _values(rng: random.Random, base_temp: float, rainy: bool, patchy: bool) -> dict:
    temp_offset = rng.choices(
        [0.0, 0.1, -0.3, 2.2, 8.0, 8.1, -12.0], [9, 9, 9, 9, 1, 1, 1]
    )[0]
    values = {
        "temperature_2m": round(base_temp + temp_offset, 1),
        "temperature_2m_unit": rng.choices(["°C", "°F", "K"], [30, 1, 1])[0],
        "dew_point_2m": base_temp - 1,
        "relative_humidity_2m": rng.randint(-1, 102),
        "precipitation": rng.choice([0.0, 0.0, 0.1, 0.7, 2.5, -0.1]) if rainy else 0.0,
        "precipitation_unit": rng.choice(["mm", "mm", "inch", ""]),
        "rain": rng.choices([0.0, 0.2], [20, 1])[0],
        "pressure_msl": rng.uniform(990, 1030),
        "cloud_cover": rng.randint(0, 100),
        "wind_speed_10m": rng.choice(
            [0.0, 1.9, 2.0, -1.0, round(rng.uniform(0, 40), 1)]
        ),
        "wind_speed_10m_unit": rng.choices(["km/h", "m/s", "mph", "kn"], [12, 1, 1, 1])[
            0
        ],
        "wind_direction_10m": rng.choice(
            [0, 11, 12, 349, 360, 361, rng.randint(0, 360)]
        ),
        "soil_temperature_6cm": rng.choice(NUMERIC_STRINGS),
        "precipitation_probability": rng.choice(NUMERIC_STRINGS),
        "is_day": rng.randint(0, 1),
        "sunshine_duration": (
            rng.choice([0.0, 1800.5, 3600.0, 3601.0]) if base_temp > 0 else 0.0
        ),
        "direct_radiation": float(rng.randint(-5, 900)) if base_temp > 0 else 0.0,
        "diffuse_radiation": float(rng.randint(-5, 200)) if base_temp > 0 else 0.0,
    }
    return {
        name: value
        for name, value in values.items()
        if not (patchy and rng.random() < 0.15)
    }


def _generate_daily_rows(rng: random.Random, site_id: int) -> list[dict]:
    rows = [
        {"site_id": site_id, "time": time, "ingested_at": LOADED_AT}
        for time in (None, "1969-02-30", "1969-11-1")
    ]
    for day in _all_dates():
        for ingested_at in sorted(
            {_random_load_time(rng) for _ in range(rng.choice([0, 1, 1, 1, 2]))}
        ):
            row = {
                "site_id": site_id,
                "time": str(day),
                "sunrise": rng.choices(
                    [f"{day}T06:00", f"{day}T05:41", f"{day} 05:41", None], [5, 5, 1, 1]
                )[0],
                "sunset": f"{day}T18:00",
                "daylight_duration": rng.choices(
                    [rng.uniform(3e4, 5e4), 0.0, None], [10, 1, 1]
                )[0],
                "ingested_at": ingested_at + timedelta(seconds=2),
            }
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_valid_body() -> dict:
        day = rng.choice([*_all_dates()[::9], date(1972, 7, 1)])
        times = [f"{day}T{hr:02d}:00" for hr in range(rng.randint(1, 6))]
        if rng.random() < 0.25:
            times.insert(
                rng.randint(0, 1), rng.choice(INVALID_TIMES + ["1969/11/01T01:00"])
            )
        return document(
            times,
            [str(day)] * rng.choice([0, 1, 1, 1]),
            temperature_2m=[rng.choice([None, 20, 31.5]) for _ in times],
            precipitation=[rng.choice([None, 0.0, 1.5]) for _ in times],
            cloud_cover=[rng.randint(0, 100) for _ in times],
            soil_temperature_6cm=[None] * len(times),
            **rng.choice([{}, {}, {"wind.gusts": [1]}, {"Rain": []}]),
        )

    def make_invalid_body() -> str | dict | None:
        valid = make_valid_body()
        unrelated = [None, " \n", "null", "{ }", "[]", "<html>", '{"error": true}']
        malformed = [json.dumps(valid)[:-9], json.dumps(valid) + "x"]
        incomplete = [
            {**valid, "daily": []},
            {**valid, "hourly_units": None},
            document([]),
            document(["a"], rain=[]),
        ]
        return rng.choice(unrelated + malformed + incomplete)

    rows = []
    for response_id in range(300):
        start_date = date(1969, 12, 25) + timedelta(days=rng.randint(0, 9))
        body = (
            json.dumps(make_valid_body(), indent=rng.choice([None, 1]))
            if rng.random() < 0.7
            else make_invalid_body()
        )
        overrides = {
            "request_id": rng.randint(0, 180),
            "site_id": rng.choice([1, 1, 1, 2, 5000, 77]),
            "start_date": start_date,
            "end_date": start_date + timedelta(days=rng.choice([-8, 0, 3, 9, 40])),
            "attempt": rng.randint(1, 5),
            "fetched_at": _random_load_time(rng)
            + timedelta(days=rng.choice([0, 0, 33])),
            "http_status": rng.choices([200, 429, 500, None], [7, 1, 1, 1])[0],
        }
        rows.append(make_response(response_id, body, **overrides))
    return rows


def _generate_planting(rng: random.Random, planting_id: int) -> dict:
    nearby_site = rng.choice(SITES[:10])
    sown_on = rng.choice(_all_dates()) - timedelta(days=rng.choice([0, 0, 30, 170]))
    fields = {
        "site_id": rng.choice(
            [nearby_site["site_id"], nearby_site["site_id"], UNLISTED, UNFETCHED]
        ),
        "crop_id": rng.randint(1, 4),
        "latitude": nearby_site["latitude"] - rng.choice([0.0, 0.1, 0.25, 2.0]),
        "longitude": nearby_site["longitude"],
        "sown_on": sown_on,
        "harvested_on": sown_on + timedelta(days=rng.choice([-1, 0, 20, 90, 400])),
        "yield_t_ha": rng.uniform(0, 9),
    }
    populated_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.05
    }
    return {
        "planting_id": planting_id,
        "area_ha": [2.5, 0.4, 30.0, 0.0, None][planting_id % 5],
        **populated_fields,
    }
