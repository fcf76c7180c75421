"""Tests for the solar resource map, using synthetic sites with known ground-truth radiation."""

import math
import random
from datetime import date

import numpy as np
import pytest

from tests.building import dates, frame, make_site
from tests.comparing import collect_tuples
from tilth.solar.atlas import map_solar_energy, solar_resource_map

JUNE = dates(date(1969, 6, 1), 30)


def build_solar_map(spark, positions: list[tuple], daily_kwh_fn):
    daily_rows = [
        (site_id, day, 1000.0 * daily_kwh_fn(*position), 24)
        for site_id, position in enumerate(positions)
        for day in JUNE
    ]
    return map_solar_energy(
        spark.createDataFrame(
            daily_rows,
            "site_id bigint, date date, radiation double, radiation_hours bigint",
        ),
        frame(
            spark,
            "sites",
            [
                make_site(site_id, *position)
                for site_id, position in enumerate(positions)
            ],
        ),
    ).toPandas()


def test_interpolated_cells_are_within_reported_uncertainty(spark):
    def compute_true_daily_kwh(latitude: float, longitude: float) -> float:
        return 5 + math.sin(2 * latitude) + math.cos(2 * (longitude % 360))

    rng = random.Random(0)
    positions = [
        (rng.uniform(9, 12), (rng.uniform(178.5, 181.5) + 180) % 360 - 180)
        for _ in range(150)
    ]
    cells = build_solar_map(
        spark,
        positions,
        lambda *position: compute_true_daily_kwh(*position) + rng.gauss(0, 0.5),
    )
    true_kwh = 30 * np.array(
        [
            compute_true_daily_kwh(*centre)
            for centre in zip(cells.latitude, cells.longitude)
        ]
    )
    error = (cells.energy_kwh - true_kwh).abs()
    is_near_site = cells.nearest_km < 20
    assert cells.longitude.min() < -179 and cells.longitude.max() > 179
    assert error[is_near_site].mean() < 0.2 * np.abs(true_kwh - true_kwh.mean()).mean()
    assert (
        error[is_near_site] <= 2 * cells.uncertainty_kwh[is_near_site]
    ).mean() >= 0.9
    assert (
        cells.uncertainty_kwh[cells.nearest_km > 40].min()
        > cells.uncertainty_kwh[cells.nearest_km < 10].max()
    )


@pytest.mark.parametrize("position", [(0.0, 0.0), (-70.3, 179.9), (89.8, 20.0)])
def test_colocated_sites_populate_exactly_the_cells_within_radius(spark, position):
    cells = build_solar_map(spark, [position] * 40, lambda *_: 4.0)
    latitudes, longitudes = np.meshgrid(
        np.arange(-89.875, 90, 0.25), np.arange(-179.875, 180, 0.25)
    )
    (lat_rad, lon_rad), grid_rad = np.radians(position), np.radians(
        [latitudes, longitudes]
    )
    cosine = np.sin(lat_rad) * np.sin(grid_rad[0]) + np.cos(lat_rad) * np.cos(
        grid_rad[0]
    ) * np.cos(grid_rad[1] - lon_rad)
    within_radius = 6371 * np.sqrt(2 - 2 * cosine) <= 60
    assert sorted(zip(cells.latitude, cells.longitude)) == sorted(
        zip(latitudes[within_radius], longitudes[within_radius])
    )
    assert (
        np.allclose(cells.energy_kwh, 120)
        and set(cells.sites) == {40}
        and (cells.uncertainty_kwh > 0).all()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_cell_has_one_finite_value_per_month(spark, request, tables):
    cells = collect_tuples(solar_resource_map(spark, request.getfixturevalue(tables)))
    assert len({cell[:3] for cell in cells}) == len(cells) > 0
    assert np.isfinite(cells).all() and min(cell[4] for cell in cells) > 0
