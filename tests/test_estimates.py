"""Check estimates that have no exact SQL equivalent against their definitions or error bounds."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from tests.building import hour, make_readings_df
from tests.comparing import assert_same_rows, collect_tuples, select
from tilth.climate.districts import district_temperature_series
from tilth.climate.drought import standardised_precipitation_index
from tilth.climate.wind import fit_weibull, wind_weibull_fit
from tilth.functions.numbers import normal_quantile
from tilth.quality.coverage import approx_distinct_coverage
from tilth.quality.profiles import (
    PERCENTS,
    QUANTILE_VARIABLES,
    approx_variable_quantiles,
)
from tilth.solar.resource import approx_solar_exceedance


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(estimate: float, values, rank: float, tolerance: float) -> None:
    values = np.round(values, 6)
    estimate = round(estimate, 6)
    assert (
        np.mean(values < estimate) <= rank + tolerance
        and np.mean(values <= estimate) >= rank - tolerance
    )


def test_variable_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        (variable, year): values
        for variable in QUANTILE_VARIABLES
        for year, values in select(
            f"year(t), list({variable}) FROM $staged WHERE year(t) + {variable} IS NOT NULL GROUP BY 1",
            data_dir,
        )
    }
    estimates = defaultdict(list)
    for variable, year, percent, count, estimate in sorted(
        collect_tuples(approx_variable_quantiles(spark, data_dir))
    ):
        assert count == len(exact[variable, year])
        assert_rank_within(estimate, exact[variable, year], percent / 100, 0.005)
        estimates[variable, year].append(estimate)
    assert estimates.keys() == exact.keys()
    assert all(
        len(quantiles) == len(PERCENTS) and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_approx_distinct_count_is_within_five_percent(spark, data_dir):
    exact = select(
        "['district_year', 'district', 'year', 'all'][grouping(district_id, year(t)) + 1], district_id, year(t),"
        " count(*), count(DISTINCT (site_id, t))"
        " FROM $staged LEFT JOIN sites USING (site_id) WHERE t IS NOT NULL GROUP BY CUBE (district_id, year(t))",
        data_dir,
    )
    actual = {
        row[:4]: row[4]
        for row in collect_tuples(approx_distinct_coverage(spark, data_dir))
    }
    assert actual == {row[:4]: pytest.approx(row[4], rel=0.05, abs=3) for row in exact}


def test_solar_exceedance_rank_error_is_within_one_percent(spark, data_dir):
    exact = select(
        "district_id, month(date), list(radiation / 1000) FROM $days JOIN sites USING (site_id)"
        " WHERE radiation_hours = 24 AND district_id IS NOT NULL GROUP BY ALL ORDER BY ALL",
        data_dir,
    )
    actual = sorted(collect_tuples(approx_solar_exceedance(spark, data_dir)))
    for (*key, count, p50, p75, p90), (*exact_key, energies) in zip(
        actual, exact, strict=True
    ):
        assert (key, count) == (exact_key, len(energies))
        for estimate, rank in ((p50, 0.5), (p75, 0.25), (p90, 0.1)):
            assert_rank_within(estimate, energies, rank, 0.01)


def test_normal_quantile_matches_inverse_cdf(spark):
    probabilities = [1e-9, 1e-4, 0.0749, 0.075, 0.3, 0.5, 0.925, 0.9251, 1 - 1e-6]
    actual_df = (
        spark.range(1)
        .select(explode(lit(probabilities)).alias("p"))
        .select("p", normal_quantile("p"))
    )
    assert_same_rows(
        actual_df,
        [(p, NormalDist().inv_cdf(p)) for p in probabilities],
        tolerance=1e-13,
    )


def test_precipitation_index_uses_average_ranks(spark, data_dir):
    monthly_rates = select(
        "site_id, year(date), month(date), 24 * avg(precipitation) FROM $readings GROUP BY ALL"
        " HAVING count(precipitation) >= 48",
        data_dir,
    )
    expected = []
    for site_id, year, month, rate in monthly_rates:
        rates = sorted(
            round(other[3], 9)
            for other in monthly_rates
            if (other[0], other[2]) == (site_id, month)
        )
        rank = np.mean(
            [
                position
                for position, other in enumerate(rates, 1)
                if other == round(rate, 9)
            ]
        )
        probability = (
            float((rank - 0.44) / (len(rates) + 0.12)) if len(rates) >= 3 else None
        )
        spi = probability and NormalDist().inv_cdf(probability)
        expected.append((site_id, year, month, rate, len(rates), probability, spi))
    assert any(row[-1] for row in expected)
    assert_same_rows(standardised_precipitation_index(spark, data_dir), expected)


def fit_weibull_by_bisection(site_id: int, speeds: list[float]) -> tuple:
    normalised = np.array(speeds) / max(speeds)
    low = 1e-3
    high = 1e9
    for _ in range(100):
        shape = math.sqrt(low * high)
        likelihood_lhs = (
            np.average(np.log(normalised), weights=normalised**shape) - 1 / shape
        )
        low, high = (
            (shape, high)
            if likelihood_lhs < np.log(normalised).mean()
            else (low, shape)
        )
    scale = float(max(speeds) * np.mean(normalised**shape) ** (1 / shape))
    return site_id, len(speeds), shape, scale, scale * math.log(100) ** (1 / shape)


def test_weibull_fit_solves_the_likelihood_equation(spark, data_dir):
    speeds = select(
        "site_id, list(wind_speed_10m) FROM $readings WHERE wind_speed_10m > 0 AND wind_speed_10m_unit = 'km/h'"
        " GROUP BY 1 HAVING count(*) >= 30 AND count(DISTINCT wind_speed_10m) > 1",
        data_dir,
    )
    assert_same_rows(
        wind_weibull_fit(spark, data_dir),
        [fit_weibull_by_bisection(*row) for row in speeds],
    )


def test_weibull_fit_handles_extreme_samples_and_skips_constant_or_small_ones(spark):
    valid_samples = {
        1: [50.0] * 400 + [49.9],
        2: [1.0] * 400 + [900.0],
        3: [10.0**power for power in range(-15, 15)],
    }
    samples = {**valid_samples, 4: [7.0] * 50, 5: [float(speed) for speed in range(30)]}
    rows = [
        hour(
            site_id,
            datetime(1969, 1, 1) + timedelta(hours=hour_offset),
            wind_speed_10m=speed,
        )
        for site_id, speeds in samples.items()
        for hour_offset, speed in enumerate(speeds)
    ]
    assert_same_rows(
        fit_weibull(make_readings_df(spark, rows)),
        [fit_weibull_by_bisection(*entry) for entry in valid_samples.items()],
    )


def test_district_series_matches_least_squares_solution(spark, data_dir):
    districts = select(
        "district_id, list(site_id), list(date), list(temperature) FROM $days JOIN sites USING (site_id)"
        " WHERE temperature + district_id IS NOT NULL GROUP BY 1",
        data_dir,
    )
    expected = []
    for district_id, site_ids, days, temperatures in districts:
        unique_days, unique_sites = sorted(set(days)), sorted(set(site_ids))
        design = np.hstack(
            [np.equal.outer(days, unique_days), np.equal.outer(site_ids, unique_sites)]
        ).astype(float)
        penalty = np.diag([0] * len(unique_days) + [1] * len(unique_sites))
        levels = np.linalg.solve(
            design.T @ design + penalty, design.T @ temperatures
        ).tolist()
        expected += [
            (district_id, day, days.count(day), level + 273.15)
            for day, level in zip(unique_days, levels)
        ]
    assert_same_rows(district_temperature_series(spark, data_dir), expected)
