"""Test the Palmer index on synthetic 40-year climate series and check its three recurrences step by step."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from tests.building import make_daily_summary_df, frame, hour, make_site
from tests.comparing import assert_same_rows, collect_tuples, select
from tilth.climate import palmer
from tilth.operators.recurrence import SeriesBatch

PALMER_FACTORS = (palmer.PALMER_SLOPE, palmer.PALMER_INTERCEPT) * 2
DROUGHT_YEARS = (1950, 1951)
WET_YEARS = (1960, 1961)


def climate(site_id: int, mm_per_hour: float, years=range(1931, 1971)) -> list[dict]:
    """Generate a synthetic climate series with two readings per month."""
    rng, rows = random.Random(site_id), []
    for year in years:
        rain_factor = (
            0.15 if year in DROUGHT_YEARS else 2.0 if year in WET_YEARS else 1.0
        )
        for month in range(1, 13):
            seasonality = math.sin(month * math.pi / 6)
            rain = (
                mm_per_hour
                * rain_factor
                * (1 + seasonality / 2)
                * rng.gammavariate(6, 1 / 6)
            )
            for hour_of_day, temperature in (
                (5, 12 + 5 * seasonality),
                (14, 24 + 5 * seasonality),
            ):
                timestamp = datetime(year, month, 15, hour_of_day)
                rows.append(
                    hour(
                        site_id,
                        timestamp,
                        temperature_2m=temperature,
                        precipitation=rain,
                    )
                )
    return rows


def run_palmer_index(spark, rows: list[dict], **options):
    """Compute the Palmer index, scaling each day from ``climate`` up to a fully observed month."""
    sites = [make_site(site_id, 20.0, district_id=1) for site_id in (1, 2, 3, 4)] + [
        make_site(5)
    ]
    daily_df = make_daily_summary_df(spark, rows)
    daily_df = daily_df.withColumns(
        {
            name: daily_df[name] * 372
            for name in ("precipitation", "precipitation_hours")
        }
    )
    return (
        palmer.compute_palmer_index(daily_df, frame(spark, "sites", sites), **options)
        .orderBy("site_id", "year", "month")
        .toPandas()
    )


@pytest.fixture(scope="module")
def index(spark):
    return run_palmer_index(
        spark,
        climate(1, 0.05)
        + climate(2, 0.3)
        + climate(3, 0.1, [1950])
        + climate(4, 0.1, [1950, 1960])
        + climate(5, 0.1),
    )


@pytest.mark.parametrize("site_id", [1, 2])
def test_arid_and_humid_sites_are_calibrated_to_same_scale(index, site_id):
    site_pdf = index[index.site_id == site_id]
    assert len(site_pdf) == 480 and set(site_pdf.calibration_years) == {40}
    # The arid site needs a wider tolerance: its 98th percentile jumps from about 3.3 to 4.4 as Z is rescaled.
    assert np.percentile(site_pdf.pdsi, [2, 98]) == pytest.approx(
        [-4, 4], abs=0.45 if site_id == 1 else 0.25
    )
    assert np.abs(
        np.percentile(site_pdf.pdsi, [2, 98]) - [-4, 4]
    ).max() == pytest.approx(site_pdf.calibration_miss.max(), abs=1e-9)
    assert site_pdf.groupby("month").departure_mm.mean().abs().max() < 1e-9
    assert site_pdf.year[site_pdf.pdsi.idxmin()] in (1951, 1952) and site_pdf.year[
        site_pdf.pdsi.idxmax()
    ] in (1961, 1962)


def reference_palmer_index(
    z_values, wet_slope, wet_intercept, dry_slope, dry_intercept
) -> list[float]:
    """Compute reference PDSI values by applying Palmer's spell and backtracking rules month by month."""
    wet = dry = spell = relief = 0.0
    values, backtrack_stack = [], []
    for z in z_values:
        wet = max((wet_intercept * wet + z) / (wet_slope + wet_intercept), 0)
        dry = min((dry_intercept * dry + z) / (dry_slope + dry_intercept), 0)
        sign, (slope, intercept) = np.sign(spell), (
            (wet_slope, wet_intercept) if spell > 0 else (dry_slope, dry_intercept)
        )
        spell = (intercept * spell + z) / (slope + intercept)
        relief = relief + slope / 2 - sign * z
        if sign and relief <= 0:
            wet = 0
            dry = 0
            relief = 0
            value = spell
            backtrack_sign = 0
        elif sign * spell > 0.5:
            value, backtrack_sign = spell, None
        elif wet >= 0.5:
            wet, spell, relief, value, backtrack_sign = 0, wet, 0, wet, 1
        elif dry <= -0.5:
            dry, spell, relief, value, backtrack_sign = 0, dry, 0, dry, -1
        else:
            spell = 0
            relief = 0
            value = max(wet, dry, key=abs)
            backtrack_sign = None if wet and dry else 1 if wet else -1
        values.append(value)
        if backtrack_sign is None:
            backtrack_stack.append((len(values) - 1, wet, dry))
        while backtrack_sign is not None and backtrack_stack:
            month, prior_wet, prior_dry = backtrack_stack.pop()
            if backtrack_sign:
                values[month], backtrack_sign = (
                    (prior_wet, 1)
                    if (prior_wet and backtrack_sign > 0) or not prior_dry
                    else (prior_dry, -1)
                )
    return values


@pytest.mark.parametrize(
    ("site_id", "years"),
    [(1, range(1931, 1971)), (2, range(1931, 1971)), (4, [1950]), (4, [1960])],
)
def test_pdsi_matches_reference_given_output_z_index_and_duration_factors(
    index, site_id, years
):
    site_pdf = index[(index.site_id == site_id) & index.year.isin(years)]
    assert site_pdf.pdsi.tolist() == pytest.approx(
        reference_palmer_index(
            site_pdf.z_index, *site_pdf[palmer.DURATION_FACTOR_COLUMNS].iloc[0]
        )
    )


def test_short_records_use_same_method_and_report_calibration_quality(index):
    one_year_pdf, two_year_pdf, no_location_pdf = (
        index[index.site_id == site_id] for site_id in (3, 4, 5)
    )
    assert (
        set(one_year_pdf.calibration_years) == {1}
        and set(one_year_pdf.pdsi) == {0}
        and set(one_year_pdf.calibration_miss) == {4}
    )
    assert (
        not one_year_pdf.wet_fitted.any()
        and tuple(one_year_pdf[palmer.DURATION_FACTOR_COLUMNS].iloc[0])
        == PALMER_FACTORS
    )
    assert ((two_year_pdf.pdsi < 0) == (two_year_pdf.year == 1950)).all()
    assert len(no_location_pdf) == 480 and no_location_pdf.pdsi.isna().all()


def test_calibration_is_pooled_by_district_when_enabled(spark):
    pooled_pdf = run_palmer_index(
        spark, climate(3, 0.1, [1950]) + climate(4, 0.1, [1960]), pool_districts=True
    )
    assert (
        set(pooled_pdf.calibration_years) == {2}
        and ((pooled_pdf.pdsi < 0) == (pooled_pdf.site_id == 3)).all()
    )


def test_missing_precipitation_is_imputed_from_monthly_climatology(spark):
    rows = [
        hour(
            1,
            datetime(1950, 6, day, hour_of_day),
            precipitation=0.1,
            temperature_2m=20.0,
        )
        for day in range(1, 31)
        for hour_of_day in range(24)
    ]
    rows += [
        hour(1, datetime(1951, 6, 1), precipitation=0.1),
        hour(1, datetime(1952, 6, 1)),
    ]
    actual_df = palmer.compute_palmer_index(
        make_daily_summary_df(spark, rows), frame(spark, "sites", [make_site(1, 20.0)])
    )
    assert_same_rows(
        actual_df.select("year", "coverage", "precipitation_mm"),
        [(1950, 1.0, 72.0), (1951, 1 / 720, 72.0), (1952, 0.0, 72.0)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sparse_records_yield_one_row_per_site_month_with_bounded_pdsi(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = collect_tuples(
        palmer.palmer_drought_severity(spark, data_dir).select(
            "site_id", "year", "month", "pdsi"
        )
    )
    assert_same_rows(
        [row[:3] for row in actual],
        select("DISTINCT site_id, year(date), month(date) FROM $days", data_dir),
    )
    assert 0 < max(abs(row[3]) for row in actual if row[3] is not None) < 10


def test_water_balance_conserves_mass():
    rng = np.random.default_rng(0)
    rain = rng.exponential(70, 500)
    demand = rng.uniform(0, 200, 500)
    capacity = np.repeat([150.0, 20.0], [300, 200])
    balance = palmer._compute_water_balance(
        SeriesBatch(np.array([0, 300]), np.array([300, 200])), rain, demand, capacity
    )
    (
        topsoil,
        subsoil,
        evaporation,
        recharge,
        runoff,
        loss,
        potential_recharge,
        initial_storage,
        potential_loss,
    ) = balance
    assert rain + loss == pytest.approx(evaporation + recharge + runoff)
    assert topsoil + subsoil == pytest.approx(initial_storage + recharge - loss)
    assert (
        initial_storage[1:300] == pytest.approx((topsoil + subsoil)[:299])
        and initial_storage[300] == 20
    )
    assert (
        balance.min() > -1e-9
        and topsoil.max() <= 25.4 + 1e-9
        and subsoil.max() <= 124.6 + 1e-9
    )
    assert (
        (recharge <= potential_recharge).all()
        and (loss <= potential_loss + 1e-9).all()
        and (evaporation <= demand).all()
    )


def run_severity(z_values: list[float]) -> np.ndarray:
    num_months = len(z_values)
    factors = [np.full(num_months, factor) for factor in PALMER_FACTORS]
    return palmer._compute_severity(
        SeriesBatch(np.array([0]), np.array([num_months])),
        np.ones(num_months, bool),
        np.array(z_values),
        *factors
    )


def test_backtracking_reassigns_wet_month_only_if_drought_ends():
    drought = [-2.0, -2.0 * 0.897 - 2.0]
    interrupted = drought[1] * 0.897 + 1.0
    assert run_severity([-6, -6, 3, -9]) == pytest.approx(
        [*drought, interrupted, interrupted * 0.897 - 3.0]
    )
    assert run_severity([-6, -6, 3, 9]) == pytest.approx([*drought, 1.0, 0.897 + 3.0])
