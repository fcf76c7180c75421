"""Test that models beat their baselines on held-out years without target leakage."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when, year

from tests.building import hour, make_readings_df
from tests.comparing import assert_same_rows, collect_tuples, select
from tilth.catalogue import find_jobs
from tilth.climate import wind
from tilth.models import similarity
from tilth.models.forecasts import forecast_rain, forecast_solar
from tilth.models.similarity import (
    climate_analogue_sites,
    climate_zones,
    cluster_into_zones,
)
from tilth.models.soil import impute_soil_temperature
from tilth.models.yields import predict_yields
from tilth.operators.readings import read_daily_summaries, read_readings
from tilth.sources.tables import read_crops, read_plantings

EMPTY_TRAINING_CUTOFF = date(1900, 1, 1)


@pytest.fixture(scope="module")
def readings(spark, sample_dir):
    return read_readings(spark, sample_dir)


@pytest.fixture(scope="module")
def farm(spark, sample_dir):
    return (
        read_plantings(spark, sample_dir),
        read_crops(spark, sample_dir),
        read_daily_summaries(spark, sample_dir),
    )


def query_consecutive_days(columns: str, condition: str, data_dir: str) -> list[tuple]:
    return select(
        f"today.site_id, today.date, {columns} FROM $days today"
        f" JOIN $days eve ON eve.site_id = today.site_id AND eve.date = today.date - 1 WHERE {condition}",
        data_dir,
    )


def test_solar_forecast_beats_persistence_baseline(readings, sample_dir):
    result = forecast_solar(readings)
    actual = collect_tuples(result.predictions)
    condition = "today.radiation_hours = 24 AND eve.radiation_hours = 24 AND year(today.date) >= 1970"
    examples = query_consecutive_days(
        "today.radiation / 1000, eve.radiation / 1000", condition, sample_dir
    )
    assert_same_rows([row[:4] for row in actual], examples)
    observed, previous, predicted = np.array([row[2:] for row in actual]).T
    assert result.error == pytest.approx(np.sqrt(np.mean((predicted - observed) ** 2)))
    assert result.baseline_error == pytest.approx(
        np.sqrt(np.mean((previous - observed) ** 2))
    )
    assert predicted.min() >= 0 and result.error <= 0.9 * result.baseline_error


def test_rain_forecast_beats_climatology_baseline(readings, sample_dir):
    result = forecast_rain(readings)
    actual = collect_tuples(result.predictions)
    condition = "today.total_mm + eve.total_mm IS NOT NULL"
    examples = query_consecutive_days(
        "CAST(today.total_mm >= 1 AS INT)", condition, sample_dir
    )
    assert_same_rows(
        [row[:3] for row in actual], [row for row in examples if row[1].year >= 1970]
    )
    is_wet, probability = np.array([row[2:] for row in actual]).T
    base_rate = np.mean([row[2] for row in examples if row[1].year < 1970])
    assert result.error == pytest.approx(np.mean((probability - is_wet) ** 2))
    assert result.baseline_error == pytest.approx(np.mean((base_rate - is_wet) ** 2))
    assert (
        0 <= probability.min()
        and probability.max() <= 1
        and result.error <= 0.8 * result.baseline_error
    )


@pytest.mark.parametrize(
    "forecast, column",
    [(forecast_solar, "predicted_kwh"), (forecast_rain, "probability")],
)
def test_forecast_does_not_leak_same_day_or_future_data(readings, forecast, column):
    original_df = forecast(readings).predictions
    cutoff = (
        original_df.groupBy("date").count().orderBy(desc("count"), "date").first().date
    )
    weather_columns = (
        "radiation",
        "direct_radiation",
        "precipitation",
        "cloud_cover",
        "pressure_msl",
        "relative_humidity_2m",
    )
    perturbation = when(col("date") >= cutoff, 40).otherwise(0)
    perturbed_df = forecast(
        readings.withColumns(
            {name: col(name) + perturbation for name in weather_columns}
        )
    ).predictions
    through_cutoff = [
        df.filter(col("date") <= cutoff).select("site_id", "date", column)
        for df in (original_df, perturbed_df)
    ]
    assert_same_rows(*through_cutoff)


def test_soil_imputation_beats_air_temperature_baseline_without_target_leakage(
    readings, sample_dir
):
    result = impute_soil_temperature(readings)
    actual = collect_tuples(result.predictions)
    expected = select(
        "site_id, time, soil_temperature_6cm FROM $readings WHERE temperature_2m IS NOT NULL",
        sample_dir,
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert np.isfinite([row[3] for row in actual]).all()
    errors = [
        abs(estimate - observed)
        for _, time, observed, estimate in actual
        if observed is not None and time.year >= 1970
    ]
    assert (
        result.error == pytest.approx(np.mean(errors))
        and result.error <= 0.7 * result.baseline_error
    )
    masked_df = readings.withColumn(
        "soil_temperature_6cm", when(year("date") < 1970, col("soil_temperature_6cm"))
    )
    assert_same_rows(
        impute_soil_temperature(masked_df).predictions.drop("observed"),
        result.predictions.drop("observed"),
    )


def test_yield_model_beats_crop_mean_baseline_without_target_leakage(farm, sample_dir):
    plantings_df, crops_df, daily_df = farm
    result = predict_yields(plantings_df, crops_df, daily_df)
    actual = collect_tuples(result.predictions)
    baseline_rows = select(
        "planting_id, yield_t_ha, avg(yield_t_ha) FILTER (year(sown_on) < 1970) OVER (PARTITION BY crop_id)"
        " FROM plantings JOIN crops USING (crop_id) QUALIFY year(sown_on) >= 1970",
        sample_dir,
    )
    assert_same_rows([row[:2] for row in actual], [row[:2] for row in baseline_rows])
    errors = [
        np.mean(
            [
                abs(predicted - observed)
                for _, observed, predicted in rows
                if observed is not None
            ]
        )
        for rows in (actual, baseline_rows)
    ]
    assert [result.error, result.baseline_error] == pytest.approx(errors) and errors[
        0
    ] <= 0.8 * errors[1]
    masked_df = plantings_df.withColumn(
        "yield_t_ha", when(year("sown_on") < 1970, col("yield_t_ha"))
    )
    assert_same_rows(
        predict_yields(masked_df, crops_df, daily_df).predictions.drop("yield_t_ha"),
        [row[::2] for row in actual],
    )


def test_yield_model_handles_missing_weather_harvest_date_and_crop_history(farm):
    plantings_df, crops_df, daily_df = farm
    unharvested_df = plantings_df.withColumn("harvested_on", lit(None).cast("date"))
    sparse_df = unharvested_df.filter("crop_id != 1 OR year(sown_on) >= 1970")
    predicted = [
        row[2]
        for row in collect_tuples(
            predict_yields(sparse_df, crops_df, daily_df.limit(0)).predictions
        )
    ]
    assert np.isfinite(predicted).all() and min(predicted) >= 0


def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir):
    readings_df = read_readings(spark, awkward_dir)
    yield_inputs = (
        read_plantings(spark, awkward_dir),
        read_crops(spark, awkward_dir),
        read_daily_summaries(spark, awkward_dir),
    )
    results = [
        model(readings_df)
        for model in (forecast_solar, forecast_rain, impute_soil_temperature)
    ]
    for result in (*results, predict_yields(*yield_inputs)):
        predicted = [row[-1] for row in collect_tuples(result.predictions)]
        assert predicted and np.isfinite(predicted).all()


def test_predictions_are_null_when_training_set_is_empty(readings, farm):
    results = [
        model(readings, EMPTY_TRAINING_CUTOFF)
        for model in (forecast_solar, forecast_rain, impute_soil_temperature)
    ]
    for result in (*results, predict_yields(*farm, EMPTY_TRAINING_CUTOFF)):
        assert {row[-1] for row in collect_tuples(result.predictions)} == {None}


def compute_standardised_profiles(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    rows = select(
        "site_id, avg(temperature_2m) a, avg(relative_humidity_2m) b, avg(precipitation) c, avg(direct_radiation) d"
        " FROM $readings GROUP BY 1 HAVING a + b + c + d IS NOT NULL ORDER BY 1",
        data_dir,
    )
    means = np.array([row[1:] for row in rows])
    return rows, (means - means.mean(axis=0)) / means.std(axis=0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_analogues_match_exact_five_nearest_neighbours(spark, data_root, scale):
    rows, z_scores = compute_standardised_profiles(f"{data_root}/{scale}")
    expected = []
    for (site_id, *_), profile in zip(rows, z_scores):
        distances = np.linalg.norm(z_scores - profile, axis=1)
        nearest = enumerate(np.argsort(distances)[1:6], 1)
        expected += [
            (site_id, rank, rows[index][0], float(distances[index]))
            for rank, index in nearest
        ]
    assert_same_rows(climate_analogue_sites(spark, f"{data_root}/{scale}"), expected)


def assert_valid_zones(z_scores: np.ndarray, zones: list[int]) -> None:
    labels = np.array(zones) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([z_scores[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            np.linalg.norm(z_scores[:, None] - centroids, axis=2).argmin(axis=1)
            == labels
        )
        >= 0.98
    )
    assert ((z_scores - centroids[labels]) ** 2).sum() <= (z_scores**2).sum() / 2
    assert (np.diff(centroids[:, 0]) >= 0).all()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_zones_are_compact_converged_and_ordered_by_temperature(
    spark, data_root, scale
):
    rows, z_scores = compute_standardised_profiles(f"{data_root}/{scale}")
    actual = sorted(collect_tuples(climate_zones(spark, f"{data_root}/{scale}")))
    assert_same_rows([row[:-1] for row in actual], rows)
    assert_valid_zones(z_scores, [row[-1] for row in actual])


def cluster_by_temperature(spark, temperatures: list[float]) -> list[int]:
    constant_features = {
        "relative_humidity_2m": 50,
        "precipitation": 0.1,
        "direct_radiation": 1.0,
    }
    day = date(1969, 1, 1)
    rows = [
        hour(site_id, day, temperature_2m=value, **constant_features)
        for site_id, value in enumerate(temperatures)
    ]
    return [
        row[-1]
        for row in sorted(
            collect_tuples(cluster_into_zones(make_readings_df(spark, rows)))
        )
    ]


def test_each_distinct_profile_gets_own_zone_when_fewer_profiles_than_zones(spark):
    assert cluster_by_temperature(spark, [30, 10, 30, 20]) == [3, 1, 3, 2]


def test_duplicates_and_outlier_produce_no_empty_zones(spark):
    temperatures = np.array([0] * 40 + [1, 3, 6, 6.1, 900])
    z_scores = (temperatures - temperatures.mean()) / temperatures.std()
    assert_valid_zones(
        z_scores[:, None], cluster_by_temperature(spark, temperatures.tolist())
    )


def test_fits_raise_when_iteration_limit_is_reached(readings, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_STARTS", 1)
    monkeypatch.setattr(wind, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(RuntimeError, match="no 5 zones"):
        cluster_into_zones(readings, max_unexplained=0.001)
    with pytest.raises(RuntimeError, match="did not settle"):
        wind._solve_weibull_params(np.array([1.0, 5.0, 9.0]), np.array([3, 9, 2]))


@pytest.mark.parametrize(
    "name",
    [
        "next_day_solar_forecast",
        "next_day_rain_forecast",
        "soil_temperature_imputation",
        "crop_yield_model",
    ],
)
def test_job_logs_model_and_baseline_errors_at_default_log_level(
    spark, sample_dir, caplog, name
):
    caplog.set_level("WARNING", "tilth")
    find_jobs()[name].run(spark, sample_dir)
    error, baseline_error = map(
        float,
        re.search(
            r"is (\S+) on held-out rows, against the baseline's (\S+)", caplog.text
        ).groups(),
    )
    assert 0 < error < baseline_error
