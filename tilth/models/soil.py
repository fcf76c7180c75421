"""Soil temperature imputation for years and sites without measurements."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, sin, zeroifnull

from tilth.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_to_date,
    epoch_to_hour,
    epoch_to_timestamp,
)
from tilth.models.fitting import TRAIN_BEFORE, EvaluationResult, fit, score
from tilth.operators.readings import read_readings
from tilth.operators.sequences import assign_overlapping_blocks
from tilth.workspace import materialise

ROLLING_WINDOW_HOURS = (6, 24)


def impute_soil_temperature(
    readings: DataFrame, train_before: date = TRAIN_BEFORE
) -> EvaluationResult:
    """Estimate soil temperature at 6 cm for every reading that has an air temperature.

    Soil temperature is a lagged, damped response to air temperature, so the features are the current
    air temperature, its trailing means and the time of day. The baseline is the air temperature.
    """
    temperatures = readings.selectExpr(
        "site_id", "second", "temperature_2m", "soil_temperature_6cm AS observed"
    )
    rolling_means = {
        f"mean_{hours}h": _rolling_mean("temperature_2m", hours)
        for hours in ROLLING_WINDOW_HOURS
    }
    angle = epoch_to_hour() * (2 * math.pi / HOURS_PER_DAY)
    time_of_day = {"hour_sine": sin(angle), "hour_cosine": cos(angle)}
    examples = materialise(
        assign_overlapping_blocks(
            temperatures.dropna(subset="temperature_2m"),
            hours_back=max(ROLLING_WINDOW_HOURS),
        )
        .withColumns(rolling_means)
        .filter("at_home")
        .drop("block", "at_home")
    ).withColumns(time_of_day)
    is_train = epoch_to_date() < train_before
    model = fit(
        examples.filter(is_train).dropna(subset="observed"),
        ["temperature_2m", *rolling_means, *time_of_day],
        "observed",
    )
    scored = examples.withColumn("estimate", model)
    estimates = scored.select(
        "site_id", epoch_to_timestamp().alias("time"), "observed", "estimate"
    )
    test_df = scored.filter(~is_train)
    return score(
        estimates,
        test_df,
        "mean absolute error",
        "observed",
        "estimate",
        col("temperature_2m"),
    )


def soil_temperature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate soil temperature for every reading using only above-ground weather."""
    readings = read_readings(spark, data_dir, "temperature_2m", "soil_temperature_6cm")
    return impute_soil_temperature(readings).predictions


def _rolling_mean(variable: str, hours: int) -> Column:
    """Compute a rolling mean by subtracting cumulative sums, so Spark does not re-aggregate the frame for each row."""
    window = Window.partitionBy("site_id", "block").orderBy("second")
    current_frame, lagged_frame = (
        window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -hours * SECONDS_PER_HOUR)
    )
    total, count = F.sum(variable), F.count(variable)
    return (total.over(current_frame) - zeroifnull(total.over(lagged_frame))) / (
        count.over(current_frame) - count.over(lagged_frame)
    )
