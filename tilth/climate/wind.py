"""Wind direction and speed distributions. Both jobs expect wind speeds in km/h."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from tilth.functions.units import value_if_unit_matches
from tilth.operators.readings import get_latest_readings
from tilth.sources.tables import read_hourly

CALM_SECTOR = -1
MAX_NEWTON_STEPS = 200


def aggregate_by_sector(
    readings: DataFrame, num_sectors: int = 16, calm_threshold: float = 2.0
) -> DataFrame:
    """Aggregate hour counts and wind speeds by site and compass sector. Sector 0 is centred on north."""
    speed = col("wind_speed_10m")
    direction = col("wind_direction_10m")
    width = 360 / num_sectors
    sector = when(speed < calm_threshold, CALM_SECTOR).otherwise(
        floor((direction + width / 2) / width) % num_sectors
    )
    share = col("hours") / F.sum("hours").over(Window.partitionBy("site_id"))
    return (
        readings.where((speed >= 0) & direction.between(0, 360))
        .groupBy("site_id", sector.cast("int").alias("sector"))
        .agg(
            count("*").alias("hours"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
        .select(
            "site_id",
            "sector",
            "hours",
            share.alias("share"),
            "mean_speed",
            "max_speed",
        )
    )


def fit_weibull(readings: DataFrame, min_hours: int = 30) -> DataFrame:
    """Fit a Weibull distribution to each site's positive wind speeds by maximum likelihood.

    The likelihood depends only on the speed histogram, which has a few hundred bins at one-decimal
    precision and never more bins than hourly readings. Collecting it into one row per site lets
    Newton's method run without rescanning the readings on every iteration.
    """
    fit_udf = pandas_udf(_fit_histograms, "shape double, scale double")
    speed_99 = col("scale") * F.pow(lit(math.log(100)), 1 / col("shape"))
    return (
        readings.where("wind_speed_10m > 0")
        .groupBy("site_id", col("wind_speed_10m").alias("speed"))
        .count()
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("hours"),
            sort_array(collect_list(struct("speed", "count"))).alias("bins"),
        )
        .where((col("hours") >= min_hours) & (size("bins") > 1))
        .withColumn("fit", fit_udf("bins.speed", "bins.count"))
        .select("site_id", "hours", "fit.*")
        .withColumn("speed_99", speed_99)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's wind frequency and speed by compass sector."""
    return aggregate_by_sector(_read_wind(spark, data_dir, "wind_direction_10m"))


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's Weibull parameters and fitted 99th percentile wind speed."""
    return fit_weibull(_read_wind(spark, data_dir))


def _read_wind(spark: SparkSession, data_dir: str, *further: str) -> DataFrame:
    # Null out speeds in other units instead of filtering, so those rows still supersede older duplicates.
    hourly = read_hourly(spark, data_dir).withColumn(
        "wind_speed_10m", value_if_unit_matches("wind_speed_10m", "km/h")
    )
    return get_latest_readings(hourly, "wind_speed_10m", *further)


def _fit_histograms(speeds: pd.Series, counts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_solve_weibull_params, speeds, counts), columns=["shape", "scale"]
    )


def _solve_weibull_params(
    speeds: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Solve the Weibull likelihood equation and return ``(shape, scale)``.

    The equation is monotonically increasing in the shape. Uses Newton's method, falling back to
    bisection when a step leaves the interval that brackets the root.
    """
    # Normalise by the maximum speed so every logarithm is at most 0 and exponentiation cannot overflow.
    log_speeds = np.log(speeds / speeds.max())
    frequencies = counts / counts.sum()
    mean_log = frequencies @ log_speeds
    shape = -1 / mean_log
    low = -1 / mean_log
    high = math.inf
    for _ in range(MAX_NEWTON_STEPS):
        weights = frequencies * np.exp(shape * log_speeds)
        weighted_mean = np.average(log_speeds, weights=weights)
        residual = weighted_mean - 1 / shape - mean_log
        next_shape = shape - residual / (
            np.average((log_speeds - weighted_mean) ** 2, weights=weights) + shape**-2
        )
        if abs(next_shape - shape) <= 1e-13 * shape:
            return shape, speeds.max() * (frequencies @ np.exp(shape * log_speeds)) ** (
                1 / shape
            )
        low, high = (shape, high) if residual < 0 else (low, shape)
        shape = next_shape if low <= next_shape <= high else (low + high) / 2
    raise RuntimeError(f"a Weibull shape did not settle in {MAX_NEWTON_STEPS} steps")
