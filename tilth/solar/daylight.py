"""Metrics that combine hourly readings with daily sunrise, sunset and daylight duration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    month,
    try_divide,
    var_pop,
    when,
)

from tilth.functions.clock import HOURS_PER_DAY, to_epoch_seconds
from tilth.functions.numbers import correlation, ratio_if_positive, has_variation
from tilth.functions.units import MJ_PER_WATT_HOUR
from tilth.operators.readings import (
    DAY_KEY,
    RADIATION_COMPONENTS,
    read_readings,
    read_sun_times,
    summarise_days,
    with_radiation,
)


def split_day_and_night(readings: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Compute mean day and night temperatures, and count ``is_day`` flags that disagree with the sun times."""
    daylight = sun_times.select(
        *DAY_KEY,
        *[to_epoch_seconds(name).alias(name) for name in ("sunrise", "sunset")],
    )
    is_daytime = expr("sunrise <= second AND second < sunset")
    temperature = col("temperature_2m")
    # Spark's size estimate ignores that readings are exploded from arrays, so it would broadcast them without the hint.
    return (
        readings.join(daylight.dropna().hint("shuffle_hash"), DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(
            count_if(is_daytime).alias("day_hours"),
            count_if(~is_daytime).alias("night_hours"),
            avg(when(is_daytime, temperature)).alias("day_temperature"),
            avg(when(~is_daytime, temperature)).alias("night_temperature"),
            count_if(col("is_day") == when(is_daytime, 0).otherwise(1)).alias(
                "flag_mismatches"
            ),
        )
    )


def compute_sunshine_metrics(readings: DataFrame, sun_times: DataFrame) -> DataFrame:
    """Compute the daily sunshine fraction of daylight, solar energy and diffuse fraction of that energy."""
    diffuse_total = F.sum(when(col("radiation").isNotNull(), col("diffuse_radiation")))
    return (
        summarise_days(with_radiation(readings), scattered=diffuse_total)
        .join(sun_times, DAY_KEY, "left")
        .select(
            *DAY_KEY,
            "sunshine_duration",
            "daylight_duration",
            ratio_if_positive("sunshine_duration", "daylight_duration").alias(
                "sunshine_fraction"
            ),
            (col("radiation") * MJ_PER_WATT_HOUR).alias("solar_mj"),
            ratio_if_positive("scattered", "radiation").alias("diffuse_fraction"),
        )
    )


def fit_radiation_to_sunshine(
    readings: DataFrame, sun_times: DataFrame, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares regression of daily MJ/m² on sunshine fraction per site and calendar month."""
    valid_readings = readings.dropna(subset=["radiation", "sunshine_duration"])
    points = (
        summarise_days(valid_readings)
        .filter(col("row_count") == HOURS_PER_DAY)
        .join(sun_times.filter("daylight_duration > 0"), DAY_KEY)
        .withColumns(
            {
                "x": ratio_if_positive("sunshine_duration", "daylight_duration"),
                "y": col("radiation") * MJ_PER_WATT_HOUR,
            }
        )
    )
    can_fit = (count("*") >= min_days) & has_variation("x")
    slope = when(can_fit, try_divide(covar_pop("x", "y"), var_pop("x")))
    return points.groupBy("site_id", month("date").alias("month")).agg(
        count("*").alias("days"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        slope.alias("slope"),
        when(can_fit & has_variation("y"), correlation("x", "y") ** 2).alias(
            "r_squared"
        ),
    )


def day_night_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures split at sunrise and sunset, with a count of ``is_day`` mismatches."""
    readings = read_readings(spark, data_dir, "temperature_2m", "is_day")
    return split_day_and_night(readings, read_sun_times(spark, data_dir))


def sunshine_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sunshine fraction and solar energy in MJ/m²."""
    readings = read_readings(
        spark, data_dir, "sunshine_duration", *RADIATION_COMPONENTS
    )
    return compute_sunshine_metrics(readings, read_sun_times(spark, data_dir))


def sunshine_radiation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear fit per site and month for estimating radiation from sunshine records."""
    readings = read_readings(spark, data_dir, "sunshine_duration", "radiation")
    return fit_radiation_to_sunshine(readings, read_sun_times(spark, data_dir))
