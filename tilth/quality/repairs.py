"""Unit conversion and short-gap interpolation for hourly readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    lit,
    month,
    sequence,
    when,
    year,
)

from tilth.functions.clock import SECONDS_PER_HOUR, epoch_to_timestamp
from tilth.functions.numbers import floor_at_zero
from tilth.functions.units import to_standard_unit
from tilth.operators.features import DEFAULT_SETTINGS, FeatureSettings
from tilth.operators.readings import (
    DAY_KEY,
    aggregate_duplicates,
    latest,
    read_readings,
    parse_valid_time_rows,
)
from tilth.operators.sequences import assign_overlapping_blocks
from tilth.sources.tables import read_hourly

HARMONISED_NAMES = {
    "temperature_2m": "temperature_c",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
}


def harmonise_units(hourly: DataFrame) -> DataFrame:
    """Convert every staged row to Celsius, mm and km/h, flagging rows where an unknown unit nulls a value."""
    has_unknown_unit = lit(False)
    for variable in HARMONISED_NAMES:
        has_unknown_unit |= (
            col(variable).isNotNull() & to_standard_unit(variable).isNull()
        )
    converted_columns = [
        to_standard_unit(variable).alias(name)
        for variable, name in HARMONISED_NAMES.items()
    ]
    return hourly.select(
        "site_id",
        "time",
        "ingested_at",
        *converted_columns,
        has_unknown_unit.alias("unknown_unit"),
    )


def measure_unit_mixups(
    hourly: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare degree days and precipitation before and after unit conversion for affected site-months.

    The warehouse tables use the values as reported, without conversion. After conversion, a value
    with an unknown unit is treated as missing.
    """
    aliases = {"temperature_2m": "celsius", "precipitation": "mm"}
    readings = parse_valid_time_rows(hourly).withColumns(
        {alias: to_standard_unit(name) for name, alias in aliases.items()}
    )
    is_affected = " OR ".join(
        f"{name} IS DISTINCT FROM {alias}" for name, alias in aliases.items()
    )

    def compute_degree_days(temperature: str) -> Column:
        return floor_at_zero(
            (F.max(temperature) + F.min(temperature)) / 2 - settings.base_temperature
        )

    daily_aggs = {
        "readings": count("*"),
        "affected_readings": count_if(F.expr(is_affected)),
        "stated_gdd": compute_degree_days("temperature_2m"),
        "converted_gdd": compute_degree_days("celsius"),
        "stated_precipitation": F.sum("precipitation") / settings.precipitation_divisor,
        "converted_precipitation": F.sum("mm") / settings.precipitation_divisor,
    }
    return (
        aggregate_duplicates(readings, latest(*aliases, *aliases.values()))
        .groupBy(DAY_KEY)
        .agg(*[expr.alias(name) for name, expr in daily_aggs.items()])
        .groupBy("site_id", year("date").alias("year"), month("date").alias("month"))
        .agg(*[F.sum(name).alias(name) for name in daily_aggs])
        .filter("affected_readings > 0")
    )


def fill_gaps(
    readings: DataFrame, variable: str = "temperature_2m", max_span_hours: int = 7
) -> DataFrame:
    """Return observed values, linearly interpolating whole hours between those at most ``max_span_hours`` apart."""
    window = Window.partitionBy("site_id", "block").orderBy("second")
    value = col(variable)
    start = col("second")
    end = col("end")
    observations = (
        assign_overlapping_blocks(
            readings.select("site_id", start, value).dropna(),
            hours_ahead=max_span_hours,
        )
        .withColumns(
            {"end": lead(start).over(window), "end_value": lead(value).over(window)}
        )
        .filter("at_home")
    )
    # The first hour in each sequence represents the observation itself; later hours are interpolated.
    first_hour = floor(start / SECONDS_PER_HOUR)
    is_fillable = end - start <= max_span_hours * SECONDS_PER_HOUR
    last_hour = when(is_fillable, ceil(end / SECONDS_PER_HOUR) - 1).otherwise(
        first_hour
    )
    epoch_seconds = greatest(col("hour") * SECONDS_PER_HOUR, start)
    is_filled = epoch_seconds > start
    interpolated = value + (col("end_value") - value) * (epoch_seconds - start) / (
        end - start
    )
    return observations.withColumn(
        "hour", explode(sequence(first_hour, last_hour))
    ).select(
        "site_id",
        epoch_to_timestamp(epoch_seconds).alias("time"),
        when(is_filled, interpolated).otherwise(value).alias(variable),
        is_filled.alias("filled"),
    )


def unit_harmonised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature, precipitation and wind speed of every staged row in standard units."""
    return harmonise_units(read_hourly(spark, data_dir))


def unit_mixup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how loads in Fahrenheit, inches or no unit distort each site's monthly degree days and precipitation."""
    return measure_unit_mixups(read_hourly(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's hourly temperature with gaps of up to six hours interpolated."""
    return fill_gaps(read_readings(spark, data_dir, "temperature_2m"))
