"""Leaf wetness periods, during which fungal spores can germinate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilth.functions.numbers import floor_at_zero, round_for_comparison
from tilth.operators.readings import (
    BY_SITE,
    convert_to_standard_units,
    get_latest_readings,
)
from tilth.operators.sequences import find_runs
from tilth.sources.tables import read_hourly


def find_wet_leaf_periods(
    readings: DataFrame,
    min_humidity_percent: int = 90,
    min_hours: int = 6,
    degree_hours_threshold: float = 140.0,
) -> DataFrame:
    """Find each site's runs of consecutive hours with rain or humidity of at least ``min_humidity_percent``.

    Spores germinate faster in warm conditions, so ``infection_risk`` is based on the period's degree
    hours above 0 °C. It is null for periods with no temperature readings.
    """
    wet_readings = readings.filter(
        (col("relative_humidity_2m") >= min_humidity_percent)
        | (col("precipitation") > 0)
    ).select(
        "site_id",
        "second",
        col("precipitation").alias("rain_mm"),
        floor_at_zero(col("temperature_2m")).alias("degree_hours"),
    )
    periods = find_runs(
        wet_readings,
        BY_SITE,
        max_gap_hours=1,
        measures={"rain_mm": F.sum, "degree_hours": F.sum},
    )
    return periods.filter(col("length") >= min_hours).select(
        "site_id",
        "start_time",
        "end_time",
        col("length").alias("hours"),
        "rain_mm",
        "degree_hours",
        (round_for_comparison("degree_hours") >= degree_hours_threshold).alias(
            "infection_risk"
        ),
    )


def leaf_wetness_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaf wetness periods of at least six hours, with a temperature-based infection risk flag."""
    hourly = convert_to_standard_units(read_hourly(spark, data_dir))
    return find_wet_leaf_periods(
        get_latest_readings(
            hourly, "relative_humidity_2m", "precipitation", "temperature_2m"
        )
    )
