"""Detect loads that were fetched in the wrong time zone.

Staged timestamps have no time zone, so requesting the wrong one silently shifts hours into the
wrong days. Radiation should be centred on the site's solar noon, so an offset reveals the error.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    bit_or,
    col,
    cos,
    count,
    dayofyear,
    expr,
    lit,
    pmod,
    sin,
    when,
)

from tilth.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_DAY,
    epoch_to_hour,
    hour_bits,
)
from tilth.operators.readings import parse_valid_time_rows, with_radiation
from tilth.operators.sites import join_required_site_attributes
from tilth.sources.tables import read_hourly, read_sites

_RADIANS_PER_SECOND = 2 * math.pi / SECONDS_PER_DAY
# Bitmask of the hours whose previous and next hours both have zero radiation, wrapping at midnight.
_BETWEEN_DARK_HOURS = "((dark << 1 | dark >> 23) & (dark >> 1 | dark << 23))"
_LOAD_KEY = ["site_id", "ingested_at"]


def check_clocks(
    hourly: DataFrame, sites: DataFrame, tolerance_minutes: float = 45.0
) -> DataFrame:
    """Return each load's lag in minutes from the site's solar noon to its radiation-weighted mean time of day.

    Duplicate rows count once. ``days`` includes only days with some radiation and no missing daylight:
    each gap must be at most one hour long, with zero radiation on both sides. The tolerance allows for
    archives that timestamp an hourly mean at the end of the hour.
    """
    angle = pmod("second", lit(SECONDS_PER_DAY)) * _RADIANS_PER_SECOND
    radiation = col("radiation")
    eligible_days = (
        with_radiation(parse_valid_time_rows(hourly))
        .filter(radiation >= 0)
        .groupBy(*_LOAD_KEY, "date", "second")
        .agg(F.max(radiation).alias("radiation"))
        .withColumn("hour", epoch_to_hour())
        .groupBy(*_LOAD_KEY, "date")
        .agg(
            hour_bits().alias("hours"),
            bit_or(when(radiation == 0, expr("shiftleft(1, hour)")).otherwise(0)).alias(
                "dark"
            ),
            F.max(radiation).alias("brightest"),
            F.sum(radiation * sin(angle)).alias("sine"),
            F.sum(radiation * cos(angle)).alias("cosine"),
        )
        .filter(
            f"bit_count((hours | {_BETWEEN_DARK_HOURS}) & {2**HOURS_PER_DAY - 1}) = {HOURS_PER_DAY} AND brightest > 0"
        )
    )
    noon = _solar_noon() * _RADIANS_PER_SECOND
    sine = col("sine")
    cosine = col("cosine")
    lag = atan2(
        F.sum(sine * cos(noon) - cosine * sin(noon)),
        F.sum(cosine * cos(noon) + sine * sin(noon)),
    )
    return (
        join_required_site_attributes(
            eligible_days, sites, "longitude", "utc_offset_seconds"
        )
        .groupBy(_LOAD_KEY)
        .agg(
            count("*").alias("days"),
            (lag / _RADIANS_PER_SECOND / 60).alias("lag_minutes"),
        )
        .withColumn("suspect", F.abs("lag_minutes") > tolerance_minutes)
    )


def load_clock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose radiation is offset from solar noon, suggesting they were fetched in the wrong time zone."""
    return check_clocks(read_hourly(spark, data_dir), read_sites(spark, data_dir))


def _solar_noon() -> Column:
    """Return solar noon as seconds since midnight in the site's local time."""
    day_angle = 2 * math.pi * (dayofyear("date") - 81) / 364
    equation_of_time = (
        9.87 * sin(2 * day_angle) - 7.53 * cos(day_angle) - 1.5 * sin(day_angle)
    )
    return (
        SECONDS_PER_DAY * (0.5 - col("longitude") / 360)
        + col("utc_offset_seconds")
        - 60 * equation_of_time
    )
