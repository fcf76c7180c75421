"""Solar panel yield estimates and tilt comparisons for each site."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    cos,
    count,
    dayofyear,
    expr,
    get,
    greatest,
    lit,
    month,
    posexplode,
    radians,
    sin,
    transform,
    when,
    year,
)

from tilth.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tilth.functions.numbers import (
    floor_at_zero,
    ratio_if_positive,
    round_for_comparison,
)
from tilth.functions.units import WATT_HOURS_PER_KWH
from tilth.operators.readings import RADIATION_COMPONENTS, read_readings
from tilth.operators.sites import join_required_site_attributes
from tilth.sources.tables import read_sites

TILTS = (0, 10, 20, 30, 40, 50, 60)
RATED_CELL_TEMPERATURE = 25.0
# Keeps beam irradiance on a tilted panel finite when the sun is at the horizon.
MIN_SUN_ELEVATION_SINE = 0.1


def estimate_yield(
    readings: DataFrame, heating_coeff: float = 0.03125, loss_per_degree: float = 0.004
) -> DataFrame:
    """Estimate the monthly yield of a horizontal 1 kW array whose cells warm by ``heating_coeff`` °C per W/m²."""
    irradiance = floor_at_zero(col("radiation"))
    cell_temperature = col("temperature_2m") + heating_coeff * irradiance
    irradiation = irradiance / WATT_HOURS_PER_KWH
    energy = floor_at_zero(
        irradiation
        * (1 - loss_per_degree * (cell_temperature - RATED_CELL_TEMPERATURE))
    )
    return (
        readings.dropna(subset=["radiation", "temperature_2m"])
        .groupBy("site_id", year("date").alias("year"), month("date").alias("month"))
        .agg(
            count("*").alias("hours"),
            F.sum(irradiation).alias("irradiation_kwh"),
            F.sum(energy).alias("energy_kwh"),
        )
        .withColumns(
            {
                "capacity_factor": col("energy_kwh") / col("hours"),
                "performance_ratio": ratio_if_positive("energy_kwh", "irradiation_kwh"),
            }
        )
    )


def compare_tilts(
    readings: DataFrame, sites: DataFrame, tilts: Sequence[int] = TILTS
) -> DataFrame:
    """Compute the irradiation on equator-facing panels at each tilt, and flag the best tilt per site.

    The sun's position is computed once per reading, and all tilts are summed in a single aggregation.
    """
    tilts = sorted(tilts)
    site_readings = join_required_site_attributes(
        readings.dropna(subset=RADIATION_COMPONENTS),
        sites,
        "latitude",
        "longitude",
        "utc_offset_seconds",
    )

    def compute_tilted_irradiance(tilt: int) -> Column:
        cos_tilt = math.cos(math.radians(tilt))
        sin_tilt = math.sin(math.radians(tilt))
        cos_incidence = floor_at_zero(
            cos_tilt * col("up") + sin_tilt * col("to_equator")
        )
        beam = (
            col("direct_radiation")
            * cos_incidence
            / greatest("up", lit(MIN_SUN_ELEVATION_SINE))
        )
        return beam + col("diffuse_radiation") * (1 + cos_tilt) / 2

    totals = array(
        *[F.sum(compute_tilted_irradiance(tilt)) / WATT_HOURS_PER_KWH for tilt in tilts]
    )
    rounded_totals = transform("totals", lambda total: round_for_comparison(total))
    return (
        site_readings.withColumns(_sun_direction())
        .groupBy("site_id")
        .agg(totals.alias("totals"))
        .withColumn(
            "best_index", array_position(rounded_totals, array_max(rounded_totals)) - 1
        )
        .select(
            "site_id",
            "best_index",
            posexplode("totals").alias("index", "irradiation_kwh"),
        )
        .select(
            "site_id",
            get(lit(tilts), "index").alias("tilt"),
            "irradiation_kwh",
            (col("index") == col("best_index")).alias("best"),
        )
    )


def solar_panel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly yield of a horizontal 1 kW array at each site, after temperature derating."""
    return estimate_yield(read_readings(spark, data_dir, "temperature_2m", "radiation"))


def panel_tilt_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's plane-of-array irradiation for tilts from 0 to 60 degrees."""
    return compare_tilts(
        read_readings(spark, data_dir, *RADIATION_COMPONENTS),
        read_sites(spark, data_dir),
    )


def _sun_direction() -> dict[str, Column]:
    """Return the vertical and equatorward components of the unit vector towards the sun."""
    latitude = radians("latitude")
    declination = radians(23.45 * sin(radians(360 * (284 + dayofyear("date")) / 365)))
    utc_hours = expr(
        f"(pmod(second, {SECONDS_PER_DAY}) - utc_offset_seconds) / {SECONDS_PER_HOUR}"
    )
    hour_angle = radians(15 * (utc_hours - 12) + col("longitude"))
    polar_component = sin(declination)
    equatorial_component = cos(declination) * cos(hour_angle)
    south_component = (
        sin(latitude) * equatorial_component - cos(latitude) * polar_component
    )
    return {
        "up": sin(latitude) * polar_component + cos(latitude) * equatorial_component,
        "to_equator": when(latitude < 0, -1).otherwise(1) * south_component,
    }
