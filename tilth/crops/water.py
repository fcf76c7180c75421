"""Reference evapotranspiration and soil water balance."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tilth.functions.agronomy import (
    extraterrestrial_radiation,
    hargreaves_demand,
    radiation_demand,
)
from tilth.functions.units import MJ_PER_WATT_HOUR
from tilth.operators.readings import RADIATION_COMPONENTS, read_daily_summaries
from tilth.operators.recurrence import SeriesBatch, map_series
from tilth.operators.sites import join_required_site_attributes
from tilth.sources.tables import read_sites


def with_water_demand(daily_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add Hargreaves evapotranspiration as ``et0_mm``, dropping rows without a temperature or site latitude."""
    return (
        join_required_site_attributes(
            daily_df.dropna(subset="max_temperature"), sites_df, "latitude"
        )
        .withColumn(
            "extraterrestrial_mj", extraterrestrial_radiation("latitude", "date")
        )
        .withColumn("et0_mm", hargreaves_demand("extraterrestrial_mj"))
    )


def compute_soil_water_balance(
    daily_df: DataFrame, capacity_mm: float = 100.0, stress_threshold_mm: float = 50.0
) -> DataFrame:
    """Compute daily water use, soil water and runoff for each site with a bucket model.

    Below ``stress_threshold_mm``, water use is reduced in proportion to the remaining soil water.
    Each series starts at that threshold and resets to it after any day with missing data.
    """
    solar_mj = MJ_PER_WATT_HOUR * (col("direct_radiation") + col("diffuse_radiation"))
    forcing_df = daily_df.select(
        "site_id",
        "date",
        unix_date("date").alias("day"),
        "precipitation",
        radiation_demand("temperature_2m", solar_mj).alias("demand_mm"),
    ).dropna()

    def update_state(
        prev_state, is_consecutive: np.ndarray, rain: np.ndarray, demand: np.ndarray
    ) -> tuple:
        water = np.where(is_consecutive, prev_state[1], stress_threshold_mm)
        used = demand * np.minimum(1.0, water / stress_threshold_mm)
        remaining = water + rain - used
        return (
            used,
            np.clip(remaining, 0.0, capacity_mm),
            np.maximum(remaining - capacity_mm, 0.0),
        )

    def compute_balance(
        series: SeriesBatch, day: np.ndarray, *weather: np.ndarray
    ) -> np.ndarray:
        return series.scan(
            update_state,
            (0.0, stress_threshold_mm, 0.0),
            np.diff(day, prepend=day[:1]) == 1,
            *weather
        )

    output_cols = ["used_mm", "water_mm", "runoff_mm"]
    balance_df = map_series(
        forcing_df,
        "site_id",
        "day",
        compute_balance,
        ["day", "precipitation", "demand_mm"],
        output_cols,
    )
    return balance_df.select("site_id", "date", "demand_mm", *output_cols)


def reference_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily reference evapotranspiration from temperature and latitude, with the precipitation deficit."""
    daily_df = with_water_demand(
        read_daily_summaries(spark, data_dir, "temperature_2m", "precipitation"),
        read_sites(spark, data_dir),
    )
    deficit = col("et0_mm") - col("precipitation")
    return daily_df.select(
        "site_id", "date", "extraterrestrial_mj", "et0_mm", deficit.alias("deficit_mm")
    )


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily soil water per site, a drought indicator based on precipitation and evapotranspiration."""
    return compute_soil_water_balance(
        read_daily_summaries(
            spark, data_dir, "temperature_2m", "precipitation", *RADIATION_COMPONENTS
        )
    )
