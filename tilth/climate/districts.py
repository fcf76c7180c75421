"""District-level rollups and temperature series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    month,
    try_divide,
    year,
)

from tilth.functions.agronomy import degree_days, is_heat_stressed
from tilth.operators.levels import fit_levels
from tilth.operators.readings import select_daily_temperatures, read_daily_summaries
from tilth.operators.sites import with_district, join_required_site_attributes
from tilth.sources.tables import read_sites

ZERO_CELSIUS_IN_KELVIN = 273.15


def roll_up_districts(daily_summaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Roll up degree days, heat stress and rainfall by district-month, district-year, district and overall.

    Daily rows are pre-aggregated to site-months to reduce the input to the join and the four-level rollup.
    """
    site_months = daily_summaries.groupBy(
        "site_id", year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("site_days"),
        count_if(is_heat_stressed()).alias("heat_stress_days"),
        F.sum(degree_days()).alias("gdd"),
        count(degree_days()).alias("gdd_days"),
        F.sum("precipitation").alias("rain"),
        count("precipitation").alias("rain_days"),
    )
    level = get(lit(["month", "year", "district", "all"]), bit_count(grouping_id()))
    totals = (
        with_district(site_months, sites)
        .rollup("district_id", "year", "month")
        .agg(
            count_distinct("site_id").alias("sites"),
            F.sum("site_days").alias("site_days"),
            F.sum("heat_stress_days").alias("heat_stress_days"),
            try_divide(F.sum("gdd"), F.sum("gdd_days")).alias("mean_gdd"),
            try_divide(F.sum("rain"), F.sum("rain_days")).alias(
                "mean_precipitation_mm"
            ),
            level.alias("level"),
        )
    )
    return totals.select("level", *totals.columns[:-1])


def build_district_series(daily_summaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate one temperature per district and date, adjusted for each reporting site's offset."""
    observations = join_required_site_attributes(
        select_daily_temperatures(daily_summaries), sites, "district_id"
    ).selectExpr(
        "district_id AS group_id",
        "site_id AS member_id",
        "date",
        "temperature AS value",
    )
    return (
        fit_levels(observations)
        .groupBy(col("group_id").alias("district_id"), "date")
        .agg(
            count("*").alias("sites"),
            (F.max("level") + ZERO_CELSIUS_IN_KELVIN).alias("level_kelvin"),
        )
    )


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate degree days, heat stress and rainfall by district and month, with subtotals and a grand total."""
    return roll_up_districts(
        read_daily_summaries(spark, data_dir, "temperature_2m", "precipitation"),
        read_sites(spark, data_dir),
    )


def district_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature series per district, adjusted for changes in the set of reporting sites."""
    return build_district_series(
        read_daily_summaries(spark, data_dir, "temperature_2m"),
        read_sites(spark, data_dir),
    )
