"""Solar resource statistics for sites and districts: typical profiles, ramp rates and exceedance levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    cume_dist,
    expr,
    median,
    month,
    percentile_approx,
    struct,
    year,
)

from tilth.functions.clock import epoch_to_hour, epoch_to_timestamp
from tilth.functions.numbers import round_for_comparison
from tilth.functions.units import WATT_HOURS_PER_KWH
from tilth.operators.readings import (
    RADIATION_COMPONENTS,
    select_complete_solar_days,
    read_daily_summaries,
    read_readings,
    with_radiation,
)
from tilth.operators.sequences import with_adjacent_hours
from tilth.operators.sites import join_required_site_attributes
from tilth.sources.tables import read_sites

EXCEEDANCE_PERCENTS = (50, 75, 90)
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_diurnal_profile(readings: DataFrame) -> DataFrame:
    """Aggregate radiation by site, calendar month and hour of day. Each group has up to 31 readings per year."""
    return (
        with_radiation(readings)
        .dropna(subset="radiation")
        .groupBy("site_id", month("date").alias("month"), epoch_to_hour().alias("hour"))
        .agg(
            count("*").alias("readings"),
            avg("direct_radiation").alias("mean_direct"),
            avg("diffuse_radiation").alias("mean_diffuse"),
            median("radiation").alias("median_radiation"),
            F.max("radiation").alias("max_radiation"),
        )
    )


def choose_typical_months(daily_summaries: DataFrame, min_days: int = 3) -> DataFrame:
    """Select the most typical year for each site and calendar month.

    Years are ranked by the Finkelstein-Schafer distance between their daily energy CDF and that of all years.
    """
    month_key = ["site_id", "month"]
    long_term_cdf = cume_dist().over(Window.partitionBy(*month_key).orderBy("energy"))
    yearly_cdf = cume_dist().over(
        Window.partitionBy(*month_key, "year").orderBy("energy")
    )
    closest = F.min(
        struct(
            round_for_comparison("distance", 9).alias("rounded"),
            "year",
            "distance",
            "mean_energy",
        )
    )
    return (
        select_complete_solar_days(daily_summaries)
        .withColumns(
            {
                "year": year("date"),
                "month": month("date"),
                "energy": round_for_comparison("radiation"),
            }
        )
        .withColumn("all_years", long_term_cdf)
        .withColumn("gap", F.abs(yearly_cdf - col("all_years")))
        .groupBy(*month_key, "year")
        .agg(
            count("*").alias("days"),
            avg("gap").alias("distance"),
            avg("energy").alias("mean_energy"),
        )
        .filter(col("days") >= min_days)
        .groupBy(month_key)
        .agg(count("*").alias("candidates"), closest.alias("closest"))
        .select(
            *month_key,
            "candidates",
            "closest.year",
            "closest.distance",
            "closest.mean_energy",
        )
    )


def measure_ramps(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute mean radiation and its change from the previous hour by district and UTC time.

    Ramps are computed per site, so a site entering or leaving the data does not cause a spurious ramp.
    """
    lagged_readings = with_adjacent_hours(
        readings.select("site_id", "second", "radiation").dropna(), "radiation"
    )
    ramp = col("radiation") - col("before")
    return (
        join_required_site_attributes(
            lagged_readings, sites, "district_id", "utc_offset_seconds"
        )
        .groupBy("district_id", expr("second - utc_offset_seconds AS utc_time"))
        .agg(
            count("*").alias("sites"),
            avg("radiation").alias("mean_radiation"),
            count(ramp).alias("ramp_sites"),
            avg(ramp).alias("mean_ramp"),
            F.max(F.abs(ramp)).alias("max_site_ramp"),
        )
        .withColumn("utc_time", epoch_to_timestamp("utc_time"))
    )


def estimate_exceedance(daily_summaries: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate the daily kWh/m² reached on 50, 75 and 90% of site-days, per district and calendar month."""
    probabilities = [(100 - percent) / 100 for percent in EXCEEDANCE_PERCENTS]
    quantiles = percentile_approx(
        col("radiation") / WATT_HOURS_PER_KWH, probabilities, QUANTILE_ACCURACY
    )
    exceedance_columns = [
        col("quantiles")[i].alias(f"p{percent}_kwh")
        for i, percent in enumerate(EXCEEDANCE_PERCENTS)
    ]
    return (
        join_required_site_attributes(
            select_complete_solar_days(daily_summaries), sites, "district_id"
        )
        .groupBy("district_id", month("date").alias("month"))
        .agg(count("*").alias("site_days"), quantiles.alias("quantiles"))
        .select("district_id", "month", "site_days", *exceedance_columns)
    )


def diurnal_solar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's typical radiation by calendar month and hour of day."""
    return build_diurnal_profile(read_readings(spark, data_dir, *RADIATION_COMPONENTS))


def typical_solar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source year for each month of a site's typical solar year."""
    return choose_typical_months(read_daily_summaries(spark, data_dir, "radiation"))


def district_solar_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's radiation and ramp rates by UTC hour, for solar fleet planning."""
    return measure_ramps(
        read_readings(spark, data_dir, "radiation"), read_sites(spark, data_dir)
    )


def approx_solar_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate P50, P75 and P90 of daily solar energy for each district and month."""
    return estimate_exceedance(
        read_daily_summaries(spark, data_dir, "radiation"), read_sites(spark, data_dir)
    )
