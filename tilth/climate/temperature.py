"""Anomalies, trends and heat waves. Window partitions are per site, with at most 366 daily rows a year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    explode,
    month,
    row_number,
    stddev_samp,
    struct,
    when,
    year,
)

from tilth.functions.agronomy import HEAT_THRESHOLD, is_heat_stressed
from tilth.functions.numbers import round_for_comparison
from tilth.operators.readings import select_daily_temperatures, read_daily_summaries
from tilth.operators.sequences import consecutive_days_group_id


def compute_monthly_anomalies(days: DataFrame) -> DataFrame:
    """Compute monthly temperature anomalies relative to each site's normal for the calendar month."""
    months = (
        select_daily_temperatures(days)
        .groupBy("site_id", year("date").alias("year"), month("date").alias("month"))
        .agg(count("*").alias("days"), avg("temperature").alias("temperature"))
    )
    site_month_window = Window.partitionBy("site_id", "month")
    normal = avg("temperature").over(site_month_window)
    stddev = stddev_samp("temperature").over(site_month_window)
    anomaly = col("temperature") - normal
    return months.withColumns(
        {
            "years": count("*").over(site_month_window),
            "normal": normal,
            "anomaly": anomaly,
            "z_score": when(round_for_comparison(stddev) > 0, anomaly / stddev),
        }
    )


def estimate_trend(days: DataFrame) -> DataFrame:
    """Estimate each site's seasonal Sen's slope: the median change per year between matching calendar days.

    Each day is paired only with the same calendar day in other years, so a window holds one row per year
    regardless of the number of sites or duplicates in the table. The median uses a sort, which can spill to disk.
    """
    prior_years_window = (
        Window.partitionBy("site_id", month("date"), dayofmonth("date"))
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change = col("temperature") - col("earlier.temperature")
    slopes = (
        select_daily_temperatures(days)
        .repartition("site_id")
        .withColumn("year", year("date"))
        .withColumn(
            "earlier",
            collect_list(struct("year", "temperature")).over(prior_years_window),
        )
        .withColumn("earlier", explode("earlier"))
        .select(
            "site_id",
            round_for_comparison(change).alias("change"),
            (change / (col("year") - col("earlier.year"))).alias("slope"),
        )
    )
    slope_window = Window.partitionBy("site_id").orderBy("slope")
    pair_count = count("*").over(
        slope_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        slopes.withColumn(
            "in_middle",
            F.abs(2 * row_number().over(slope_window) - 1 - pair_count) <= 1,
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("pairs"),
            count_if(col("change") > 0).alias("rising"),
            count_if(col("change") < 0).alias("falling"),
            avg(when(col("in_middle"), col("slope"))).alias("slope_per_year"),
        )
    )


def find_heat_waves(
    days: DataFrame, threshold: float = HEAT_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days with mean temperature above ``threshold`` at each site."""
    return (
        select_daily_temperatures(days.filter(is_heat_stressed(threshold)))
        .withColumn("wave", consecutive_days_group_id("site_id"))
        .groupBy("site_id", "wave")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            F.max("temperature").alias("peak_temperature"),
            F.sum(col("temperature") - threshold).alias("excess_degree_days"),
        )
        .filter(col("days") >= min_days)
        .drop("wave")
    )


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature anomalies relative to each site's normal."""
    return compute_monthly_anomalies(
        read_daily_summaries(spark, data_dir, "temperature_2m")
    )


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's temperature change per year, robust to seasonality, gaps and outliers."""
    return estimate_trend(read_daily_summaries(spark, data_dir, "temperature_2m"))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three heat-stress days at each site."""
    return find_heat_waves(read_daily_summaries(spark, data_dir, "temperature_2m"))
