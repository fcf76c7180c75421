"""Drought metrics that are comparable across sites."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, month, rank, row_number, when, year

from tilth.functions.agronomy import GROWING_SEASON, Season
from tilth.functions.clock import HOURS_PER_DAY
from tilth.functions.numbers import normal_quantile, round_for_comparison
from tilth.operators.readings import read_readings
from tilth.sources.tables import read_sites

RATE_DECIMALS = 9


def rank_dry_seasons(
    readings: DataFrame,
    sites: DataFrame,
    top_n: int = 10,
    min_hours: int = 72,
    season: Season = GROWING_SEASON,
) -> DataFrame:
    """Return the ``top_n`` sites with the lowest mean daily rainfall in each year's season.

    Each task keeps only its local top N per year before the ranking shuffle.
    """
    rates = _compute_rain_rates(
        readings.filter(season.holds("date")),
        min_hours,
        season.year("date").alias("year"),
    )
    rank_window = Window.partitionBy("year").orderBy(
        round_for_comparison("mm_per_day", RATE_DECIMALS), "site_id"
    )
    return (
        rates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(sites, "site_id", "left")
        .select(
            "year",
            "place",
            "site_id",
            "site_name",
            "district_id",
            "hours",
            "mm_per_day",
        )
    )


def standardise_precipitation(
    readings: DataFrame, min_hours: int = 48, min_years: int = 3
) -> DataFrame:
    """Convert rainfall to normal scores per site and calendar month, using Gringorten's plotting position."""
    rates = _compute_rain_rates(
        readings, min_hours, year("date").alias("year"), month("date").alias("month")
    )
    site_month_window = Window.partitionBy("site_id", "month")
    rank_window = site_month_window.orderBy(
        round_for_comparison("mm_per_day", RATE_DECIMALS)
    )
    mean_rank = (rank().over(rank_window) + count("*").over(rank_window)) / 2
    years = col("years")
    return (
        rates.drop("hours")
        .withColumn("years", count("*").over(site_month_window))
        .withColumn(
            "probability", when(years >= min_years, (mean_rank - 0.44) / (years + 0.12))
        )
        .withColumn("spi", normal_quantile("probability"))
    )


def driest_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sites with the driest growing season in each year."""
    return rank_dry_seasons(
        read_readings(spark, data_dir, "precipitation"), read_sites(spark, data_dir)
    )


def standardised_precipitation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Standardised Precipitation Index (SPI), a drought metric comparable across sites."""
    return standardise_precipitation(read_readings(spark, data_dir, "precipitation"))


def _compute_rain_rates(
    readings: DataFrame, min_hours: int, *period_cols: Column
) -> DataFrame:
    """Compute mean daily rainfall per site and period. Unlike a sum, it is not biased low by missing hours."""
    return (
        readings.groupBy("site_id", *period_cols)
        .agg(
            count("precipitation").alias("hours"),
            (HOURS_PER_DAY * avg("precipitation")).alias("mm_per_day"),
        )
        .filter(col("hours") >= min_hours)
    )
