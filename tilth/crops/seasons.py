"""Seasonal degree days, rainfall and frost. Window partitions are per site, with at most 366 daily rows a year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    transform,
    when,
)

from tilth.functions.agronomy import (
    BASE_TEMPERATURE,
    GROWING_SEASON,
    WET_DAY_MM,
    Season,
    degree_days,
    is_heat_stressed,
    season_year,
)
from tilth.functions.numbers import round_for_comparison
from tilth.operators.lookups import join_lookup
from tilth.operators.readings import (
    select_daily_precipitation,
    read_daily_summaries,
    read_readings,
    summarise_days,
)
from tilth.operators.sequences import calendar_window, consecutive_days_group_id
from tilth.operators.sites import join_required_site_attributes
from tilth.sources.tables import read_crops, read_sites

CHILL_RANGE = (0.0, 7.2)
EXPOSURE_VARIABLES = ("temperature_2m", "precipitation", "sunshine_duration")


def accumulate_degree_days(
    days: DataFrame,
    base_temperature: float = BASE_TEMPERATURE,
    season: Season = GROWING_SEASON,
) -> DataFrame:
    """Compute season-to-date growing degree days and the value for the same date in the previous year."""
    cumulative_window = Window.partitionBy("site_id", "season").orderBy("date")
    calendar_day_window = Window.partitionBy(
        "site_id", F.month("date"), dayofmonth("date")
    ).orderBy("season")
    return (
        days.filter(season.holds("date"))
        .select(
            "site_id",
            "date",
            degree_days(base_temperature).alias("GDD"),
            season.year("date").alias("season"),
        )
        .repartition("site_id")
        .withColumn("cumulative_gdd", F.sum("GDD").over(cumulative_window))
        .withColumn(
            "previous_year_gdd",
            F.max("cumulative_gdd").over(calendar_day_window.rangeBetween(-1, -1)),
        )
        .drop("season")
    )


def find_dry_spells(
    days: DataFrame, min_days: int = 5, season: Season = GROWING_SEASON
) -> DataFrame:
    """Find in-season runs of consecutive dry days and label what ended each: rain, a data gap or season end."""
    spells = (
        select_daily_precipitation(days.filter(season.holds("date")))
        .withColumn("season", season.year("date"))
        .withColumn(
            "next_mm",
            F.max("total_mm").over(calendar_window(1, 1, "site_id", "season")),
        )
        .filter(col("total_mm") < WET_DAY_MM)
        .withColumn("spell", consecutive_days_group_id("site_id", "season"))
        .groupBy("site_id", "season", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            max_by("next_mm", "date").alias("breaking_rain_mm"),
        )
    )
    ended_by = (
        when(season.ends_on("end_date"), "season_end")
        .when(col("breaking_rain_mm").isNotNull(), "rain")
        .otherwise("no_data")
    )
    return spells.filter(col("days") >= min_days).select(
        "site_id",
        "start_date",
        "end_date",
        "days",
        ended_by.alias("ended_by"),
        "breaking_rain_mm",
    )


def find_rain_onset(
    days: DataFrame,
    sowing_mm: float = 20.0,
    dry_days: int = 7,
    lookahead_days: int = 30,
    season: Season = GROWING_SEASON,
) -> DataFrame:
    """Find the rainy season onset per site and season, and count the false starts before it.

    A sowing rain is a wet day that totals at least ``sowing_mm`` together with the next two days. It is
    a false start if the following ``lookahead_days`` contain ``dry_days`` consecutive dry days. The
    onset is the first sowing rain that is not a false start.
    """
    total = col("total_mm")
    dry_day_count = count_if(total < WET_DAY_MM).over(
        calendar_window(1 - dry_days, 0, "site_id")
    )
    three_day_total = F.sum(total).over(calendar_window(0, 2, "site_id"))
    has_dry_spell_ahead = (
        count_if("ends_dry_run").over(
            calendar_window(dry_days, lookahead_days, "site_id")
        )
        > 0
    )
    is_sowing_rain = col("sowing_rain")
    onset = col("onset_date")
    first_valid_date = F.min(when(is_sowing_rain & ~col("fails"), col("date"))).over(
        Window.partitionBy("site_id", "year")
    )
    return (
        select_daily_precipitation(days)
        .withColumns(
            {
                "ends_dry_run": dry_day_count == dry_days,
                "sowing_rain": (total >= WET_DAY_MM)
                & (round_for_comparison(three_day_total) >= sowing_mm),
            }
        )
        .withColumn("fails", has_dry_spell_ahead)
        .filter(season.holds("date"))
        .withColumn("year", season.year("date"))
        .withColumn("onset_date", first_valid_date)
        .groupBy("site_id", "year", onset)
        .agg(
            count_if(is_sowing_rain & (onset.isNull() | (col("date") < onset))).alias(
                "false_starts"
            )
        )
    )


def count_frost_and_chill(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate frost dates and chill hours per site and ``cold_year``.

    ``cold_year`` runs from July to June in the northern hemisphere and is the calendar year in the southern.
    """
    temperature = col("temperature_2m")
    days = summarise_days(
        readings.filter(temperature.isNotNull()),
        chill_hours=count_if(temperature.between(*CHILL_RANGE)),
    )
    cold_year = season_year("date", when(col("latitude") < 0, 1).otherwise(7))
    frost_date = when(col("min_temperature") < 0, col("date"))
    return (
        join_required_site_attributes(days, sites, "latitude")
        .groupBy("site_id", cold_year.alias("cold_year"))
        .agg(
            F.sum("row_count").alias("hours"),
            F.sum("chill_hours").alias("chill_hours"),
            count(frost_date).alias("frost_days"),
            F.min(frost_date).alias("first_frost"),
            F.max(frost_date).alias("last_frost"),
            F.min("min_temperature").alias("min_temperature"),
        )
    )


def exposure_aggregates() -> list:
    """Return the weather exposure aggregate expressions for daily summaries joined with crop parameters."""
    return [
        F.sum(degree_days(col("base_temperature"))).alias("GDD"),
        count_if(is_heat_stressed(col("heat_threshold"))).alias("heat_stress_days"),
        F.sum("precipitation").alias("precipitation_mm"),
        F.sum("sunshine_duration").alias("sunshine_duration"),
    ]


def summarise_crop_seasons(days: DataFrame, crops: DataFrame) -> DataFrame:
    """Compute season totals per site and crop, using each crop's season months and temperature thresholds."""
    start_month = col("season_start_month")
    end_month = col("season_end_month")
    months = transform(
        sequence(start_month, start_month + pmod(end_month - start_month, lit(12))),
        lambda month: (month - 1) % 12 + 1,
    )
    crop_months = crops.drop("crop_name").withColumn("month", explode(months))
    # Repartition by site before the join so each daily row is shuffled once rather than once per crop.
    days = days.repartition("site_id").withColumn("month", F.month("date"))
    return (
        join_lookup(days, crop_months, "month", spread_by="site_id")
        .groupBy(
            "site_id", "crop_id", season_year("date", start_month).alias("season_year")
        )
        .agg(count("*").alias("days"), *exposure_aggregates())
    )


def season_gdd_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative growing degree days for each season, with the previous year's values."""
    return accumulate_degree_days(
        read_daily_summaries(spark, data_dir, "temperature_2m")
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growing-season dry spells of at least five days and the reason each ended."""
    return find_dry_spells(read_daily_summaries(spark, data_dir, "precipitation"))


def rainy_season_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rainy season onset date for each site and year."""
    return find_rain_onset(read_daily_summaries(spark, data_dir, "precipitation"))


def frost_and_chill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's frost dates and chill hours per cold season, accounting for hemisphere."""
    return count_frost_and_chill(
        read_readings(spark, data_dir, "temperature_2m"), read_sites(spark, data_dir)
    )


def crop_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather exposure features for every combination of site, crop and season."""
    return summarise_crop_seasons(
        read_daily_summaries(spark, data_dir, *EXPOSURE_VARIABLES),
        read_crops(spark, data_dir),
    )
