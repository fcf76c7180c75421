"""Rain events, rolling totals and extremes. Window partitions are per site, with at most 366 daily rows a year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, floor, lag, when, year

from tilth.functions.agronomy import WET_DAY_MM
from tilth.functions.clock import SECONDS_PER_HOUR, epoch_to_timestamp
from tilth.functions.numbers import round_for_comparison
from tilth.operators.readings import (
    BY_SITE,
    select_daily_precipitation,
    read_daily_summaries,
    read_readings,
)
from tilth.operators.sequences import calendar_window, find_runs


def find_rain_events(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Group each site's wet hours into events, with total rainfall, peak and hours since the previous event."""
    wet_readings = readings.filter("precipitation > 0").selectExpr(
        "site_id",
        "second",
        "precipitation AS total_mm",
        # The max of this struct is the wettest hour, with ties broken by earliest time.
        "struct(precipitation AS mm, -second AS earliness) AS peak",
    )
    events = find_runs(
        wet_readings, BY_SITE, max_gap_hours, {"total_mm": F.sum, "peak": F.max}
    )
    previous_end = lag("end").over(Window.partitionBy("site_id").orderBy("start"))
    return events.select(
        "site_id",
        "start_time",
        "end_time",
        col("length").alias("wet_hours"),
        "total_mm",
        col("peak.mm").alias("peak_mm"),
        epoch_to_timestamp(-col("peak.earliness")).alias("peak_time"),
        floor((col("start") - previous_end) / SECONDS_PER_HOUR).alias("pause_hours"),
    )


def compute_rolling_rainfall(days: DataFrame) -> DataFrame:
    """Compute rolling 7-, 30- and 90-day rainfall and days since the last wet day, per site and date."""
    total = col("total_mm")

    def over_trailing_days(num_days: int, aggregate: Column) -> Column:
        return aggregate.over(calendar_window(1 - num_days, 0, "site_id"))

    cumulative_window = calendar_window(Window.unboundedPreceding, 0, "site_id")
    last_wet_date = F.max(when(total >= WET_DAY_MM, col("date"))).over(
        cumulative_window
    )
    return days.select(
        "site_id", "date", round_for_comparison("precipitation").alias("total_mm")
    ).withColumns(
        {
            **{
                f"mm_{num_days}": over_trailing_days(num_days, F.sum(total))
                for num_days in (7, 30, 90)
            },
            "days_30": over_trailing_days(30, count(total)),
            "days_since_wet": datediff("date", last_wet_date),
        }
    )


def compute_rainfall_extremes(
    days: DataFrame, very_wet_percentile: int = 95
) -> DataFrame:
    """Compute maximum 1-day and 5-day rainfall and total rainfall on very wet days, per site and year."""
    total = col("total_mm")
    threshold = col("threshold_mm")
    is_wet = total >= WET_DAY_MM
    five_day_window = calendar_window(-4, 0, "site_id")
    site_window = Window.partitionBy("site_id")
    # Use integer arithmetic so floating-point rounding cannot affect which day sets the threshold.
    meets_percentile = 100 * count_if(is_wet).over(
        site_window.orderBy(total)
    ) >= very_wet_percentile * count_if(is_wet).over(site_window)
    return (
        select_daily_precipitation(days)
        .withColumn(
            "five_day_mm",
            when(
                count(total).over(five_day_window) == 5,
                F.sum(total).over(five_day_window),
            ),
        )
        .withColumn("eligible_mm", when(is_wet & meets_percentile, total))
        .withColumn("threshold_mm", F.min("eligible_mm").over(site_window))
        .groupBy("site_id", year("date").alias("year"))
        .agg(
            count_if(is_wet).alias("wet_days"),
            F.max(total).alias("max_1day_mm"),
            F.max("five_day_mm").alias("max_5day_mm"),
            F.max(threshold).alias("threshold_mm"),
            F.sum(when(total > threshold, total).otherwise(0.0)).alias("very_wet_mm"),
        )
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's hourly precipitation grouped into rain events."""
    return find_rain_events(read_readings(spark, data_dir, "precipitation"))


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's rolling 7-, 30- and 90-day precipitation and days since the last wet day."""
    return compute_rolling_rainfall(
        read_daily_summaries(spark, data_dir, "precipitation")
    )


def rainfall_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's annual extreme precipitation indices."""
    return compute_rainfall_extremes(
        read_daily_summaries(spark, data_dir, "precipitation")
    )
