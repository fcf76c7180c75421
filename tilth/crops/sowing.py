"""Sowing date simulation for every combination of site, crop and observed day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    unix_date,
    when,
)

from tilth.functions.agronomy import degree_days, is_heat_stressed
from tilth.functions.numbers import DECIMALS, round_for_comparison
from tilth.operators.lookups import join_lookup
from tilth.operators.readings import read_daily_summaries
from tilth.sources.tables import read_crops

# Trial outcomes in priority order: if several occur on the same day, the first listed takes precedence.
OUTCOMES = ("unknown", "frost", "heat", "matured", "unripe")


def simulate_sowings(
    daily_df: DataFrame, crops_df: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Count ``trials`` and each of their ``OUTCOMES`` by site, crop and calendar month of sowing.

    A trial ends on the first day with missing temperature data, frost, heat stress or enough accumulated
    degree days for maturity, or on the last day of the horizon. To avoid simulating each trial day by day,
    the next hazard is computed as a running minimum, and the maturity day is found by sorting the target
    degree-day totals together with the observed cumulative totals.
    """
    site_crop_window = Window.partitionBy("site_id", "crop_id")
    day = col("day")

    def end_event(event_day: Column, outcome: str) -> Column:
        return when(
            event_day.isNotNull(),
            struct(
                event_day.alias("day"), lit(OUTCOMES.index(outcome)).alias("outcome")
            ),
        )

    hazard = (
        when(round_for_comparison("min_temperature") < 0, end_event(day, "frost"))
        .when(is_heat_stressed(col("heat_threshold")), end_event(day, "heat"))
        .when(
            ~lead(day).over(site_crop_window.orderBy(day)).eqNullSafe(day + 1),
            end_event(day + 1, "unknown"),
        )
    )
    daily_gdd = degree_days(col("base_temperature"))
    # Cumulative degree days needed for maturity, less a rounding tolerance.
    target_gdd = col("reached") - daily_gdd + col("maturity_gdd") - 10.0**-DECIMALS / 2
    maturity_day = F.min(when(~col("sown"), day)).over(
        site_crop_window.orderBy(desc("total"))
    )
    trial_end = least(
        "hazard",
        end_event(when(maturity_day < day, day).otherwise(maturity_day), "matured"),
        end_event(day + horizon_days - 1, "unripe"),
    )
    outcome_conditions = {
        name: col("end.outcome") == OUTCOMES.index(name)
        for name in ("matured", "frost", "heat", "unripe", "unknown")
    }
    crop_months_df = crops_df.drop("crop_name").withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    # Repartition by site before the join so each daily row is shuffled once rather than once per crop.
    daily_df = daily_df.dropna(subset="temperature_2m").repartition("site_id")
    daily_df = daily_df.withColumns({"day": unix_date("date"), "month": month("date")})
    return (
        join_lookup(daily_df, crop_months_df, "month", spread_by="site_id")
        .withColumns(
            {
                "hazard": hazard,
                "reached": F.sum(daily_gdd).over(site_crop_window.orderBy(day)),
            }
        )
        .withColumns(
            {
                "hazard": F.min("hazard").over(site_crop_window.orderBy(day.desc())),
                "wanted": target_gdd,
            }
        )
        .selectExpr(
            "site_id",
            "crop_id",
            "month",
            "day",
            "hazard",
            "stack(2, false, reached, true, wanted) AS (sown, total)",
        )
        .withColumn("end", trial_end)
        .filter("sown")
        .groupBy("site_id", "crop_id", "month")
        .agg(
            count("*").alias("trials"),
            *[
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ],
            avg(when(outcome_conditions["matured"], col("end.day") - day + 1)).alias(
                "mean_days"
            ),
        )
    )


def sowing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maturity counts and failure counts by cause for each site, crop and sowing month."""
    return simulate_sowings(
        read_daily_summaries(spark, data_dir, "temperature_2m"),
        read_crops(spark, data_dir),
    )
