"""Weather exposure and maturity dates for individual plantings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    get,
    greatest,
    lit,
    struct,
    when,
)

from tilth.crops.seasons import EXPOSURE_VARIABLES, exposure_aggregates
from tilth.functions.agronomy import mid_temperature
from tilth.functions.numbers import round_for_comparison
from tilth.operators.lookups import join_lookup
from tilth.operators.projection import with_columns_evaluated_once
from tilth.operators.readings import read_daily_summaries
from tilth.operators.sequences import join_periods, with_period_days
from tilth.sources.tables import read_crops, read_plantings


def with_crop_parameters(plantings: DataFrame, crops: DataFrame) -> DataFrame:
    """Join crop growth parameters to plantings, dropping plantings with no matching crop."""
    return join_lookup(
        plantings, crops.drop("crop_name"), "crop_id", spread_by="planting_id"
    )


def aggregate_weather_exposure(
    plantings: DataFrame, crops: DataFrame, days: DataFrame
) -> DataFrame:
    """Aggregate degree days, heat stress, precipitation and sunshine per planting from sowing through harvest."""
    valid_plantings = with_crop_parameters(
        plantings.filter("sown_on <= harvested_on"), crops
    )
    period_days = (datediff("harvested_on", "sown_on") + 1).cast("bigint")
    return (
        join_periods(valid_plantings, days, ["site_id"], "sown_on", "harvested_on")
        .groupBy("planting_id", period_days.alias("period_days"))
        .agg(count("date").alias("observed_days"), *exposure_aggregates())
    )


def find_maturity_dates(
    plantings: DataFrame, crops: DataFrame, days: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Find the date each planting reaches its crop's ``maturity_gdd``, within ``horizon_days`` of sowing."""
    daily_temperatures = days.select(
        "site_id", "date", mid_temperature().alias("temperature")
    ).dropna()
    last_day = date_add("sown_on", horizon_days - 1)
    sown_plantings = with_crop_parameters(
        plantings.dropna(subset="sown_on"), crops
    ).withColumn("last_day", last_day)

    def make_state(total_gdd: Column, day_count: Column) -> Column:
        return struct(
            total_gdd.alias("accumulated_gdd"), day_count.alias("counted_days")
        )

    def is_mature(state: Column) -> Column:
        total_gdd = state["accumulated_gdd"]
        required_gdd = col("maturity_gdd")
        # Rounding is slow, so only round totals that are close to the threshold.
        meets_threshold = (
            when(
                F.abs(total_gdd - required_gdd) < 1, round_for_comparison(total_gdd)
            ).otherwise(total_gdd)
            >= required_gdd
        )
        return meets_threshold & (state["counted_days"] > 0)

    def accumulate_gdd(state: Column, temperature: Column) -> Column:
        daily_gdd = greatest(temperature - col("base_temperature"), lit(0.0))
        next_state = make_state(
            state["accumulated_gdd"] + daily_gdd, state["counted_days"] + 1
        )
        return when(is_mature(state), state).otherwise(next_state)

    initial_state = make_state(lit(0.0), lit(0).cast("bigint"))
    final_state = col("outcome")
    simulated = with_columns_evaluated_once(
        with_period_days(
            sown_plantings,
            daily_temperatures,
            ["site_id"],
            "sown_on",
            "last_day",
            spread_by="planting_id",
        ),
        outcome=coalesce(
            aggregate("days.temperature", initial_state, accumulate_gdd), initial_state
        ),
    )
    last_counted_date = get("days.date", (final_state["counted_days"] - 1).cast("int"))
    return simulated.select(
        "planting_id",
        when(is_mature(final_state), last_counted_date).alias("maturity_date"),
        "outcome.*",
    )


def planting_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planting's weather exposure between sowing and harvest."""
    days = read_daily_summaries(spark, data_dir, *EXPOSURE_VARIABLES)
    return aggregate_weather_exposure(
        read_plantings(spark, data_dir), read_crops(spark, data_dir), days
    )


def crop_maturity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each planting reached its crop's growing degree day requirement."""
    days = read_daily_summaries(spark, data_dir, "temperature_2m")
    return find_maturity_dates(
        read_plantings(spark, data_dir), read_crops(spark, data_dir), days
    )
