"""Irrigation requirements and solar pump array sizing for each planting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tilth.functions.agronomy import radiation_demand
from tilth.functions.clock import HOURS_PER_DAY
from tilth.functions.numbers import floor_at_zero, ratio_if_positive
from tilth.functions.units import MJ_PER_WATT_HOUR, WATT_HOURS_PER_KWH
from tilth.operators.lookups import join_lookup
from tilth.operators.projection import with_columns_evaluated_once
from tilth.operators.readings import (
    DAY_KEY,
    impute_daily_totals,
    convert_to_standard_units,
    get_latest_readings,
)
from tilth.operators.sequences import with_period_days
from tilth.operators.sites import with_water_capacity
from tilth.sources.tables import read_hourly, read_table

CUBIC_METRES_PER_MM_AND_HECTARE = 10
# Energy required to lift one cubic metre of water by one metre.
LIFT_KWH = 9.81 / 3600


@dataclass(frozen=True)
class Pump:
    """Pump head in metres and efficiency, the fraction of the array's rated energy converted to lift."""

    head_m: float = 20.0
    efficiency: float = 0.4


def size_solar_pumps(
    readings: DataFrame,
    plantings: DataFrame,
    soils: DataFrame,
    crop_water: DataFrame,
    pump: Pump = Pump(),
    allowed_depletion: float = 0.5,
) -> DataFrame:
    """Compute ``water_m3`` and the required ``array_kw`` for each planting with a valid area and growing period.

    The soil starts at field capacity at sowing. Each day, crop demand depletes it and rain recharges it. Any
    deficit beyond ``allowed_depletion`` of its capacity is pumped the same day using that day's solar energy.
    A missing crop coefficient defaults to 1.0 (reference grass).

    Only days with temperature, precipitation and radiation are included (``observed_days``). ``coverage`` is
    their fraction of ``period_days``, and ``season_water_m3`` extrapolates the volume to the full period.
    """
    days = impute_daily_totals(
        readings, "temperature_2m", "radiation", rain=F.sum("precipitation")
    )
    weather = with_water_capacity(days, soils).select(
        *DAY_KEY,
        radiation_demand(
            col("temperature_2m") / HOURS_PER_DAY, col("radiation") * MJ_PER_WATT_HOUR
        ).alias("demand"),
        floor_at_zero(col("rain")).alias("rain"),
        (col("radiation") / WATT_HOURS_PER_KWH).alias("kwh_per_kw"),
        (allowed_depletion * col("water_capacity_mm")).alias("allowed"),
    )

    def update_water_balance(state: Column, day: Column) -> Column:
        deficit = state["deficit"] + (
            coalesce("water_coefficient", lit(1.0)) * day["demand"] - day["rain"]
        )
        pumped = floor_at_zero(deficit - day["allowed"])
        return struct(
            least(floor_at_zero(deficit), day["allowed"]).alias("deficit"),
            (state["pumped_mm"] + pumped).alias("pumped_mm"),
            greatest(state["peak"], ratio_if_positive(pumped, day["kwh_per_kw"])).alias(
                "peak"
            ),
        )

    valid_plantings = plantings.filter("sown_on <= harvested_on AND area_ha > 0")
    valid_plantings = join_lookup(
        valid_plantings, crop_water, "crop_id", spread_by="planting_id", how="left"
    )
    initial_state = struct(
        *[lit(0.0).alias(name) for name in ("deficit", "pumped_mm", "peak")]
    )
    simulated = with_columns_evaluated_once(
        with_period_days(
            valid_plantings,
            weather.dropna(),
            ["site_id"],
            "sown_on",
            "harvested_on",
            spread_by="planting_id",
        ),
        soil=when(
            size("days") > 0, aggregate("days", initial_state, update_water_balance)
        ),
    )
    period_days = datediff("harvested_on", "sown_on") + 1
    observed_days = zeroifnull(array_size("days"))
    m3_per_mm = CUBIC_METRES_PER_MM_AND_HECTARE * col("area_ha")
    return simulated.select(
        "planting_id",
        period_days.cast("bigint").alias("period_days"),
        observed_days.cast("bigint").alias("observed_days"),
        (observed_days / period_days).alias("coverage"),
        (m3_per_mm * col("soil.pumped_mm")).alias("water_m3"),
        ratio_if_positive(
            m3_per_mm * col("soil.pumped_mm") * period_days, observed_days
        ).alias("season_water_m3"),
        (
            m3_per_mm * col("soil.peak") * (LIFT_KWH * pump.head_m / pump.efficiency)
        ).alias("array_kw"),
    )


def solar_irrigation_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planting's irrigation requirement and the solar array size needed to pump it."""
    hourly = convert_to_standard_units(read_hourly(spark, data_dir))
    tables = [
        read_table(spark, data_dir, table)
        for table in ("plantings", "site_soils", "crop_water")
    ]
    return size_solar_pumps(
        get_latest_readings(hourly, "temperature_2m", "precipitation", "radiation"),
        *tables,
    )
