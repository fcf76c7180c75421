"""Battery sizing to supply a constant load through each site's worst solar deficit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from tilth.functions.clock import HOURS_PER_DAY
from tilth.functions.numbers import (
    floor_at_zero,
    ratio_if_positive,
    round_for_comparison,
)
from tilth.functions.units import WATT_HOURS_PER_KWH
from tilth.operators.readings import impute_daily_totals, read_readings


def size_storage(
    readings: DataFrame, load_fraction: float = 0.8, max_gap_days: int = 7
) -> DataFrame:
    """Compute the minimum storage a horizontal 1 kW array needs to always meet a load (sequent-peak method).

    The daily load is ``load_fraction`` of the array's mean energy. Missing hours are imputed by
    ``impute_daily_totals``. The battery keeps its charge across gaps of up to ``max_gap_days`` days; a longer
    gap starts a new segment at full charge. ``coverage`` is the fraction of segment hours that were measured.
    ``emptiest_on`` is the first date of maximum drawdown, or null if no storage is needed.
    """
    site_window = Window.partitionBy("site_id").orderBy("date")
    elapsed_days = datediff("date", lag("date").over(site_window))
    energy = col("energy")
    load = col("load_kwh")
    balance = col("balance")
    segment_window = Window.partitionBy("site_id", "stretch").orderBy("date")
    drawdown = col("drawn")
    peak_drawdown = F.min(
        when(
            round_for_comparison(drawdown) > 0,
            struct(-round_for_comparison(drawdown), "date"),
        )
    )
    return (
        impute_daily_totals(readings, "radiation")
        .dropna(subset="radiation")
        .withColumn("energy", floor_at_zero(col("radiation") / WATT_HOURS_PER_KWH))
        .withColumn("elapsed", when(elapsed_days <= max_gap_days + 1, elapsed_days))
        .withColumn("stretch", count_if(col("elapsed").isNull()).over(site_window))
        .withColumn(
            "load_kwh", load_fraction * avg(energy).over(Window.partitionBy("site_id"))
        )
        .withColumn("balance", F.sum(energy - load).over(segment_window))
        .withColumn(
            "drawn", floor_at_zero(F.max(balance).over(segment_window)) - balance
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("days"),
            (
                F.sum("radiation_hours")
                / F.sum(HOURS_PER_DAY * coalesce("elapsed", lit(1)))
            ).alias("coverage"),
            F.max(load).alias("load_kwh"),
            F.max(drawdown).alias("storage_kwh"),
            peak_drawdown["date"].alias("emptiest_on"),
        )
        .withColumn("autonomy_days", ratio_if_positive("storage_kwh", load))
    )


def solar_storage_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the battery capacity an off-grid array needs to cover each site's worst solar deficit."""
    return size_storage(read_readings(spark, data_dir, "radiation"))
