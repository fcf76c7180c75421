"""Run data quality checks before the transform so that only valid values reach the warehouse."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tilth.functions.clock import parse_timestamp, to_epoch_seconds
from tilth.functions.units import to_standard_unit
from tilth.operators.readings import (
    BY_SITE,
    DAY_KEY,
    READING_KEY,
    aggregate_duplicates,
    latest,
    parse_valid_time_rows,
)
from tilth.operators.sequences import with_adjacent_hours
from tilth.plans.transform import publish_tables
from tilth.quality.faults import PLAUSIBILITY_RULES, is_spike
from tilth.quality.repairs import fill_gaps
from tilth.sizing import input_bytes, small_tasks
from tilth.sources.schemas import HOURLY_VARIABLES
from tilth.sources.tables import read_hourly
from tilth.sources.warehouse import Warehouse
from tilth.workspace import Scratch, materialise, make_unique_path, run_concurrently

CONVERTED_VARIABLES = ("temperature_2m", "precipitation")
RANGE_RULES = (
    "negative_precipitation",
    "negative_direct",
    "negative_diffuse",
    "sunshine_range",
)


def compute_temperature_repairs(parsed_df: DataFrame) -> DataFrame:
    """Return ``spike`` flags and interpolated ``estimate`` rows. Input must have valid timestamps and be in Celsius."""
    value_col = "temperature_2m"
    observed_df = (
        aggregate_duplicates(parsed_df, latest(value_col))
        .select("site_id", "second", value_col)
        .filter(f"{value_col} IS NOT NULL")
    )
    spike_flag = coalesce(is_spike(value_col), lit(False))
    flagged_df = materialise(
        with_adjacent_hours(observed_df, value_col).select(
            *observed_df.columns, spike_flag.alias("spike")
        )
    )
    filled_df = fill_gaps(flagged_df.filter("NOT spike")).filter("filled")
    estimates_df = filled_df.select(
        "site_id",
        to_epoch_seconds("time").alias("second"),
        col(value_col).alias("estimate"),
    )
    return (
        flagged_df.filter("spike")
        .drop(value_col)
        .unionByName(estimates_df, allowMissingColumns=True)
    )


def reject_faults(hourly_df: DataFrame) -> DataFrame:
    """Return readings in Celsius and mm, moving invalid values to a ``rejected`` array of (variable, reason, value).

    Values with an unknown unit or out of range are rejected first, then spikes among the remaining values.
    Each hour of a short temperature gap gets a row with an ``estimate``. Spikes and gaps are detected on the
    temperature column alone and unioned with the input before deduplication, so full rows are shuffled only once.
    """
    raw_cols = {f"stated_{name}": col(name) for name in CONVERTED_VARIABLES}
    parsed_df = parse_valid_time_rows(hourly_df).withColumns(
        raw_cols | {name: to_standard_unit(name) for name in CONVERTED_VARIABLES}
    )
    readings_df = aggregate_duplicates(
        parsed_df.unionByName(
            compute_temperature_repairs(parsed_df), allowMissingColumns=True
        ),
        latest(*HOURLY_VARIABLES, *raw_cols)
        | {"spike": "bool_or(spike)", "estimate": "max(estimate)"},
    )
    checks = [
        (name, "unknown_unit", col(name).isNull()) for name in CONVERTED_VARIABLES
    ]
    checks += [
        (name, rule, expr(f"{name} {predicate}"))
        for rule, (name, predicate) in PLAUSIBILITY_RULES.items()
        if rule in RANGE_RULES
    ]
    checks.append(("temperature_2m", "spike", col("spike")))

    def build_rejection(name: str, reason: str, is_invalid: Column) -> Column:
        raw_value = col(f"stated_{name}" if name in CONVERTED_VARIABLES else name)
        return when(
            is_invalid & raw_value.isNotNull(),
            struct(
                lit(name).alias("variable"),
                lit(reason).alias("reason"),
                raw_value.alias("value"),
            ),
        )

    cleaned_cols = {
        name: when(is_invalid, None).otherwise(col(name))
        for name, reason, is_invalid in checks
        if reason != "unknown_unit"
    }
    rejections = array_compact(array(*[build_rejection(*check) for check in checks]))
    validated_df = readings_df.withColumns({"rejected": rejections, **cleaned_cols})
    return validated_df.select(*READING_KEY, *HOURLY_VARIABLES, "rejected", "estimate")


def run_quality_controlled(hourly_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean staged rows, publish the per-site tables, and return daily metrics with rejected and filled counts.

    Also writes the cleaned ``readings`` (with interpolated temperatures flagged as ``filled``), the
    ``rejected_values``, and an ``invalid_times`` table of raw rows with invalid timestamps.
    """
    spark = hourly_df.sparkSession
    with small_tasks(spark, input_bytes(hourly_df)), Scratch(spark) as scratch:
        validated_df = scratch.store(reject_faults(hourly_df))
        cleaned_df = validated_df.withColumns(
            {
                "temperature_2m": coalesce("temperature_2m", "estimate"),
                "filled": col("estimate").isNotNull(),
                "rejected_values": zeroifnull(array_size("rejected")),
                "date": to_date("time"),
            }
        )
        readings_df, *_ = run_concurrently(
            spark,
            partial(
                warehouse.publish, "readings", cleaned_df.drop("rejected", "estimate")
            ),
            partial(
                warehouse.overwrite,
                "rejected_values",
                validated_df.select(*READING_KEY, inline("rejected")),
            ),
            partial(
                warehouse.overwrite,
                "invalid_times",
                hourly_df.filter(parse_timestamp("time").isNull()),
            ),
        )
        publish_tables(readings_df, warehouse, BY_SITE)
    repair_counts_df = readings_df.groupBy(DAY_KEY).agg(
        F.sum("rejected_values").alias("rejected_values"),
        count_if("filled").alias("filled_hours"),
    )
    metric_cols = [
        "GDD",
        "precipitation",
        "sunshine_duration",
        "direct_radiation",
        "diffuse_radiation",
    ]
    return repair_counts_df.join(
        warehouse.read("daily").select(*DAY_KEY, *metric_cols), DAY_KEY
    )


def quality_controlled_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate, convert units, reject invalid values, fill short gaps and publish; return the daily metrics."""
    return run_quality_controlled(
        read_hourly(spark, data_dir),
        Warehouse(spark, folder or make_unique_path(spark, "cleaned")),
    )
