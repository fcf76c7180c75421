"""Detection of implausible readings, temperature spikes and stuck values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, when

from tilth.functions.clock import epoch_to_timestamp
from tilth.functions.numbers import exceeds
from tilth.operators.readings import (
    aggregate_duplicates,
    read_readings,
    parse_valid_time_rows,
)
from tilth.operators.sequences import find_runs, with_adjacent_hours
from tilth.sources.tables import read_hourly

SPIKE_DEGREES = 8.0
# Rule name -> (reported variable, SQL condition that indicates a violation).
PLAUSIBILITY_RULES = {
    "humidity_range": ("relative_humidity_2m", "NOT BETWEEN 0 AND 100"),
    "sunshine_range": ("sunshine_duration", "NOT BETWEEN 0 AND 3600"),
    "negative_precipitation": ("precipitation", "< 0"),
    "negative_direct": ("direct_radiation", "< 0"),
    "negative_diffuse": ("diffuse_radiation", "< 0"),
    "rain_above_precipitation": ("rain", "> precipitation"),
    "dew_above_temperature": ("dew_point_2m", "> temperature_2m"),
}


def find_implausible(hourly: DataFrame) -> DataFrame:
    """Return one row per staged reading and violated rule. Nulls never violate a rule.

    Deduplication tracks only whether the latest record is invalid. Values are then read in a
    second pass, for the invalid records only.
    """
    violations = {
        rule: f"({variable} {condition})"
        for rule, (variable, condition) in PLAUSIBILITY_RULES.items()
    }
    has_violation = " OR ".join(violations.values())
    join_keys = ["site_id", "second", "ingested_at"]
    latest_records = aggregate_duplicates(
        parse_valid_time_rows(hourly).selectExpr(
            "*", f"IF({has_violation}, ingested_at, NULL) AS faulty_load"
        ),
        {"ingested_at": "max_by(faulty_load, ingested_at)"},
    )
    value_exprs = [
        f"IF({violations[rule]}, double({variable}), NULL) AS {rule}"
        for rule, (variable, _) in PLAUSIBILITY_RULES.items()
    ]
    return (
        parse_valid_time_rows(hourly.filter(has_violation))
        .selectExpr(*join_keys, *value_exprs)
        .distinct()
        .join(latest_records.dropna(subset="ingested_at"), join_keys, "left_semi")
        .unpivot(
            ["site_id", epoch_to_timestamp().alias("time")],
            list(PLAUSIBILITY_RULES),
            "rule",
            "value",
        )
        .dropna(subset="value")
    )


def is_spike(column: str, threshold: float = SPIKE_DEGREES) -> Column:
    """Check whether ``column`` is more than ``threshold`` above both, or below both, ``before`` and ``after``."""
    previous_diff = col(column) - col("before")
    next_diff = col(column) - col("after")
    return (previous_diff * next_diff > 0) & exceeds(
        least(F.abs(previous_diff), F.abs(next_diff)), threshold
    )


def find_temperature_faults(
    readings: DataFrame, spike_degrees: float = SPIKE_DEGREES, min_stuck_hours: int = 6
) -> DataFrame:
    """Find single-hour temperature spikes and constant runs of at least ``min_stuck_hours`` readings."""
    column = "temperature_2m"
    fault_kind = when(is_spike(column, spike_degrees), "spike").when(
        expr(f"{column} IN (before, after)"), "stuck"
    )
    candidates = (
        with_adjacent_hours(
            readings.select("site_id", "second", column).dropna(), column
        )
        .select("site_id", "past_hour", "second", column, fault_kind.alias("kind"))
        .dropna(subset="kind")
    )
    return (
        find_runs(
            candidates,
            ["site_id", "past_hour"],
            max_gap_hours=1,
            constant=["kind", column],
        )
        .filter(f"kind = 'spike' OR length >= {min_stuck_hours}")
        .selectExpr(
            "site_id", "kind", "start_time", "end_time", "length AS readings", column
        )
    )


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that are physically impossible or internally inconsistent."""
    return find_implausible(read_hourly(spark, data_dir))


def temperature_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spikes and stuck values in hourly temperature, which distort extremes and degree days."""
    return find_temperature_faults(read_readings(spark, data_dir, "temperature_2m"))
