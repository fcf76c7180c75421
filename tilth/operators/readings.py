"""Deduplicate staged rows into readings and aggregate readings by day.

Staging is append-only, so refetching an hour creates a duplicate. A *reading* is the most recently
ingested row for a site and hour. Deduplication uses an aggregate that buffers one row per key and
leaves at most one row per site and time, regardless of how often it was fetched. Downstream steps
rely on this to assume that a site's row count is bounded by its date range.

Parsed rows and readings expose their timestamp as ``second``, ``time`` and ``date``. Spark prunes
the columns that a job does not use.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    month,
    size,
    when,
)

from tilth.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_to_date,
    epoch_to_hour,
    parse_date,
    parse_timestamp,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from tilth.functions.numbers import sum_columns, parse_number, round_for_comparison
from tilth.functions.units import CONVERSIONS, to_standard_unit
from tilth.operators.projection import with_columns_evaluated_once
from tilth.sizing import spread
from tilth.sources.schemas import HOURLY_VARIABLES
from tilth.sources.tables import read_daily, read_hourly

BY_SITE = ("site_id",)
READING_KEY = ("site_id", "time")
DAY_KEY = ["site_id", "date"]
# The derived variable "radiation" is the sum of these components, or null if either is null.
RADIATION_COMPONENTS = ("direct_radiation", "diffuse_radiation")

# Maps each daily summary column to its aggregate function and input variable.
DAY_AGGREGATES = {
    "temperature_2m": ("avg", "temperature_2m"),
    "max_temperature": ("max", "temperature_2m"),
    "min_temperature": ("min", "temperature_2m"),
    "temperature_hours": ("count", "temperature_2m"),
    "relative_humidity_2m": ("avg", "relative_humidity_2m"),
    "precipitation": ("sum", "precipitation"),
    "precipitation_hours": ("count", "precipitation"),
    "sunshine_duration": ("sum", "sunshine_duration"),
    "direct_radiation": ("sum", "direct_radiation"),
    "diffuse_radiation": ("sum", "diffuse_radiation"),
    "radiation": ("sum", "radiation"),
    "radiation_hours": ("count", "radiation"),
    "soil_temperature_6cm": ("avg", "soil_temperature_6cm"),
    "wind_speed_10m": ("avg", "wind_speed_10m"),
}

# Above this many aggregates per group, the cost of updating them outweighs the smaller shuffle.
MAX_SLOTS = 20
# Groups spanning fewer hours than this produce more shuffle data than their input rows would.
MIN_SPAN_HOURS = 3


def parse_staged_rows(hourly_df: DataFrame) -> DataFrame:
    """Parse the timestamp and numeric columns of staged rows. Malformed values become null."""
    string_cols = [
        name
        for name, dtype in hourly_df.dtypes
        if name in HOURLY_VARIABLES and dtype == "string"
    ]
    parsed_df = with_columns_evaluated_once(
        hourly_df, second=to_epoch_seconds(parse_timestamp("time"))
    )
    return parsed_df.withColumns(
        {**{name: parse_number(name) for name in string_cols}, **_time_columns()}
    )


def parse_valid_time_rows(hourly_df: DataFrame) -> DataFrame:
    """Parse staged rows and keep those with a valid timestamp, including duplicates."""
    return parse_staged_rows(hourly_df).filter("second IS NOT NULL")


def convert_to_standard_units(hourly_df: DataFrame) -> DataFrame:
    """Convert staged air temperature to Celsius, precipitation to mm and wind speed to km/h."""
    converted_df = hourly_df.withColumns(
        {name: to_standard_unit(name) for name in CONVERSIONS}
    )
    return converted_df.drop(*[f"{name}_unit" for name in CONVERSIONS])


def latest(*variables: str) -> dict[str, str]:
    """Build SQL aggregates that select each variable, even if null, from the most recently ingested row.

    Duplicates with the same ``ingested_at`` are identical, so aggregating each column separately yields
    a consistent row. It also keeps the buffer fixed-width, so Spark uses hash rather than sort aggregation.
    """
    return {name: f"max_by({_variable_sql(name)}, ingested_at)" for name in variables}


def aggregate_duplicates(df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Reduce the output of ``parse_valid_time_rows`` to one row per site and time using SQL ``aggregates``.

    Equivalent to grouping by site and time, but that would shuffle one row per hour and scatter each
    day across partitions, forcing another full shuffle for any daily aggregate. Instead, each group
    spans up to half a day, with one array slot per hour. Those hours stay co-located, so the next
    aggregation can partially aggregate them before its own shuffle.

    If there are too many aggregates to use slots, the rows are repartitioned by site and date, so daily
    aggregates need no further shuffle. Each task streams over a day's duplicates and buffers one row per hour.
    """
    span_hours = max(
        (
            hours
            for hours in range(1, MAX_SLOTS // len(aggregates) + 1)
            if HOURS_PER_DAY % hours == 0
        ),
        default=1,
    )
    if span_hours < MIN_SPAN_HOURS:
        agg_exprs = [
            F.expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()
        ]
        partitioned_df = spread(df.withColumn("date", epoch_to_date()), *DAY_KEY)
        aggregated_df = partitioned_df.groupBy(*DAY_KEY, "second").agg(*agg_exprs)
        return aggregated_df.select(
            "site_id", "second", *aggregates, epoch_to_timestamp().alias("time"), "date"
        )

    def aggregate_by_slot(name: str) -> Column:
        slots_sql = ", ".join(
            f"{aggregates[name]} FILTER (WHERE slot = {slot})"
            for slot in range(span_hours)
        )
        return F.expr(f"array({slots_sql}) AS {name}")

    unpack_exprs = [f"get({name}, slot) AS {name}" for name in aggregates]
    return (
        df.selectExpr(
            "*",
            f"int(pmod(second, {span_hours * SECONDS_PER_HOUR}) DIV {SECONDS_PER_HOUR}) AS slot",
        )
        .groupBy("site_id", F.expr(f"second - slot * {SECONDS_PER_HOUR} AS start"))
        .agg(
            F.expr("bit_or(shiftleft(1, slot)) AS occupied"),
            *map(aggregate_by_slot, aggregates),
        )
        # Derive the date from the grouping key so date filters can be pushed down below the shuffle.
        .withColumn("date", epoch_to_date("start"))
        .selectExpr("*", f"explode(sequence(0, {span_hours - 1})) AS slot")
        .filter("getbit(occupied, slot) = 1")
        .selectExpr(
            "site_id",
            f"start + slot * {SECONDS_PER_HOUR} AS second",
            "date",
            *unpack_exprs,
        )
        .withColumn("time", epoch_to_timestamp())
    )


def get_latest_readings(hourly_df: DataFrame, *variables: str) -> DataFrame:
    """Return the latest row per site and valid timestamp, with the given variables (all by default)."""
    variables = variables or [*HOURLY_VARIABLES, "radiation"]
    required_cols = {
        *variables,
        *(RADIATION_COMPONENTS if "radiation" in variables else ()),
    }
    staged_df = hourly_df.selectExpr(
        *READING_KEY,
        "ingested_at",
        *[name for name in hourly_df.columns if name in required_cols],
    )
    return aggregate_duplicates(parse_valid_time_rows(staged_df), latest(*variables))


def parse_valid_date_rows(daily_df: DataFrame) -> DataFrame:
    """Add a parsed ``date`` to daily staging rows and drop those whose date is invalid."""
    return with_columns_evaluated_once(daily_df, date=parse_date("time")).filter(
        "date IS NOT NULL"
    )


def get_latest_sun_times(daily_df: DataFrame) -> DataFrame:
    """Return the most recently ingested ``sunrise``, ``sunset`` and ``daylight_duration`` per site and date."""
    parsed_df = parse_valid_date_rows(daily_df).withColumns(
        {name: parse_timestamp(name) for name in ("sunrise", "sunset")}
    )
    agg_exprs = [
        F.expr(f"{agg_sql} AS {name}")
        for name, agg_sql in latest("sunrise", "sunset", "daylight_duration").items()
    ]
    return parsed_df.groupBy(DAY_KEY).agg(*agg_exprs)


def summarise_days(
    df: DataFrame, keys: Sequence[str] = BY_SITE, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate readings by ``keys`` and date, without converting units.

    The result contains ``row_count``, each of the ``DAY_AGGREGATES`` whose input column is present,
    and any ``extra_aggregates``.
    """
    available_cols = set(df.columns)
    default_exprs = [
        F.expr(f"{function}({variable}) AS {name}")
        for name, (function, variable) in DAY_AGGREGATES.items()
        if variable in available_cols
    ]
    extra_exprs = [expr.alias(name) for name, expr in extra_aggregates.items()]
    return df.groupBy(*keys, "date").agg(
        F.expr("count(*) AS row_count"), *default_exprs, *extra_exprs
    )


def impute_daily_totals(
    readings_df: DataFrame, *variables: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute 24-hour totals, observed hour counts (``VARIABLE_hours``) and ``extra_aggregates`` per site-day.

    Missing hours are imputed with the site's mean for that hour and calendar month, so a gap at night
    adds no radiation. The total is null if the day has no observations or an hour cannot be imputed.
    """
    hours = range(HOURS_PER_DAY)
    slot_exprs = [
        F.expr(f"avg({name}) FILTER (WHERE hour = {hour}) AS {name}_{hour}")
        for name in variables
        for hour in hours
    ]
    extra_exprs = [expr.alias(name) for name, expr in extra_aggregates.items()]
    # Repartition first; otherwise every task that sees part of a day would buffer slots for all its hours.
    daily_df = (
        spread(readings_df.withColumn("hour", epoch_to_hour()), *DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(*slot_exprs, *extra_exprs)
    )
    site_month_window = Window.partitionBy("site_id", "month")
    total_exprs = []
    for name in variables:
        hourly_values = [col(f"{name}_{hour}") for hour in hours]
        observed_count = size(array_compact(array(*hourly_values)))
        total = sum_columns(
            coalesce(value, avg(value).over(site_month_window))
            for value in hourly_values
        )
        total_exprs += [
            when(observed_count > 0, total).alias(name),
            observed_count.alias(f"{name}_hours"),
        ]
    return daily_df.withColumn("month", month("date")).select(
        *DAY_KEY, *total_exprs, *extra_aggregates
    )


def select_daily_temperatures(daily_df: DataFrame) -> DataFrame:
    """Select the mean ``temperature`` for each site-day, excluding nulls."""
    return daily_df.filter("temperature_2m IS NOT NULL").selectExpr(
        *DAY_KEY, "temperature_2m AS temperature"
    )


def select_daily_precipitation(daily_df: DataFrame) -> DataFrame:
    """Select precipitation as ``total_mm`` for each site-day, excluding nulls."""
    return daily_df.filter("precipitation IS NOT NULL").select(
        *DAY_KEY, round_for_comparison("precipitation").alias("total_mm")
    )


def select_complete_solar_days(daily_df: DataFrame) -> DataFrame:
    """Keep site-days that have radiation values for all 24 hours."""
    return daily_df.filter(f"radiation_hours = {HOURS_PER_DAY}")


def with_radiation(readings_df: DataFrame) -> DataFrame:
    """Add ``radiation`` as the sum of direct and diffuse radiation."""
    return readings_df.withColumn("radiation", F.expr(_variable_sql("radiation")))


def read_readings(spark: SparkSession, data_dir: str, *variables: str) -> DataFrame:
    """Load deduplicated readings of the given variables (all by default), without converting units."""
    return get_latest_readings(read_hourly(spark, data_dir), *variables)


def read_daily_summaries(
    spark: SparkSession, data_dir: str, *variables: str
) -> DataFrame:
    """Load readings of the given variables (all by default) and aggregate them by site and date."""
    return summarise_days(read_readings(spark, data_dir, *variables))


def read_sun_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest sunrise, sunset and daylight duration per site and date from ``data_dir``."""
    return get_latest_sun_times(read_daily(spark, data_dir))


def _variable_sql(variable: str) -> str:
    return " + ".join(RADIATION_COMPONENTS) if variable == "radiation" else variable


def _time_columns() -> dict[str, Column]:
    return {"time": epoch_to_timestamp(), "date": epoch_to_date()}
