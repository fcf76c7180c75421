"""Profiling of staged data, including duplicates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    try_divide,
    when,
    year,
)

from tilth.functions.clock import epoch_to_timestamp
from tilth.functions.numbers import round_for_comparison
from tilth.operators.features import DEFAULT_SETTINGS, FeatureSettings
from tilth.operators.readings import (
    READING_KEY,
    aggregate_duplicates,
    latest,
    parse_valid_time_rows,
    parse_staged_rows,
)
from tilth.sources.schemas import HOURLY, HOURLY_VARIABLES
from tilth.sources.tables import read_hourly

QUANTILE_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
    "direct_radiation",
    "diffuse_radiation",
)
PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a rank error of at most 0.15% with 99% confidence.
SKETCH_SIZE = 2000
SKETCH_MERGE_BUCKETS = 256
# A single aggregation over all variables is too wide for Spark's codegen. Staging is columnar, so
# several narrow scans still read each variable only once.
VARIABLES_PER_SCAN = 5


def report_duplicates(hourly: DataFrame) -> DataFrame:
    """Count invalid timestamps, duplicate timestamps and conflicting duplicates per site."""
    # Compare duplicates by a 64-bit fingerprint to shuffle 16 bytes per timestamp instead of two
    # full rows. The IS NULL flags are needed because xxhash64 skips nulls.
    fingerprint = F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in HOURLY_VARIABLES)})"
    )
    staged = parse_valid_time_rows(
        hourly.select(*READING_KEY, fingerprint.alias("fingerprint"))
    )
    count_exprs = {
        "distinct_times": "count(*)",
        "repeated_times": "count_if(copies > 1)",
        "surplus_rows": "sum(copies - 1)",
        "conflicting_times": "count_if(low != high)",
    }
    timestamp_stats = (
        aggregate_duplicates(
            staged,
            {
                "copies": "count(*)",
                "low": "min(fingerprint)",
                "high": "max(fingerprint)",
            },
        )
        .groupBy("site_id")
        .agg(
            *[F.expr(expr).alias(name) for name, expr in count_exprs.items()],
            epoch_to_timestamp(F.min("second")).alias("first_time"),
            epoch_to_timestamp(F.max("second")).alias("last_time"),
        )
    )
    invalid_count_expr = (
        "staged_rows - distinct_times - surplus_rows AS invalid_time_rows"
    )
    return (
        hourly.groupBy("site_id")
        .agg(
            count("*").alias("staged_rows"),
            count_distinct("ingested_at").alias("loads"),
        )
        .join(timestamp_stats, "site_id", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "site_id",
            "staged_rows",
            "loads",
            invalid_count_expr,
            *count_exprs,
            "first_time",
            "last_time",
        )
    )


def measure_duplicate_impact(
    hourly: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each site's season totals before and after deduplicating to the latest records."""
    scales = {
        "precipitation": 1 / settings.precipitation_divisor,
        "direct_radiation": settings.radiation_factor,
    }
    reading_aggs = {"copies": "count(*)"}
    season_aggs = []
    for name, scale in scales.items():
        for column, expr in (
            (f"staged_{name}", f"sum({name})"),
            (f"clean_{name}", latest(name)[name]),
        ):
            reading_aggs[column] = expr
            season_aggs.append((F.sum(column) * scale).alias(column))
    clean_precipitation = col("clean_precipitation")
    return (
        aggregate_duplicates(
            parse_valid_time_rows(hourly).filter(settings.season.holds("date")),
            reading_aggs,
        )
        .groupBy("site_id", settings.season.year("date").alias("year"))
        .agg(
            F.sum("copies").alias("staged_rows"),
            count("*").alias("readings"),
            *season_aggs,
        )
        .withColumn(
            "inflation",
            when(
                round_for_comparison(clean_precipitation) > 0,
                col("staged_precipitation") / clean_precipitation,
            ),
        )
    )


def profile_variables(hourly: DataFrame) -> DataFrame:
    """Compute each variable's null count, unparseable count, range and mean, by year and reported unit."""
    variables = list(HOURLY_VARIABLES)
    batches = [
        variables[start : start + VARIABLES_PER_SCAN]
        for start in range(0, len(variables), VARIABLES_PER_SCAN)
    ]
    return (
        reduce(
            DataFrame.unionByName,
            [_profile_variable_batch(hourly, batch) for batch in batches],
        )
        .groupBy("variable", "year", "unit")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(col("row_count") - col("stated")).alias("null_count"),
            F.sum(col("stated") - col("numbers")).alias("unreadable_count"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            try_divide(F.sum("total"), F.sum("numbers")).alias("mean_value"),
        )
    )


def estimate_quantiles(
    hourly: DataFrame,
    variables: Sequence[str] = QUANTILE_VARIABLES,
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate quantiles per variable and year in a single pass over staging.

    Each input split produces one KLL sketch per year. These are merged in two stages so that no
    single task has to merge all of a year's sketches.
    """
    sketches = [
        F.expr(
            f"struct('{name}' AS variable, count({name}) AS value_count,"
            f" kll_sketch_agg_double(double({name}), {SKETCH_SIZE}) AS sketch)"
        )
        for name in variables
    ]
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        parse_valid_time_rows(hourly)
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy(year("date").alias("year"), "merger")
        .agg(array(*sketches).alias("sketches"))
        .select("year", inline("sketches"))
        .filter("value_count > 0")
        .groupBy("variable", "year")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                "percent": lit(list(percentiles)),
                "estimate": kll_sketch_get_quantile_double("sketch", ranks),
            }
        )
        .select(
            "variable", "year", "value_count", inline(arrays_zip("percent", "estimate"))
        )
        .select("variable", "year", "percent", "value_count", "estimate")
    )


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's invalid timestamps, duplicate hours and conflicting duplicates."""
    return report_duplicates(read_hourly(spark, data_dir))


def duplicate_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate loads inflate each site's growing-season totals."""
    return measure_duplicate_impact(read_hourly(spark, data_dir))


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, unparseable values and ranges for every staged variable, by year and unit."""
    return profile_variables(read_hourly(spark, data_dir))


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of the main hourly variables."""
    return estimate_quantiles(read_hourly(spark, data_dir))


def _profile_variable_batch(hourly: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Aggregate a batch of variables by year and unit combination, then unpivot to one row per variable."""
    unit_columns = [HOURLY.unit_columns[name] for name in variables]
    staged = hourly.selectExpr(
        "time",
        *variables,
        *unit_columns,
        *[f"{name} AS stated_{name}" for name in variables],
    )
    summaries_sql = ", ".join(
        f"struct('{name}' AS variable, {unit} AS unit, count(stated_{name}) AS stated, count({name}) AS numbers,"
        f" double(min({name})) AS low, double(max({name})) AS high, sum(double({name})) AS total)"
        for name, unit in zip(variables, unit_columns)
    )
    return (
        parse_staged_rows(staged)
        .groupBy(year("date").alias("year"), *unit_columns)
        .agg(
            count("*").alias("row_count"),
            F.expr(f"array({summaries_sql}) AS summaries"),
        )
        .select("year", "row_count", inline("summaries"))
    )
