"""SCD Type 2 revision history of readings, used to reproduce earlier results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from tilth.functions.clock import epoch_to_timestamp
from tilth.operators.readings import parse_valid_time_rows
from tilth.sources.tables import read_hourly
from tilth.workspace import materialise

TRACKED_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
)
# Maximum number of records per site-hour to process in a single window partition.
MAX_LOADS = 10_000

_READING_KEY = ["site_id", "second"]


def build_revision_history(
    hourly: DataFrame,
    variables: Sequence[str] = TRACKED_VARIABLES,
    max_loads: int = MAX_LOADS,
) -> DataFrame:
    """Return every version of each site-hour's values with its validity interval.

    Exact duplicates are dropped before the first shuffle, leaving at most one record per site-hour
    and load. Loads are counted first to detect skew: sites with more than ``max_loads`` are split
    into slices that are processed in parallel.
    """
    records = (
        parse_valid_time_rows(hourly)
        .select(*_READING_KEY, "ingested_at", *variables)
        .distinct()
    )
    skewed_sites = (
        hourly.groupBy("site_id")
        .agg(count_distinct("ingested_at").alias("loads"))
        .filter(f"loads > {max_loads}")
    )
    if skewed_sites.isEmpty():
        versions = _build_versions(records, _READING_KEY, variables)
    else:
        skewed_sites = materialise(skewed_sites)
        versions = _build_versions(
            records.join(skewed_sites, "site_id", "left_anti"), _READING_KEY, variables
        ).unionByName(
            _build_versions_in_slices(
                records.join(skewed_sites, "site_id", "left_semi"), variables
            )
        )
    return versions.select(
        "site_id",
        epoch_to_timestamp().alias("time"),
        "version",
        *variables,
        "loads",
        "valid_from",
        "valid_to",
    )


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reading with its validity interval, for reproducing earlier results."""
    return build_revision_history(read_hourly(spark, data_dir))


def _build_versions(
    records: DataFrame, partition_keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Collapse consecutive unchanged records into versions per ``partition_keys``, counting each version's loads."""
    window = Window.partitionBy(*partition_keys).orderBy("ingested_at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = col("position")
    next_position = coalesce(lead(position).over(window), col("copies") + 1)
    return (
        records.withColumns(
            {
                "position": row_number().over(window),
                "copies": count("*").over(unbounded_window),
                "changed": _has_changed(variables, window),
            }
        )
        .filter("position = 1 OR changed")
        .select(
            *partition_keys,
            row_number().over(window).alias("version"),
            *variables,
            (next_position - position).alias("loads"),
            col("ingested_at").alias("valid_from"),
            lead("ingested_at").over(window).alias("valid_to"),
        )
    )


def _build_versions_in_slices(
    records: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Build versions for skewed site-hours that may have too many records for one task.

    Records are range-partitioned into even slices in ingestion order. Only a slice's first and last
    versions can cross a slice boundary, so only those are merged across slices.
    """
    partitioned = records.repartitionByRange(*_READING_KEY, "ingested_at").withColumn(
        "slice", spark_partition_id()
    )
    slice_keys = [*_READING_KEY, "slice"]
    slice_versions = materialise(
        _build_versions(materialise(partitioned), slice_keys, variables)
    )
    window = Window.partitionBy(_READING_KEY).orderBy("valid_from")
    previous_version = lag("version").over(window)
    local_version = col("version")
    increment = (
        when(local_version > 1, local_version - previous_version)
        .when(previous_version.isNull() | _has_changed(variables, window), 1)
        .otherwise(0)
    )
    boundary_versions = (
        slice_versions.filter("version = 1 OR valid_to IS NULL")
        .withColumns(
            {
                "opened": increment,
                "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
            }
        )
        .withColumn("number", F.sum("opened").over(window).cast("int"))
    )
    merged_versions = boundary_versions.groupBy(
        *_READING_KEY, col("number").alias("version"), *variables
    ).agg(
        F.sum("loads").alias("loads"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
    )
    version_offsets = boundary_versions.filter("version = 1").selectExpr(
        *slice_keys, "number - 1 AS earlier"
    )
    interior_versions = slice_versions.filter(
        "version > 1 AND valid_to IS NOT NULL"
    ).join(version_offsets, slice_keys)
    return merged_versions.unionByName(
        interior_versions.withColumn("version", local_version + col("earlier")).select(
            merged_versions.columns
        )
    )


def _has_changed(variables: Sequence[str], window) -> Column:
    changed = lit(False)
    for name in variables:
        changed |= ~col(name).eqNullSafe(lag(name).over(window))
    return changed
