"""Migrate a legacy pipeline's single-site staging table or yearly archive files."""

from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    count,
    desc_nulls_last,
    first,
    floor,
    inline,
    lit,
    min_by,
    raise_error,
    row_number,
    split,
    struct,
    substring,
    when,
    year,
)

from tilth.functions.clock import parse_timestamp
from tilth.functions.numbers import sum_columns
from tilth.operators.lookups import (
    MAX_BROADCAST_ROWS,
    join_salted,
    split_by_possible_match,
)
from tilth.operators.readings import BY_SITE, parse_valid_time_rows
from tilth.plans.transform import run_transform
from tilth.sizing import input_bytes, small_tasks, spread
from tilth.sources import files
from tilth.sources.schemas import HOURLY, HOURLY_VARIABLES, TEXT_VARIABLES, SchemaError
from tilth.sources.staging import ParquetStaging
from tilth.sources.warehouse import Warehouse
from tilth.workspace import Scratch, materialise, run_concurrently

# Duplicates with the same null count are ranked by these columns, in this order, highest value first.
TIE_BREAKERS = (
    "temperature_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
)


def conform_to_staging_schema(
    df: DataFrame, loaded_at: datetime, site_id: int | None = None
) -> DataFrame:
    """Cast hourly rows to the staging schema, normalising column name case and numeric types.

    ``site_id`` is used if the input lacks that column. Raises if a column is missing or an integer column
    contains a fractional value.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    defaults = {"ingested_at": lit(loaded_at.isoformat())} | (
        {} if site_id is None else {"site_id": lit(site_id)}
    )
    if missing := HOURLY.staging_schema.keys() - source_types.keys() - defaults.keys():
        raise SchemaError(f"hourly rows lack {', '.join(sorted(missing))}")

    def cast_column(name: str, dtype: str) -> Column:
        value = col(name) if name in source_types else defaults[name]
        if dtype == "bigint" and source_types.get(name) in ("float", "double"):
            non_integer_error = raise_error(lit(f"{name} is not a whole number"))
            value = when(value != floor(value), non_integer_error).otherwise(value)
        return value.cast(
            "string"
            if name in TEXT_VARIABLES and source_types[name] == "string"
            else dtype
        ).alias(name)

    return df.select(
        [cast_column(name, dtype) for name, dtype in HOURLY.staging_schema.items()]
    )


def summarise_hours(df: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and minimum null count (``nulls``) per timestamp.

    Also includes the maximum of the first tie-breaker among the rows with the fewest nulls.
    """
    tie_breaker = TIE_BREAKERS[0]
    # Two steps keep the aggregation buffers fixed-width, so Spark uses hash rather than sort aggregation.
    by_null_count = df.groupBy("time", _null_count().alias("nulls")).agg(
        count("*").alias("copies"), F.max(tie_breaker).alias(tie_breaker)
    )
    return by_null_count.groupBy("time").agg(
        F.sum("copies").alias("copies"),
        F.min("nulls").alias("nulls"),
        min_by(tie_breaker, "nulls").alias(tie_breaker),
    )


def deduplicate_by_completeness(df: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the most complete row per timestamp. ``hours`` must be the result of ``summarise_hours(df)``.

    Only candidates are sorted: rows ruled out by the summary are dropped before the shuffle, and exact
    duplicates before the sort.
    """
    candidates, _ = split_by_possible_match(
        df.withColumn("nulls", _null_count()), hours, ["time", "nulls", TIE_BREAKERS[0]]
    )
    # Repartition first: a scan task would hold an entire row group, which can have ten million rows.
    distinct_candidates = _drop_exact_duplicates(
        spread(candidates.drop("nulls"), "time")
    )
    window = Window.partitionBy("time").orderBy(
        _null_count(), *map(desc_nulls_last, TIE_BREAKERS), *df.columns
    )
    return (
        distinct_candidates.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def migrate_single_site(
    source: DataFrame, folder: str, site_id: int, loaded_at: datetime
) -> DataFrame:
    """Migrate a keyless single-site table to ``folder/staging`` and ``folder/warehouse``.

    The source does not identify the latest duplicate, so the most complete row is kept. Rows with an invalid
    timestamp and duplicates that conflict with the kept row go to ``folder/quarantine`` with a ``reason``.
    The migration is idempotent and does not modify the source. Returns monthly control totals.
    """
    spark = source.sparkSession
    hourly = conform_to_staging_schema(source, loaded_at, site_id)
    staging = ParquetStaging(spark, f"{folder}/staging")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    has_valid_time = parse_timestamp("time").isNotNull()
    row_struct = struct(*hourly.columns)
    with small_tasks(spark, input_bytes(source)):
        hours = materialise(summarise_hours(hourly.filter(has_valid_time)))
        deduped = deduplicate_by_completeness(hourly.filter(has_valid_time), hours)
        deduped = staging.replace(HOURLY.table, deduped, "migrated").select(
            "time", row_struct.alias("kept")
        )
        joined = join_salted(
            hourly.filter(has_valid_time),
            deduped,
            ["time"],
            row_struct,
            max_broadcast_rows=MAX_BROADCAST_ROWS,
        )
        conflicts = (
            joined.filter(row_struct != col("kept"))
            .drop("kept")
            .withColumn("reason", lit("differing_copy"))
        )
        quarantined = (
            hourly.filter(~has_valid_time)
            .withColumn("reason", lit("invalid_time"))
            .unionByName(conflicts)
        )
        run_concurrently(
            spark,
            partial(
                quarantined.write.mode("overwrite").parquet, f"{folder}/quarantine"
            ),
            partial(run_transform, staging.read(HOURLY.table), warehouse),
        )
    month_keys = substring("time", 1, 4).alias("year"), substring("time", 6, 2).cast(
        "int"
    ).cast("string").alias("month")
    counts = F.sum("copies").alias("staged_rows"), count("*").alias("hours")
    return (
        hours.groupBy(*month_keys)
        .agg(*counts)
        .join(warehouse.read("monthly"), ["year", "month"])
    )


def restore_archive(
    spark: SparkSession,
    archive: str,
    folder: str,
    loaded_at: datetime,
    site_id: int | None = None,
) -> DataFrame:
    """Rebuild ``folder/staging`` and ``folder/warehouse`` from an archive with one Parquet file or folder per year.

    Each year is read with its own schema, since inferred column types differ between years. The entire
    archive is read before any output is written. Returns the ``archived_type`` and control totals of the
    restored staging table per year and variable.
    """
    names = sorted(files.iter_visible_names(spark, archive))
    if not names:
        raise FileNotFoundError(f"{archive} holds no year")
    yearly_dfs = []
    for name in names:
        raw = spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        ).parquet(f"{archive}/{name}")
        conformed, dtypes = (
            conform_to_staging_schema(raw, loaded_at, site_id),
            raw.select(*HOURLY_VARIABLES).dtypes,
        )
        yearly_dfs.append(
            conformed.withColumn(
                "archived_types", lit(" ".join(dtype for _, dtype in dtypes))
            )
        )
    archived = reduce(DataFrame.unionByName, yearly_dfs)
    staging = ParquetStaging(spark, f"{folder}/staging")
    # Collected during the archive scan: one entry per calendar year and set of types, regardless of row count.
    observation = Observation()
    year_and_types = struct(
        year(parse_timestamp("time")).alias("year"), "archived_types"
    )
    with small_tasks(spark, input_bytes(archived)), Scratch(spark) as scratch:
        restored = scratch.store(
            archived.observe(observation, collect_set(year_and_types).alias("years"))
        )
        staged = staging.replace(
            HOURLY.table, restored.drop("archived_types"), "restored"
        )
        run_transform(
            staging.read(HOURLY.table), Warehouse(spark, f"{folder}/warehouse"), BY_SITE
        )
    observed_types = {
        name: [entry[name] for entry in observation.get["years"]]
        for name in ("year", "archived_types")
    }
    archived_types = spark.createDataFrame(
        pa.table(observed_types), "year int, archived_types string"
    )

    def build_totals(name: str) -> Column:
        value = col(name).cast("double")
        aggregations = {
            "value_count": count,
            "min_value": F.min,
            "max_value": F.max,
            "total": F.sum,
        }
        return struct(
            lit(name).alias("variable"),
            *[agg_func(value).alias(alias) for alias, agg_func in aggregations.items()],
        )

    return (
        parse_valid_time_rows(staged)
        .groupBy(year("date").alias("year"))
        .agg(
            count("*").alias("row_count"),
            array(*map(build_totals, HOURLY_VARIABLES)).alias("totals"),
        )
        .join(
            archived_types.withColumn("archived_types", split("archived_types", " ")),
            "year",
        )
        .select("year", "row_count", inline(arrays_zip("archived_types", "totals")))
        .selectExpr("year", "archived_types AS archived_type", "row_count", "totals.*")
        .select(
            "year",
            "variable",
            "archived_type",
            "row_count",
            "value_count",
            "min_value",
            "max_value",
            "total",
        )
    )


def _null_count() -> Column:
    return sum_columns(col(name).isNull().cast("int") for name in HOURLY_VARIABLES)


def _drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicate rows like ``distinct``, but preserve the sign of -0.0."""
    double_aliases = {
        name: f"first_{name}" for name, dtype in df.dtypes if dtype == "double"
    }
    grouped = df.groupBy(df.columns).agg(
        *[first(name).alias(alias) for name, alias in double_aliases.items()]
    )
    return grouped.select(
        [col(double_aliases.get(name, name)).alias(name) for name in df.columns]
    )
