"""Staging maintenance: deduplicate rows, cast column types, or load the tables into a database."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    substring,
    year,
)

from tilth.functions.clock import parse_timestamp
from tilth.operators.readings import READING_KEY, parse_valid_time_rows
from tilth.session import using_settings
from tilth.sizing import input_bytes, small_tasks, spread
from tilth.sources.database import DatabaseStaging
from tilth.sources.schemas import DAILY, HOURLY, HOURLY_VARIABLES, validate_schema
from tilth.sources.staging import Staging
from tilth.sources.tables import is_before, read_hourly, read_table, get_table_path
from tilth.workspace import make_unique_path, run_concurrently

# The column summed as the control total of each staging table.
CONTROL_VARIABLES = {HOURLY.table: "precipitation", DAILY.table: "daylight_duration"}
# By default, a task sorts all its rows by year before writing. With this, it only sorts once past the writer limit.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def get_latest_staged_rows(hourly: DataFrame, whole_days: bool = False) -> DataFrame:
    """Return the latest staged row per site and valid timestamp, with all columns unchanged.

    Spark also applies the window group limit before the shuffle, so an hour with a million duplicates
    shuffles only one row per input split. With ``whole_days``, all duplicates are shuffled instead,
    and the output is clustered by site and day.
    """
    valid_rows = hourly.filter(parse_timestamp("time").isNotNull())
    if whole_days:
        valid_rows = spread(
            valid_rows.withColumn("day", substring("time", 1, 10)), "site_id", "day"
        )
    partition_keys = ("site_id", "day", "time") if whole_days else READING_KEY
    window = Window.partitionBy(*partition_keys).orderBy(desc("ingested_at"))
    return (
        valid_rows.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .select(hourly.columns)
    )


def archive_typed_rows(hourly: DataFrame, folder: str) -> DataFrame:
    """Write typed rows to ``folder/readings``, partitioned by year, and return the stored table.

    Rows with an unparseable timestamp are written unchanged to ``folder/quarantine``. No shuffle is needed:
    a load covers one year, so each input split spans few years and its task keeps one file open per year.
    """
    typed_rows = (
        parse_valid_time_rows(validate_schema(hourly, HOURLY.table))
        .drop("second")
        .withColumn("year", year("date"))
    )
    invalid_rows = hourly.filter(parse_timestamp("time").isNull())
    writer = (
        typed_rows.write.partitionBy("year")
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
    )
    with using_settings(hourly.sparkSession, CONCURRENT_WRITER_SETTINGS):
        run_concurrently(
            hourly.sparkSession,
            partial(writer.parquet, f"{folder}/readings"),
            partial(
                invalid_rows.write.mode("overwrite").parquet, f"{folder}/quarantine"
            ),
        )
    return hourly.sparkSession.read.schema(typed_rows.schema).parquet(
        f"{folder}/readings"
    )


def compute_staging_totals(staging: Staging) -> DataFrame:
    """Return counts and a control total per table and site, to detect lost or duplicated rows."""
    totals = [
        staging.read(table)
        .groupBy(lit(table).alias("table_name"), "site_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("time").isNull()).alias("null_times"),
            count_distinct("time").alias("distinct_times"),
            count_distinct("ingested_at").alias("loads"),
            F.sum(variable).alias("total"),
        )
        for table, variable in CONTROL_VARIABLES.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def dedupe_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return deduplicated hourly staging, keeping the latest row per site and hour."""
    folder = folder or make_unique_path(spark, "deduplicated")
    hourly = read_hourly(spark, data_dir)
    with small_tasks(spark, input_bytes(hourly)):
        get_latest_staged_rows(hourly).write.mode("overwrite").parquet(
            get_table_path(folder, HOURLY.table)
        )
    return read_hourly(spark, folder)


def typed_readings_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return typed staging rows, partitioned by year; quarantine rows with unparseable timestamps."""
    archived = archive_typed_rows(
        read_hourly(spark, data_dir), folder or make_unique_path(spark, "typed")
    )
    return archived.select(
        "site_id", "time", "date", "year", *HOURLY_VARIABLES, "ingested_at"
    )


def staging_database_append(
    spark: SparkSession,
    data_dir: str,
    database: DatabaseStaging | None = None,
    first_load_at: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Append both staging tables to a database in two batches and return its control totals."""
    database = database or DatabaseStaging.from_session(spark, embedded_fallback=True)
    in_first_batch = is_before("ingested_at", first_load_at)

    def load_table(table: str) -> None:
        df = read_table(spark, data_dir, table)
        database.append(table, df.filter(in_first_batch), batch="first")
        database.append(table, df.filter(~in_first_batch), batch="second")

    run_concurrently(
        spark, *[partial(load_table, table) for table in CONTROL_VARIABLES]
    )
    return compute_staging_totals(database)
