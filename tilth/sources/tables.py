"""Readers for the input tables in a data directory. Each is a Parquet file or directory named ``TABLE.parquet``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilth.sources import files
from tilth.sources.schemas import (
    INPUT_SCHEMAS,
    TEXT_VARIABLES,
    validate_schema,
    schema_to_ddl,
)

# Caps the micro-batch size so that a stream does not process a large backlog in one batch.
STREAM_BATCH_BYTES = 256 * 2**30


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table; raises if it is missing or fails schema validation."""
    df = validate_schema(spark.read.parquet(get_table_path(data_dir, table)), table)
    columns = list(INPUT_SCHEMAS[table])
    return df if df.columns == columns else df.select(columns)


def read_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hourly staging table, including duplicates and invalid timestamps."""
    return read_table(spark, data_dir, "hourly_data")


def read_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily staging table: sunrise, sunset and daylight duration."""
    return read_table(spark, data_dir, "daily_data")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather archive responses, one row per request attempt."""
    return read_table(spark, data_dir, "archive_responses")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site reference table."""
    return read_table(spark, data_dir, "sites")


def read_plantings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plantings reported by growers."""
    return read_table(spark, data_dir, "plantings")


def read_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the growth parameters of each crop."""
    return read_table(spark, data_dir, "crops")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, picking up every new file."""
    path = get_table_path(data_dir, table)
    schema = dict(INPUT_SCHEMAS[table])
    if any(files.iter_visible_names(spark, path)):
        stored_types = dict(read_table(spark, data_dir, table).dtypes)
        schema.update(
            {
                name: stored_types[name]
                for name in TEXT_VARIABLES
                if name in stored_types
            }
        )
    reader = spark.readStream.schema(schema_to_ddl(schema)).options(
        maxBytesPerTrigger=batch_bytes,
        recursiveFileLookup=True,
        # By default, Spark silently skips files more than a week older than the newest one.
        maxFileAge="36500d",
    )
    # File streams require a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def is_before(column: str, cutoff: datetime) -> Column:
    """Test whether a ``timestamp_ntz`` column is before ``cutoff``; supports predicate pushdown."""
    return col(column) < lit(cutoff.isoformat()).cast("timestamp_ntz")
