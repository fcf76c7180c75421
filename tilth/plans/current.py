"""A persistent table of current readings, maintained by upsert rather than append."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, when

from tilth.functions.clock import epoch_to_timestamp
from tilth.operators.lookups import split_by_possible_match
from tilth.operators.readings import (
    DAY_KEY,
    READING_KEY,
    aggregate_duplicates,
    latest,
    parse_valid_time_rows,
)
from tilth.sizing import input_bytes, small_tasks, spread
from tilth.sources.keyed import KeyedTable
from tilth.sources.responses import unpack, validate
from tilth.sources.schemas import HOURLY, HOURLY_VARIABLES
from tilth.sources.tables import read_hourly, read_responses
from tilth.workspace import materialise, make_unique_path

_SITE_DAY_EXPRS = ("bigint(site_id)", "to_date(time)")


class CurrentReadings:
    """A table of the selected variables with one row per site and time, partitioned by year.

    Each row also tracks the number of source records seen (``copies``), the ``last_batch`` that
    contained its key, and the resulting action. This metadata makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        variables: Iterable[str] = HOURLY_VARIABLES,
    ):
        self.values = {
            **{name: HOURLY_VARIABLES[name] for name in variables},
            "ingested_at": "timestamp_ntz",
        }
        metadata_schema = {
            "copies": "bigint",
            "last_batch": "bigint",
            "last_action": "string",
        }
        schema = {
            "site_id": "bigint",
            "time": "timestamp_ntz",
            **self.values,
            **metadata_schema,
        }
        self.table = KeyedTable(
            spark, path, schema, READING_KEY, {"year": "year(time)"}, _SITE_DAY_EXPRS
        )

    def merge(self, readings_df: DataFrame, batch: int) -> None:
        """Upsert readings, which must be unique per site and time; a later ``ingested_at`` replaces all values.

        Only incoming keys are written. Batch numbers must increase, except when a batch is replayed.
        """
        incoming_df = readings_df.select(
            *READING_KEY, *self.values, "copies", lit(batch).alias("last_batch")
        )
        if self.table.writes():
            incoming_df = materialise(incoming_df)
            candidates_df, _ = split_by_possible_match(
                self.table.read_around(incoming_df, "year", "site_id"),
                incoming_df,
                _SITE_DAY_EXPRS,
            )
            self.table.upsert(self._changes(candidates_df, incoming_df))
        else:
            self.table.upsert(incoming_df.withColumn("last_action", lit("inserted")))

    def read(self) -> DataFrame:
        """Return the stored readings in the schema expected by the analyses."""
        return _to_dated_readings(self.table.read())

    def read_around(self, readings_df: DataFrame) -> DataFrame:
        """Return stored readings for the years and sites in ``readings_df``. The result may include other rows."""
        return _to_dated_readings(
            self.table.read_around(readings_df, "year", "site_id")
        )

    def actions(self, batch: int) -> DataFrame:
        """Return each reading with the latest batch's merge action: inserted, updated, stale or untouched."""
        action = when(col("last_batch") == batch, col("last_action")).otherwise(
            "untouched"
        )
        return self.table.read().select(
            *READING_KEY, *self.values, action.alias("action")
        )

    def _changes(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        action = (
            when(col("old.last_batch").isNull(), "inserted")
            .when(col("new.ingested_at") > col("old.ingested_at"), "updated")
            .when(col("new.last_batch") > col("old.last_batch"), "stale")
        )
        joined_df = (
            incoming_df.alias("new")
            .join(existing_df.alias("old"), list(READING_KEY), "left")
            .withColumn("action", action)
        )
        return joined_df.filter("action IS NOT NULL").selectExpr(
            *READING_KEY,
            *[
                f"IF(action = 'stale', old.{name}, new.{name}) AS {name}"
                for name in self.values
            ],
            "coalesce(old.copies, 0) + new.copies AS copies",
            "new.last_batch",
            "action AS last_action",
        )


def deduplicate_staged_readings(
    hourly_df: DataFrame, variables: Iterable[str] = HOURLY_VARIABLES
) -> DataFrame:
    """Return the latest staged reading per site and valid timestamp, with its ``ingested_at`` and ``copies`` count."""
    metadata_aggregates = {"ingested_at": "max(ingested_at)", "copies": "count(*)"}
    return aggregate_duplicates(
        parse_valid_time_rows(hourly_df), {**latest(*variables), **metadata_aggregates}
    )


def extract_response_readings(responses_df: DataFrame) -> DataFrame:
    """Extract the most recently fetched reading per site and valid timestamp from the usable responses."""
    return (
        spread(parse_valid_time_rows(unpack(validate(responses_df), HOURLY)), *DAY_KEY)
        .groupBy(*DAY_KEY, "second")
        .agg(_latest_fetched_reading().alias("winner"), count("*").alias("copies"))
        .select("site_id", epoch_to_timestamp().alias("time"), "winner.*", "copies")
    )


def staging_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store deduplicated staging rows, upsert the responses, and return each reading with its merge action."""
    current_readings = CurrentReadings(
        spark, f"{folder or make_unique_path(spark, 'upsert')}/readings"
    )
    hourly_df = read_hourly(spark, data_dir)
    responses_df = read_responses(spark, data_dir)
    with small_tasks(spark, input_bytes(hourly_df) + input_bytes(responses_df)):
        current_readings.merge(deduplicate_staged_readings(hourly_df), batch=0)
        current_readings.merge(extract_response_readings(responses_df), batch=1)
    return current_readings.actions(batch=1)


def _latest_fetched_reading() -> Column:
    return F.max(struct("ingested_at", "response_id", *HOURLY_VARIABLES))


def _to_dated_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.drop("last_batch", "last_action").withColumn(
        "date", to_date("time")
    )
