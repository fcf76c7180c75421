"""Streaming ingestion into the staging and current readings tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.current import CurrentReadings, deduplicate_staged_readings
from tilth.plans.extract import ExtractPipeline
from tilth.sizing import small_tasks
from tilth.sources import files
from tilth.sources.responses import ROW_ORIGIN
from tilth.sources.schemas import HOURLY
from tilth.sources.tables import get_table_path
from tilth.streaming.base import StreamingTable


class ResponseIngest(StreamingTable):
    """Runs the extract pipeline on each micro-batch of responses. Its ledger makes replays idempotent."""

    @cached_property
    def extract(self) -> ExtractPipeline:
        """The pipeline that writes to the archive, staging and quarantine."""
        return ExtractPipeline(self.spark, self.folder)

    def changes(self) -> DataFrame:
        return self.source("archive_responses")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.extract.run(batch_df)

    def read(self) -> DataFrame:
        return self.extract.staging.read(HOURLY.table).select(
            *ROW_ORIGIN, "site_id", *HOURLY.members
        )


class LatestReadings(StreamingTable):
    """Maintains the latest reading for each site and hour, with the number of copies received."""

    @cached_property
    def current(self) -> CurrentReadings:
        """The target table of current readings."""
        return CurrentReadings(self.spark, f"{self.folder}/readings")

    def changes(self) -> DataFrame:
        return self.source(HOURLY.table).drop(*HOURLY.unit_columns.values())

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # A micro-batch does not expose its input files, so use the staging table's size as an upper bound.
        staged_bytes = files.total_bytes(
            self.spark, get_table_path(self.data_dir, HOURLY.table)
        )
        with small_tasks(batch_df.sparkSession, min(staged_bytes, self.batch_bytes)):
            self.current.merge(deduplicate_staged_readings(batch_df), batch)

    def read(self) -> DataFrame:
        return self.current.read().drop("date")


def stream_response_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate and stage each incoming response exactly once, and return the hourly staging table."""
    return ResponseIngest(spark, data_dir, folder).catch_up()


def stream_latest_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of current readings, handling duplicates, revisions and late loads."""
    return LatestReadings(spark, data_dir, folder).catch_up()
