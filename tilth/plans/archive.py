"""Archive the rows of the latest usable response for each site and year."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from tilth.sources.keyed import KeyedTable
from tilth.sources.responses import ROW_ORIGIN, unpack, usable_responses, validate
from tilth.sources.schemas import SECTIONS, Section
from tilth.sources.tables import is_before, read_responses
from tilth.workspace import materialise, make_unique_path, run_concurrently

# The year is an untrusted string from the response body. Anything other than four digits goes to
# partition -1, so a response cannot inject an arbitrary directory name.
_PARTITIONS = {
    "archive_year": r"IF(year RLIKE '\\A[0-9]{4}\\z', CAST(year AS int), -1)"
}
_KEYS = ("site_id", "year")
_INDEX_SCHEMA = {
    "site_id": "bigint",
    "year": "string",
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
}


class YearArchive:
    """An archive under ``folder`` with one Parquet table per section, partitioned by year.

    A separate index tracks archived responses. It is updated only after all sections are written,
    so a retry reprocesses a partial run and skips a completed one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sections: Sequence[Section] = SECTIONS
    ):
        self.spark = spark
        self.tables = {}
        for section in sections:
            schema = {**section.staging_schema, **ROW_ORIGIN, "year": "string"}
            self.tables[section] = KeyedTable(
                spark, f"{folder}/{section.name}", schema, _KEYS, _PARTITIONS
            )
        self._index = KeyedTable(spark, f"{folder}/index", _INDEX_SCHEMA, _KEYS)

    def read(self, section: Section, year: int | None = None) -> DataFrame:
        """Read a section's rows, pruning to a single partition if ``year`` is given."""
        return self.tables[section].read(
            "true" if year is None else f"archive_year = {int(year)}"
        )

    def store(self, validated_df: DataFrame) -> None:
        """Replace each site-year for which ``validated_df`` contains the latest response so far.

        Runs are idempotent and may arrive out of order. ``validated_df`` is read several times, so it
        should be materialised.
        """
        usable_df = usable_responses(validated_df)
        index_updates_df = materialise(self._winners(usable_df))
        if index_updates_df.isEmpty():
            return
        latest_responses_df = usable_df.join(
            index_updates_df, "response_id", "left_semi"
        )
        write_tasks = [
            partial(
                table.upsert,
                unpack(latest_responses_df, section, "year"),
                index_updates_df,
            )
            for section, table in self.tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        self._index.upsert(index_updates_df)

    def contents(self) -> DataFrame:
        """Return the response ID, row count and time range for each archived site, year and section."""
        summaries = [
            self.read(section)
            .groupBy(
                "site_id", "year", lit(section.name).alias("section"), "response_id"
            )
            .agg(
                count("*").alias("row_count"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
            for section in self.tables
        ]
        return reduce(DataFrame.unionByName, summaries)

    def _winners(self, usable_df: DataFrame) -> DataFrame:
        """Return index entries for responses that are the latest for their site-year and not yet archived."""
        incoming_df = usable_df.select(*_INDEX_SCHEMA)
        archived_df = self._index.read_around(incoming_df, "site_id")
        candidates_df = incoming_df.withColumn("archived", lit(False)).union(
            archived_df.withColumn("archived", lit(True))
        )
        return (
            candidates_df.groupBy("site_id", "year")
            .agg(F.max(struct("fetched_at", "response_id", "archived")).alias("latest"))
            .filter("NOT latest.archived")
            .select("site_id", "year", "latest.fetched_at", "latest.response_id")
        )


def year_archive_replace(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_run_at: datetime = datetime(2025, 7, 4),
) -> DataFrame:
    """Archive responses in two batches split at ``first_run_at``, replay the second, and summarise the archive."""
    archive = YearArchive(spark, folder or make_unique_path(spark, "archive"))
    in_first_batch = is_before("fetched_at", first_run_at)
    usable_df = materialise(usable_responses(validate(read_responses(spark, data_dir))))
    for batch_filter in (in_first_batch, ~in_first_batch, ~in_first_batch):
        archive.store(usable_df.filter(batch_filter))
    return archive.contents()
