"""Streaming monitors for load volume, data quality and daily completeness."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    size,
    to_date,
    when,
)

from tilth.functions.clock import HOURS_PER_DAY, epoch_to_hour, epoch_to_timestamp
from tilth.operators.readings import (
    DAY_KEY,
    parse_valid_date_rows,
    parse_valid_time_rows,
    parse_staged_rows,
)
from tilth.operators.sites import with_district
from tilth.sources.keyed import KeyedTable
from tilth.sources.schemas import DAILY, HOURLY
from tilth.sources.tables import read_sites
from tilth.streaming.base import StreamingTable
from tilth.workspace import materialise


class DayReadiness(StreamingTable):
    """Tracks when each site and date first had all 24 hours and the daily row staged.

    The two streams are unioned into one aggregation, whose state is 25 timestamps per day. A
    stream-stream join would have to keep every row in state.
    """

    output_mode = "update"
    schema = {
        "site_id": "bigint",
        "date": "date",
        "hours": "bigint",
        "has_daily": "boolean",
        "ready_at": "timestamp_ntz",
    }

    @cached_property
    def days(self) -> KeyedTable:
        """The stored readiness table."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/readiness",
            self.schema,
            DAY_KEY,
            {"year": "year(date)"},
        )

    def changes(self) -> DataFrame:
        # The part column is the hour (0 to 23) for hourly rows and 24 for the daily row.
        common_columns = ["site_id", "date", "ingested_at"]
        hourly = parse_valid_time_rows(self.source(HOURLY.table)).select(
            *common_columns, epoch_to_hour().alias("part")
        )
        daily = parse_valid_date_rows(self.source(DAILY.table)).select(
            *common_columns, lit(HOURS_PER_DAY).alias("part")
        )
        *hourly_first_seen, daily_first_seen = [
            expr(f"min(ingested_at) FILTER (WHERE part = {part})")
            for part in range(HOURS_PER_DAY + 1)
        ]
        is_ready = (col("hours") == HOURS_PER_DAY) & col("has_daily")
        return (
            hourly.unionByName(daily)
            .groupBy("site_id", "date")
            .agg(
                size(array_compact(array(*hourly_first_seen)))
                .cast("bigint")
                .alias("hours"),
                daily_first_seen.isNotNull().alias("has_daily"),
                greatest(*hourly_first_seen, daily_first_seen).alias("ready_at"),
            )
            .withColumn("ready_at", when(is_ready, col("ready_at")))
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self.days.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.days.read()


class LoadMonitor(StreamingTable):
    """Tracks the volume and quality of each day's loads by district.

    Streaming aggregations do not support distinct counts, so one row is stored per load. Totals
    for the dates affected by a micro-batch are then recomputed from those rows.
    """

    output_mode = "update"
    counts = ("row_count", "loads", "invalid_times", "null_temperatures")
    figures = {
        **dict.fromkeys(counts, "bigint"),
        "oldest_time": "timestamp_ntz",
        "newest_time": "timestamp_ntz",
    }
    by_week = {"load_week": "floor(unix_date(load_date) / 7)"}

    @cached_property
    def loads(self) -> KeyedTable:
        """The table of per-load metrics."""
        schema = {
            "site_id": "bigint",
            "ingested_at": "timestamp_ntz",
            "load_date": "date",
            **self.figures,
        }
        return KeyedTable(
            self.spark,
            f"{self.folder}/loads",
            schema,
            ["site_id", "ingested_at"],
            self.by_week,
        )

    @cached_property
    def totals(self) -> KeyedTable:
        """The table of metrics aggregated by load date and district."""
        schema = {"load_date": "date", "district_id": "bigint", **self.figures}
        return KeyedTable(
            self.spark, f"{self.folder}/totals", schema, ["load_date"], self.by_week
        )

    def changes(self) -> DataFrame:
        return (
            parse_staged_rows(self.source(HOURLY.table))
            .groupBy("site_id", "ingested_at")
            .agg(
                count("*").alias("row_count"),
                count_if(col("time").isNull()).alias("invalid_times"),
                count_if(col("temperature_2m").isNull()).alias("null_temperatures"),
                epoch_to_timestamp(F.min("second")).alias("oldest_time"),
                epoch_to_timestamp(F.max("second")).alias("newest_time"),
            )
            .withColumns({"load_date": to_date("ingested_at"), "loads": lit(1)})
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        batch_df = materialise(batch_df)
        self.loads.upsert(batch_df)
        affected_dates = batch_df.select("load_date").distinct()
        loads = self.loads.read_around(affected_dates, *self.by_week).join(
            affected_dates, "load_date", "left_semi"
        )
        loads = with_district(loads, read_sites(self.spark, self.data_dir))
        self.totals.upsert(
            loads.groupBy("load_date", "district_id").agg(
                *[F.sum(name).alias(name) for name in self.counts],
                F.min("oldest_time").alias("oldest_time"),
                F.max("newest_time").alias("newest_time"),
            )
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def stream_day_readiness(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Combine the hourly and daily staging streams to report when a site's day is ready to transform."""
    return DayReadiness(spark, data_dir, folder).catch_up()


def stream_load_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor the volume and quality of each day's loads by district."""
    return LoadMonitor(spark, data_dir, folder).catch_up()
