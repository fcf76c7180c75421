"""Incrementally refresh a daily table with late-arriving and revised loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tilth.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    compute_crop_features,
    with_scaled_indices,
)
from tilth.operators.lookups import prefilter_by_keys
from tilth.operators.readings import BY_SITE, summarise_days
from tilth.plans.current import CurrentReadings, deduplicate_staged_readings
from tilth.sources.keyed import KeyedTable
from tilth.sources.tables import is_before, read_hourly
from tilth.workspace import materialise, make_unique_path

_VARIABLES = ("temperature_2m", "precipitation")
_DAY_KEY = ["site_id", "date"]
_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "GDD": "double",
    "precipitation": "double",
    "drought_index": "double",
    "previous_drought_index": "double",
    "refresh": "string",
    "written_by": "bigint",
}
_LOAD_KEY = ["site_id", "ingested_at"]
_LOAD_SCHEMA = {
    "site_id": "bigint",
    "ingested_at": "timestamp_ntz",
    "row_count": "bigint",
}


class IncrementalDailyTable:
    """Degree days, precipitation and drought index per site and date, stored under ``folder``.

    The current readings and the row count of each processed load are stored alongside the daily table. A
    refresh processes loads that are new or have grown, regardless of their ingestion time, and upserts
    only the readings and days that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.readings = CurrentReadings(spark, f"{folder}/readings", _VARIABLES)
        self.days = KeyedTable(spark, f"{folder}/daily", _SCHEMA, _DAY_KEY)
        self.loads = KeyedTable(spark, f"{folder}/loads", _LOAD_SCHEMA, _LOAD_KEY)

    def refresh(self, hourly: DataFrame) -> DataFrame:
        """Merge the rows staged since the last refresh and return the table.

        The ``refresh`` column marks each day as ``new``, ``reloaded`` or ``kept`` by this call, and
        ``previous_drought_index`` holds its prior index. A kept day's index also changes when
        its site gets a new driest or wettest day.
        """
        version = self.loads.writes() + 1
        load_counts = hourly.groupBy(_LOAD_KEY).agg(count("*").alias("row_count"))
        pending_loads = materialise(
            load_counts.join(self.loads.read(), list(_LOAD_SCHEMA), "left_anti")
        )
        if earliest := pending_loads.agg(F.min("ingested_at")).first()[0]:
            recent = prefilter_by_keys(
                hourly.filter(~is_before("ingested_at", earliest)),
                pending_loads.select("site_id"),
            )
            latest = deduplicate_staged_readings(
                recent.select(*_LOAD_KEY, "time", *_VARIABLES), _VARIABLES
            )
            updates = materialise(
                latest.join(pending_loads, _LOAD_KEY, "left_semi")
                if version > 1
                else latest
            )
            self.readings.merge(updates, version)
            affected_days = updates.select(_DAY_KEY).distinct()
            current = (
                self.readings.read_around(updates).join(
                    affected_days, _DAY_KEY, "left_semi"
                )
                if version > 1
                else updates
            )
            days = compute_crop_features(summarise_days(current), self.settings).select(
                *_DAY_KEY, "GDD", "precipitation"
            )
            self.days.upsert(
                _compute_changed_days(
                    self.days.read_around(pending_loads, "site_id"), days, version
                )
            )
            self.loads.upsert(pending_loads)
        return _mark_earlier_rows_kept(self.days.read(), version).drop("written_by")


def incremental_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_build_at: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Build a daily table from loads before ``first_build_at``, merge the rest, and return it with refresh status."""
    hourly = read_hourly(spark, data_dir)
    table = IncrementalDailyTable(spark, folder or make_unique_path(spark, "daily"))
    table.refresh(hourly.filter(is_before("ingested_at", first_build_at)))
    return table.refresh(hourly)


def _mark_earlier_rows_kept(existing_days: DataFrame, version: int) -> DataFrame:
    """Mark rows from earlier refreshes as ``kept``. Rows from this refresh, even a failed attempt, are unchanged."""
    is_current = col("written_by") == version
    return existing_days.withColumns(
        {
            "previous_drought_index": when(
                is_current, col("previous_drought_index")
            ).otherwise(col("drought_index")),
            "refresh": when(is_current, col("refresh")).otherwise("kept"),
        }
    )


def _compute_changed_days(
    existing_days: DataFrame, updated_days: DataFrame, version: int
) -> DataFrame:
    """Return new and reloaded days, plus existing days whose drought index changed."""
    is_updated = col("touched").isNotNull()
    status = (
        when(col("refresh").isNull(), "new")
        .when(is_updated & (col("refresh") == "kept"), "reloaded")
        .otherwise(col("refresh"))
    )
    value_cols = [
        when(is_updated, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        for name in ("GDD", "precipitation")
    ]
    merged = (
        _mark_earlier_rows_kept(existing_days, version)
        .alias("old")
        .join(
            updated_days.withColumn("touched", lit(True)).alias("new"), _DAY_KEY, "full"
        )
        .select(
            *_DAY_KEY,
            *value_cols,
            "previous_drought_index",
            status.alias("refresh"),
            "touched",
            "drought_index",
        )
        .withColumnRenamed("drought_index", "stored_index")
    )
    rescaled = with_scaled_indices(merged, BY_SITE, drought_index="precipitation")
    return rescaled.filter("touched OR NOT drought_index <=> stored_index").withColumn(
        "written_by", lit(version)
    )
