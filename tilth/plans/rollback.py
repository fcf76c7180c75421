"""Roll back faulty loads in a date range, restoring the previous versions of their readings."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count_if, when

from tilth.operators.readings import (
    BY_SITE,
    DAY_KEY,
    aggregate_duplicates,
    parse_valid_time_rows,
)
from tilth.plans.transform import run_transform
from tilth.sizing import input_bytes, small_tasks
from tilth.sources.keyed import KeyedTable
from tilth.sources.schemas import HOURLY, Schema
from tilth.sources.tables import read_hourly
from tilth.sources.warehouse import Warehouse
from tilth.workspace import materialise, make_unique_path

_LOAD_KEY = ["site_id", "ingested_at"]
# Sentinel week for rows with a null ingestion time. It sorts before every date, so no date range includes it.
_NULL_WEEK = -(2**31)


class ReversibleStaging:
    """Hourly staging with rollback support, stored with its quarantine and per-site tables under ``folder``.

    Staging is keyed by load, so a rollback marks the affected loads as deleted without rewriting others. It is
    partitioned by ingestion week, so finding the loads in a date range does not need a full scan.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: Schema = HOURLY.staging_schema
    ):
        unpartitioned = KeyedTable(spark, f"{folder}/staging", schema, _LOAD_KEY)
        partitioned = replace(
            unpartitioned,
            path=f"{unpartitioned.path}/weekly",
            partitions={"load_week": _week_number_sql("ingested_at")},
        )
        # An existing table without weekly partitions keeps its layout and requires a full scan.
        self.staging = unpartitioned if unpartitioned.writes() else partitioned
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", schema, _LOAD_KEY)
        self.warehouse = Warehouse(spark, f"{folder}/warehouse")

    def add(self, hourly: DataFrame) -> None:
        """Upsert complete loads, skipping any that were rolled back, and publish the warehouse tables."""
        if self.quarantine.writes():
            hourly = hourly.join(
                self.quarantine.read().select(_LOAD_KEY).distinct(),
                _LOAD_KEY,
                "left_anti",
            )
        with small_tasks(hourly.sparkSession, input_bytes(hourly)):
            self.staging.upsert(hourly)
        run_transform(self.staging.read(), self.warehouse, BY_SITE, latest_only=True)

    def withdraw(self, first_day: date, last_day: date) -> DataFrame:
        """Quarantine rows ingested in the inclusive date range, republish the tables and return daily outcomes.

        For each day present before the rollback, ``outcome`` is ``removed`` if no readings remain, ``restated``
        if any reading was rolled back, and ``kept`` otherwise. Rows are deleted from staging last, so an
        interrupted run is repeated in full on retry.
        """
        rollback_filter = (
            f"to_date(ingested_at) BETWEEN DATE'{first_day}' AND DATE'{last_day}'"
        )
        week_expr = (
            "load_week" if self.staging.partitions else _week_number_sql("ingested_at")
        )
        first_week = _week_number_sql(f"DATE'{first_day}'")
        last_week = _week_number_sql(f"DATE'{last_day}'")
        rollback_rows = self.staging.read(
            f"{week_expr} BETWEEN {first_week} AND {last_week} AND {rollback_filter}"
        )
        # Prune the weeks strictly inside the range, which contain only faulty loads.
        week_filter = f"({week_expr} <= {first_week} OR {week_expr} >= {last_week})"
        load_keys = materialise(rollback_rows.select(_LOAD_KEY).distinct())
        if not load_keys.isEmpty():
            with small_tasks(rollback_rows.sparkSession, input_bytes(rollback_rows)):
                self.quarantine.upsert(rollback_rows)
            remaining = self.staging.read(f"{week_filter} AND NOT {rollback_filter}")
            run_transform(remaining, self.warehouse, BY_SITE, latest_only=True)
            self.staging.upsert(rollback_rows.limit(0), cleared=load_keys)
        original_rows = parse_valid_time_rows(
            self.staging.read(week_filter).unionByName(
                self.quarantine.read(rollback_filter)
            )
        )
        hours = aggregate_duplicates(
            original_rows,
            {
                "withdrawn": f"max_by({rollback_filter}, ingested_at)",
                "remains": f"bool_or(NOT {rollback_filter})",
            },
        )
        outcome = (
            when(~bool_or("remains"), "removed")
            .when(bool_or("withdrawn"), "restated")
            .otherwise("kept")
        )
        days = hours.groupBy(DAY_KEY).agg(
            outcome.alias("outcome"), count_if("remains").alias("hours")
        )
        return days.join(
            self.warehouse.read("daily").select(
                *DAY_KEY, "GDD", "precipitation", "drought_index"
            ),
            DAY_KEY,
            "left",
        )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 6, 21),
) -> DataFrame:
    """Publish from a copy of staging, roll back the loads in a date range, and return each day's outcome."""
    hourly = read_hourly(spark, data_dir)
    staging = ReversibleStaging(
        spark, folder or make_unique_path(spark, "rollback"), dict(hourly.dtypes)
    )
    staging.add(hourly)
    return staging.withdraw(first_day, last_day)


def _week_number_sql(date_expr: str) -> str:
    return f"coalesce(floor(unix_date(to_date({date_expr})) / 7), {_NULL_WEEK})"
