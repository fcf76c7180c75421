"""Tests for JDBC staging and warehouse tables, using an embedded in-memory Derby database."""

import uuid
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from tests.building import LOADED_AT, document, frame, hour, make_response
from tests.comparing import assert_same_rows
from tilth.plans.extract import ExtractPipeline
from tilth.plans.scheduled import run_daily
from tilth.sources.database import DatabaseStaging
from tilth.sources.warehouse import Warehouse

ROWS = [
    hour(
        site_id, time, LOADED_AT + timedelta(days=site_id % 3, microseconds=1), rain=0.5
    )
    for site_id in (-4, 1, 2, 2, 900)
    for time in ("1969-01-01T00:00", "1969-01-01T00:00 ", "", None)
]


@pytest.fixture
def database(spark):
    return DatabaseStaging(
        spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", connections=4
    )


def test_partitioned_read_returns_all_rows_and_append_is_idempotent_per_batch(
    spark, database
):
    hourly_df = frame(spark, "hourly_data", ROWS)
    for batch_id in ("one", "it's two", "one"):
        database.append("hourly_data", hourly_df, batch_id)
    stored_df = database.read("hourly_data")
    assert stored_df.rdd.getNumPartitions() == 4
    assert_same_rows(stored_df, hourly_df.union(hourly_df))


def test_task_committing_twice_does_not_duplicate_rows(spark, database, monkeypatch):
    hourly_df = frame(spark, "hourly_data", ROWS)
    original_write = DatabaseStaging._write
    retry_row_counts = [3]

    def write_with_retry(self, table, df, mode):
        original_write(self, table, df, mode)
        if mode == "overwrite" and retry_row_counts:
            original_write(self, table, df.limit(retry_row_counts.pop()), "append")

    monkeypatch.setattr(DatabaseStaging, "_write", write_with_retry)
    database.append("hourly_data", hourly_df, "one")
    assert not retry_row_counts
    assert_same_rows(database.read("hourly_data"), hourly_df)


def test_existing_single_site_table_is_read_in_year_partitions(spark, database):
    database._execute(
        'CREATE TABLE "hourly_data" ("time" VARCHAR(20), "rain" DOUBLE, "Time_Units" VARCHAR(20))',
        """INSERT INTO "hourly_data" ("time") VALUES '1967-12-31T23:00', '1968-01-01T00:00', '1970', 'n/a', NULL""",
    )
    stored_df = DatabaseStaging(spark, database.url, years=range(1967, 1970)).read(
        "hourly_data"
    )
    assert stored_df.rdd.glom().map(len).collect() == [2, 1, 2]


def test_missing_table_raises(database):
    with pytest.raises(Py4JJavaError, match="hourly_data"):
        database.read("hourly_data")


def test_from_session_reads_jdbc_config_and_repr_hides_password(spark):
    with pytest.raises(RuntimeError, match="spark.tilth.jdbc.url"):
        DatabaseStaging.from_session(spark)
    # The URL and password are dummy test values.
    jdbc_conf = {
        "spark.tilth.jdbc.url": "jdbc:example:nowhere",
        "spark.tilth.jdbc.password": "not-a-secret",
    }
    try:
        for key, value in jdbc_conf.items():
            spark.conf.set(key, value)
        database = DatabaseStaging.from_session(spark)
    finally:
        for key in jdbc_conf:
            spark.conf.unset(key)
    assert (database.url, database.properties) == (
        "jdbc:example:nowhere",
        {"password": "not-a-secret"},
    )
    assert "not-a-secret" not in repr(database)


def test_daily_run_with_jdbc_staging_and_warehouse(spark, tmp_path, database):
    body = document(
        ["1970-07-01T00:00", "1970-07-01T01:00"],
        temperature_2m=[10, 30],
        precipitation=[2, 3],
    )
    warehouse = Warehouse(spark, "published", "jdbc", {"url": database.url})
    responses_df = frame(spark, "archive_responses", [make_response(1, body)])
    for _ in range(2):
        run_daily(
            responses_df, ExtractPipeline(spark, str(tmp_path), database), warehouse
        )
    seasons_df = warehouse.read("seasonal").select(
        "site_id", "year", "GDD", "precipitation"
    )
    assert_same_rows(seasons_df, [(1, "1970", 10.0, 0.5)])


def test_read_defaults_to_at_least_one_partition_per_core(spark, database):
    database.append("hourly_data", frame(spark, "hourly_data", ROWS), "one")
    stored_df = DatabaseStaging(spark, database.url).read("hourly_data")
    assert (
        stored_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        and stored_df.count() == len(ROWS)
    )
