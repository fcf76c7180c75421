"""Test migration, archive restore, cleaning and rollback on synthetic data."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.building import LOADED_AT, make_arrow_table, frame, hour
from tests.comparing import assert_same_rows, collect_tuples
from tilth.cli import main
from tilth.operators.readings import BY_SITE
from tilth.plans.cleaning import run_quality_controlled
from tilth.plans.migration import migrate_single_site, restore_archive
from tilth.plans.rollback import ReversibleStaging
from tilth.plans.transform import TABLES, run_transform
from tilth.sources.tables import read_hourly
from tilth.sources.warehouse import Warehouse

TIMES = [datetime(1969, 7, 1, hour_of_day) for hour_of_day in range(5)]


def make_single_site_df(spark, rows: list[dict]):
    return (
        frame(spark, "hourly_data", rows)
        .drop("site_id", "ingested_at")
        .withColumnRenamed("time_units", "Time_Units")
    )


def assert_same_tables(actual: Warehouse, expected: Warehouse) -> None:
    for table in TABLES:
        assert_same_rows(actual.read(table), expected.read(table))


def test_single_site_migration_deduplicates_and_is_idempotent(spark, tmp_path):
    unique_df = make_single_site_df(
        spark,
        [
            hour(1, time, temperature_2m=20.0 + time.hour, precipitation=1.0)
            for time in TIMES
        ],
    )
    unique_df.union(unique_df).write.parquet(f"{tmp_path}/old")
    for _ in range(2):
        main(
            f"migrate --files {tmp_path}/old --site-id 7 --loaded-at 2025-05-01 --folder {tmp_path}".split()
        )
    run_transform(unique_df, Warehouse(spark, f"{tmp_path}/expected"))
    assert_same_tables(
        Warehouse(spark, f"{tmp_path}/warehouse"),
        Warehouse(spark, f"{tmp_path}/expected"),
    )
    assert (
        collect_tuples(
            read_hourly(spark, f"{tmp_path}/staging").select("site_id", "ingested_at")
        )
        == [(7, LOADED_AT)] * 5
    )


def test_migration_keeps_most_complete_row_and_quarantines_conflicts(spark, tmp_path):
    most_complete_row = hour(1, TIMES[0], temperature_2m=20.0, precipitation=3.0)
    rejected_rows = [
        hour(1, TIMES[0], temperature_2m=30.0),
        hour(1, TIMES[0], precipitation=9.0, rain=9.0),
        hour(1, "n/a"),
    ]
    totals_df = migrate_single_site(
        make_single_site_df(
            spark, [most_complete_row, most_complete_row, *rejected_rows]
        ),
        str(tmp_path),
        7,
        LOADED_AT,
    )
    assert_same_rows(totals_df, [("1969", "7", 4, 1, 10.0, 0.3, None, None)])
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count()
    )
    assert_same_rows(reason_counts_df, [("differing_copy", 2), ("invalid_time", 1)])


def test_migration_applies_all_tie_breakers_and_preserves_edge_case_values(
    spark, tmp_path
):
    # One (retained, rejected) pair of duplicates per hour.
    duplicate_pairs = [
        ({"temperature_2m": -5.0}, {"precipitation": 9.0}),
        ({"precipitation": 2.0}, {"precipitation": 1.0}),
        ({"temperature_2m": float("nan")}, {"temperature_2m": float("inf")}),
        (
            {"temperature_2m": -0.0, "precipitation": 2.0},
            {"temperature_2m": 0.0, "precipitation": 1.0},
        ),
        ({}, {"rain_unit": "mm"}),
    ]
    retained_rows, rejected_rows = (
        [hour(7, time, **pair[index]) for time, pair in zip(TIMES, duplicate_pairs)]
        for index in (0, 1)
    )
    quarantined_rows = [*rejected_rows, hour(7, None), hour(7, "")] * 2
    totals_df = migrate_single_site(
        make_single_site_df(spark, quarantined_rows + retained_rows * 2),
        str(tmp_path),
        7,
        LOADED_AT,
    )
    assert_same_rows(totals_df.select("staged_rows", "hours"), [(20, 5)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("reason")
    for stored_df, expected_rows in (
        (read_hourly(spark, f"{tmp_path}/staging"), retained_rows),
        (quarantine_df, quarantined_rows),
    ):
        assert sorted(map(repr, collect_tuples(stored_df))) == sorted(
            map(repr, collect_tuples(frame(spark, "hourly_data", expected_rows)))
        )


def test_restore_handles_schema_drift_idempotently_and_aborts_on_bad_data(
    spark, tmp_path
):
    def write_archive(year: int, cloud_cover_expr: str) -> None:
        df = make_single_site_df(spark, [hour(1, date(year, 7, 1))]).withColumn(
            "cloud_cover", expr(cloud_cover_expr)
        )
        df.write.parquet(f"{tmp_path}/archive/{year}")

    def restore(output_dir: str):
        return restore_archive(
            spark,
            f"{tmp_path}/archive",
            f"{tmp_path}/{output_dir}",
            LOADED_AT,
            site_id=7,
        )

    for year, value in ((1967, "int(NULL)"), (1968, "80D"), (1969, f"{2**60 + 1}L")):
        write_archive(year, value)
    restore("new")
    archived_types_df = (
        restore("new")
        .filter("variable = 'cloud_cover'")
        .select("year", "archived_type", "row_count")
    )
    assert_same_rows(
        archived_types_df, [(1967, "int", 1), (1968, "double", 1), (1969, "bigint", 1)]
    )
    assert_same_rows(
        read_hourly(spark, f"{tmp_path}/new/staging").select("cloud_cover"),
        [(None,), (80,), (2**60 + 1,)],
    )
    write_archive(1970, "80.5D")
    with pytest.raises(PySparkException, match="whole number"):
        restore("never")
    (tmp_path / "archive" / "1966.parquet").write_text("damaged on purpose")
    with pytest.raises((PySparkException, Py4JJavaError)):
        restore("never")
    assert not (tmp_path / "never").exists()


def test_restore_handles_partitioned_and_empty_years_and_keeps_duplicates_and_invalid_times(
    spark, tmp_path
):
    rows_by_year = {
        1968: [hour(1, date(1968, 7, 1), rain=1.0), hour(2, None)] * 2,
        1969: [hour(2, date(1969, 7, 1), rain=4.0), hour(3, "n/a")],
        1970: [hour(4, date(1970, 7, 1)), hour(None, date(1969, 12, 31), rain=8.0)],
        1971: [],
    }
    for year, rows in rows_by_year.items():
        writer = frame(spark, "hourly_data", rows).drop("ingested_at").write
        writer.parquet(
            f"{tmp_path}/archive/{year}", partitionBy="site_id" if year < 1970 else None
        )
    totals_df = restore_archive(
        spark, f"{tmp_path}/archive", str(tmp_path), LOADED_AT
    ).filter("variable = 'rain'")
    assert_same_rows(
        totals_df.select("year", "row_count", "total"),
        [(1968, 2, 2.0), (1969, 2, 12.0), (1970, 1, None)],
    )
    assert_same_rows(
        read_hourly(spark, f"{tmp_path}/staging"),
        frame(spark, "hourly_data", sum(rows_by_year.values(), [])),
    )


def test_corrupt_unused_column_fails_restore_and_preserves_previous_output(
    spark, tmp_path
):
    (tmp_path / "archive").mkdir()
    archive_file = tmp_path / "archive" / "1969.parquet"
    pq.write_table(
        make_arrow_table("hourly_data", [hour(1, TIMES[0], rain_unit="mm")]),
        archive_file,
    )
    restore_archive(spark, str(archive_file.parent), f"{tmp_path}/new", LOADED_AT)
    paths_before = sorted(tmp_path.rglob("*"))
    column_chunk = (
        pq.read_metadata(archive_file)
        .row_group(0)
        .column(pq.read_schema(archive_file).get_field_index("rain_unit"))
    )
    # Simulate corruption by overwriting one column's data page, leaving the Parquet footer intact.
    with archive_file.open("r+b") as file:
        file.seek(column_chunk.data_page_offset)
        file.write(b"\xff" * 16)
    with pytest.raises((PySparkException, Py4JJavaError)):
        restore_archive(spark, str(archive_file.parent), f"{tmp_path}/new", LOADED_AT)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_cleaning_converts_units_then_rejects_faults_then_interpolates(spark, tmp_path):
    raw_temperatures = [
        (20.0, "°C"),
        (140.0, "°F"),
        (71.6, "°F"),
        (23.0, None),
        (24.0, "°C"),
    ]
    rows = [
        hour(1, time, temperature_2m=value, temperature_2m_unit=unit)
        for time, (value, unit) in zip(TIMES, raw_temperatures)
    ]
    rows[0] |= {
        "precipitation": -1.0,
        "precipitation_unit": "mm",
        "sunshine_duration": 3600.0,
    }
    rows[1] |= {
        "precipitation": 1.0,
        "precipitation_unit": "inch",
        "sunshine_duration": 3601.0,
    }
    warehouse = Warehouse(spark, str(tmp_path))
    daily_df = run_quality_controlled(
        frame(spark, "hourly_data", [*rows, hour(1, "n/a")]), warehouse
    )
    assert_same_rows(
        daily_df, [(1, date(1969, 7, 1), 4, 2, 12.0, 2.54, 3600.0, None, None)]
    )
    expected_rejections = [
        ("negative_precipitation", -1.0),
        ("sunshine_range", 3601.0),
        ("spike", 140.0),
        ("unknown_unit", 23.0),
    ]
    assert_same_rows(
        warehouse.read("rejected_values").select("reason", "value"), expected_rejections
    )
    assert_same_rows(
        warehouse.read("readings").filter("filled").select("time", "temperature_2m"),
        [(TIMES[1], 21.0), (TIMES[3], 23.0)],
    )
    assert_same_rows(
        warehouse.read("invalid_times"), frame(spark, "hourly_data", [hour(1, "n/a")])
    )


def test_rollback_fully_reverts_faulty_loads(spark, tmp_path):
    period_end = datetime(2025, 6, 21, 23, 59, 59)
    period = (date(2025, 6, 1), date(2025, 6, 21))
    valid_rows = [
        hour(1, date(1969, 7, 1), precipitation=10.0),
        hour(
            1, date(1969, 7, 2), period_end + timedelta(seconds=1), precipitation=20.0
        ),
    ]
    faulty_rows = [
        hour(1, day, period_end, precipitation=90.0)
        for day in (date(1969, 7, 1), date(1969, 7, 2), date(1970, 7, 1))
    ]
    staging = ReversibleStaging(spark, f"{tmp_path}/own")
    expected_warehouse = Warehouse(spark, f"{tmp_path}/expected")
    staging.add(frame(spark, "hourly_data", valid_rows + faulty_rows))
    expected_outcomes = [
        ("restated", 1, 1.0, 0.0),
        ("kept", 1, 2.0, 1.0),
        ("removed", 0, None, None),
    ]
    assert_same_rows(
        staging.withdraw(*period).drop("site_id", "date", "GDD"), expected_outcomes
    )
    run_transform(frame(spark, "hourly_data", valid_rows), expected_warehouse, BY_SITE)
    assert_same_tables(staging.warehouse, expected_warehouse)
    assert_same_rows(
        staging.quarantine.read(), frame(spark, "hourly_data", faulty_rows)
    )
    paths_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(
        staging.withdraw(*period).drop("site_id", "date", "GDD"), expected_outcomes
    )
    assert sorted(tmp_path.rglob("*")) == paths_before
    staging.add(frame(spark, "hourly_data", faulty_rows))
    assert_same_rows(staging.staging.read(), frame(spark, "hourly_data", valid_rows))
