"""Test upserts into keyed tables, current readings and the incremental daily table."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.building import LOADED_AT, document, frame, hour, make_response
from tests.comparing import assert_same_rows, collect_tuples
from tilth.plans.current import (
    CurrentReadings,
    extract_response_readings,
    deduplicate_staged_readings,
)
from tilth.plans.refresh import IncrementalDailyTable
from tilth.plans.staging import archive_typed_rows, get_latest_staged_rows
from tilth.sources import files
from tilth.sources.tables import read_hourly

LATER = LOADED_AT + timedelta(days=1)


def make_entries_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, text string").coalesce(1)


def count_rows_written(table_dir, action) -> int:
    files_before = set(table_dir.rglob("*.parquet"))
    action()
    files_after = set(table_dir.rglob("*.parquet"))
    assert files_before <= files_after
    return sum(pq.read_metadata(path).num_rows for path in files_after - files_before)


def test_merge_writes_only_late_row_and_sparse_site_ids_add_no_partitions(
    spark, tmp_path
):
    site_ids = random.Random(0).sample(range(2**62), 200)
    readings_table = CurrentReadings(spark, str(tmp_path), ["rain"])
    readings_table.merge(
        make_rain_readings_df(
            spark,
            [
                hour(site_id, date(year, 1, 1))
                for site_id in site_ids
                for year in (1969, 1970)
            ],
        ),
        0,
    )
    assert len({path.parent for path in tmp_path.rglob("*.parquet")}) == 2
    late_df = make_rain_readings_df(
        spark, [hour(site_ids[0], date(1969, 1, 1), LATER, rain=1.0)]
    )
    assert count_rows_written(tmp_path, lambda: readings_table.merge(late_df, 1)) == 1
    assert collect_tuples(
        readings_table.read().selectExpr("count(*)", "sum(rain)")
    ) == [(400, 1.0)]


def make_rain_readings_df(spark, rows: list[dict]):
    return deduplicate_staged_readings(frame(spark, "hourly_data", rows), ["rain"])


def test_batch_replay_is_idempotent(spark, tmp_path):
    readings_table = CurrentReadings(spark, f"{tmp_path}/readings", ["rain"])
    readings_table.merge(
        make_rain_readings_df(spark, [hour(1, "1969-01-01T00:00", rain=1.0)]), batch=0
    )
    for _ in range(2):
        readings_table.merge(
            make_rain_readings_df(spark, [hour(1, "1969-01-01T00:00", LATER)] * 2),
            batch=1,
        )
        assert_same_rows(
            readings_table.read().select("rain", "ingested_at", "copies"),
            [(None, LATER, 3)],
        )


def test_merging_same_responses_again_leaves_readings_unchanged(spark, tmp_path):
    readings_table = CurrentReadings(spark, f"{tmp_path}/readings", ["rain"])
    times = ["1970-07-01T00:00", "1970-07-01T01:00", "1970-07-01T02:00"]
    readings_table.merge(
        make_rain_readings_df(
            spark, [hour(1, times[0], rain=0.0), hour(1, times[1], LATER, rain=0.0)]
        ),
        batch=0,
    )
    responses = [
        make_response(
            response_id, document(times, rain=[response_id] * 3), fetched_at=LATER
        )
        for response_id in (1, 2)
    ]
    for batch_id, expected_actions in (
        (1, ["updated", "stale", "inserted"]),
        (2, ["stale"] * 3),
    ):
        readings_table.merge(
            extract_response_readings(frame(spark, "archive_responses", responses)),
            batch_id,
        )
        assert collect_tuples(
            readings_table.actions(batch_id).orderBy("time").select("rain", "action")
        ) == list(zip([2, 0, 2], expected_actions))


FIRST_LOAD = [
    hour(1, date(1969, 7, day), precipitation=10.0 * day) for day in (1, 2, 3)
]
FAR_SITE = [hour(9000, date(1969, 7, 1), precipitation=1.0)]
SECOND_LOAD = [
    hour(1, date(1969, 7, day), LATER, precipitation=mm)
    for day, mm in ((3, 20.0), (4, 50.0))
]
EXPECTED_AFTER_REFRESH = [
    (1, 1.0, 0.0, 0.0, "kept"),
    (1, 2.0, 0.25, 0.5, "kept"),
    (1, 2.0, 0.25, 1.0, "reloaded"),
    (1, 5.0, 1.0, None, "new"),
    (9000, 0.1, 0.0, 0.0, "kept"),
]


def test_refresh_restates_existing_days_and_skips_writes_without_new_rows(
    spark, tmp_path
):
    daily_table = IncrementalDailyTable(spark, str(tmp_path))
    daily_table.refresh(frame(spark, "hourly_data", FIRST_LOAD + FAR_SITE))
    staged_df = frame(spark, "hourly_data", FIRST_LOAD + FAR_SITE + SECOND_LOAD)
    assert_same_rows(
        daily_table.refresh(staged_df).drop("date", "GDD"), EXPECTED_AFTER_REFRESH
    )
    paths_before = sorted(tmp_path.rglob("*"))
    assert (
        daily_table.refresh(staged_df)
        .filter("refresh != 'kept' OR drought_index != previous_drought_index")
        .isEmpty()
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_refresh_ingests_backdated_and_resumed_loads(spark, tmp_path):
    daily_table = IncrementalDailyTable(spark, str(tmp_path))
    daily_table.refresh(frame(spark, "hourly_data", FIRST_LOAD[:1] + SECOND_LOAD))
    refreshed_df = daily_table.refresh(
        frame(spark, "hourly_data", FIRST_LOAD + FAR_SITE + SECOND_LOAD)
    )
    assert_same_rows(
        refreshed_df.select("site_id", "precipitation", "drought_index"),
        [row[:3] for row in EXPECTED_AFTER_REFRESH],
    )


def test_refresh_can_be_retried_after_checkpoint_write_failure(
    spark, tmp_path, monkeypatch
):
    daily_table = IncrementalDailyTable(spark, str(tmp_path))
    original_write_text = files.write_text
    daily_table.refresh(frame(spark, "hourly_data", FIRST_LOAD + FAR_SITE))
    staged_df = frame(spark, "hourly_data", FIRST_LOAD + FAR_SITE + SECOND_LOAD)

    def failing_write(session, path, text=""):
        if "/loads/" in path:
            raise OSError("power cut")
        original_write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", failing_write)
        daily_table.refresh(staged_df)
    assert_same_rows(
        daily_table.refresh(staged_df).drop("date", "GDD"), EXPECTED_AFTER_REFRESH
    )


def test_deduplication_keeps_entire_latest_row_and_is_idempotent(spark):
    time = datetime(1969, 1, 1)
    rows = [
        hour(1, time, rain=1.0, rain_unit="mm"),
        *[hour(1, time, LATER, cloud_cover=5)] * 2,
        hour(1, None),
    ]
    latest_df = get_latest_staged_rows(frame(spark, "hourly_data", rows))
    assert collect_tuples(latest_df.select("rain", "rain_unit", "cloud_cover")) == [
        (None, None, 5)
    ]
    assert_same_rows(get_latest_staged_rows(latest_df), latest_df)


def test_typed_and_quarantined_rows_reconcile_with_staging(
    spark, tmp_path, awkward_dir
):
    staged_df = read_hourly(spark, awkward_dir)
    typed_df = archive_typed_rows(staged_df, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert typed_df.count() + quarantine_df.count() == staged_df.count()
    assert quarantine_df.count() > 0 and quarantine_df.exceptAll(staged_df).isEmpty()
    assert "temperature_2m_unit" in typed_df.columns
