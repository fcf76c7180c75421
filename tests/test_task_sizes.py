"""Test on synthetic data that task count, not task size, grows with input and that full-row shuffles are limited."""

import re
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.building import (
    LOADED_AT,
    dates,
    make_daily_summary_df,
    frame,
    hour,
    append_tables,
    make_site,
)
from tests.comparing import assert_same_rows
from tests.plans import get_physical_plan, count_shuffled_rows
from tilth import sizing
from tilth.operators import lookups
from tilth.operators.features import FEATURE_VARIABLES
from tilth.operators.readings import (
    impute_daily_totals,
    get_latest_readings,
    read_daily_summaries,
)
from tilth.operators.sequences import with_adjacent_hours
from tilth.plans import migration, rollback
from tilth.plans.cleaning import reject_faults
from tilth.plans.current import CurrentReadings, deduplicate_staged_readings
from tilth.plans.rollback import load_rollback
from tilth.plans.staging import (
    archive_typed_rows,
    dedupe_readings,
    get_latest_staged_rows,
)
from tilth.sources.tables import read_hourly
from tilth.spatial import neighbourhood
from tilth.streaming.ingest import stream_latest_readings
from tilth.workspace import Scratch

DAYS = dates(date(1969, 12, 27), 10)
TIMES = [
    datetime.combine(day, time(hour_of_day))
    for day in DAYS
    for hour_of_day in range(24)
]
SITE_IDS = range(24)
NUM_READINGS = len(SITE_IDS) * len(TIMES)
LATER = LOADED_AT + timedelta(days=40)


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    """Write one staging file per site, each including a later reload of its first day."""
    data_dir = tmp_path_factory.mktemp("network")
    for site_id in SITE_IDS:
        values = {"temperature_2m": float(site_id), "temperature_2m_unit": "°C"}
        rows = [hour(site_id, timestamp, **values) for timestamp in TIMES]
        append_tables(
            data_dir,
            hourly_data=rows
            + [
                hour(site_id, timestamp, LATER, rain=1.0, **values)
                for timestamp in TIMES[:24]
            ],
        )
    return str(data_dir)


@pytest.fixture
def staged(spark, network_dir, settings, monkeypatch):
    """Return staging data many times the target task size, in a session that defaults to one partition."""
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.minPartitionNum": "1"}
    )
    df = read_hourly(spark, network_dir)
    monkeypatch.setattr(sizing, "TASK_BYTES", sizing.input_bytes(df) // len(SITE_IDS))
    monkeypatch.setattr(sizing, "SHUFFLE_GROWTH", 1)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    return df


def get_max_rows_per_task(output_dir: Path) -> int:
    rows_per_task = {}
    for path in output_dir.rglob("part-*.parquet"):
        task = re.match(r"part-\d+", path.name).group()
        rows_per_task[task] = (
            rows_per_task.get(task, 0) + pq.read_metadata(path).num_rows
        )
    return max(rows_per_task.values())


def test_small_tasks_keeps_stricter_settings_and_restores_config_on_error(
    spark, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), sizing.small_tasks(spark, 1000 * sizing.TASK_BYTES):
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
            sizing.TASK_BYTES
        )
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1k"
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "1000"
        )
        raise OSError("power cut")
    assert spark.conf.getAll == original_conf


def test_migration_uses_small_tasks_with_and_without_broadcast(
    spark, staged, tmp_path, monkeypatch
):
    quarantine_dfs = []
    for limit in (len(TIMES), len(TIMES) - 1):
        monkeypatch.setattr(migration, "MAX_BROADCAST_ROWS", limit)
        migration.migrate_single_site(
            staged.drop("site_id", "ingested_at"), f"{tmp_path}/{limit}", 7, LOADED_AT
        )
        assert (
            get_max_rows_per_task(tmp_path / str(limit) / "quarantine")
            < NUM_READINGS / 2
        )
        quarantine_dfs.append(spark.read.parquet(f"{tmp_path}/{limit}/quarantine"))
    assert quarantine_dfs[0].count() == staged.count() - len(TIMES)
    assert_same_rows(
        *[df.select("time", "temperature_2m", "rain") for df in quarantine_dfs]
    )


@pytest.mark.parametrize(
    "words, most_shuffled", [(lookups.SIEVE_WORDS, 24), (1, NUM_READINGS // 4)]
)
def test_read_after_merge_shuffles_only_affected_days(
    spark, staged, tmp_path, settings, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(lookups, "SIEVE_WORDS", words)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    readings_table = CurrentReadings(spark, str(tmp_path), ["rain"])
    for batch_id, batch_df in enumerate(
        [staged, frame(spark, "hourly_data", [hour(3, TIMES[30], LATER, rain=7.0)])]
    ):
        readings_table.merge(deduplicate_staged_readings(batch_df, ["rain"]), batch_id)
    assert max(count_shuffled_rows(readings_table.read())) <= most_shuffled
    action_counts_df = readings_table.actions(1).groupBy("action").count()
    assert_same_rows(
        action_counts_df, [("updated", 1), ("untouched", NUM_READINGS - 1)]
    )


def test_whole_days_are_colocated_and_restored_in_small_tasks(spark, staged, tmp_path):
    readings_df = get_latest_staged_rows(staged, whole_days=True)
    assert (
        readings_df.count() == NUM_READINGS
        and readings_df.exceptAll(get_latest_staged_rows(staged)).isEmpty()
    )
    day_partitions_df = readings_df.selectExpr(
        "site_id", "left(time, 10)", "spark_partition_id()"
    ).distinct()
    assert day_partitions_df.count() == len(SITE_IDS) * len(DAYS)
    readings_df.filter("time LIKE '1970%'").drop("ingested_at").write.parquet(
        f"{tmp_path}/archive/1970"
    )
    migration.restore_archive(spark, f"{tmp_path}/archive", str(tmp_path), LOADED_AT)
    assert get_max_rows_per_task(tmp_path / "staging") < NUM_READINGS / 4


def test_restore_scans_scratch_copy_of_archive_once(
    spark, staged, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_store = Scratch.store

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def store_and_count(scratch, df):
        stored_df = original_store(scratch, df)
        return stored_df.mapInArrow(count_rows, stored_df.schema)

    monkeypatch.setattr(Scratch, "store", store_and_count)
    for year in (1969, 1970):
        staged.filter(f"time LIKE '{year}%'").drop("ingested_at").write.parquet(
            f"{tmp_path}/archive/{year}"
        )
    totals_df = migration.restore_archive(
        spark, f"{tmp_path}/archive", str(tmp_path), LOADED_AT
    )
    archived_types_df = totals_df.filter("variable = 'cloud_cover'").select(
        "year", "archived_type"
    )
    assert_same_rows(archived_types_df, [(1969, "bigint"), (1970, "bigint")])
    assert rows_read.value == staged.count()


def test_deduplication_uses_small_tasks(spark, staged, network_dir, tmp_path):
    assert dedupe_readings(spark, network_dir, str(tmp_path)).count() == NUM_READINGS
    assert get_max_rows_per_task(tmp_path) < NUM_READINGS / 2


def test_cleaning_shuffles_full_rows_once_and_interpolates_across_midnight(spark):
    temperatures_by_hour = {20: 10.0, 21: 11.0, 22: 40.0, 23: 13.0, 26: 16.0}
    rows = [
        hour(1, TIMES[index], temperature_2m=value, temperature_2m_unit="°C")
        for index, value in temperatures_by_hour.items()
    ]
    checked_df = reject_faults(frame(spark, "hourly_data", rows))
    plan = get_physical_plan(checked_df)
    assert "Join" not in plan and "Window" not in plan.partition("Exchange")[0]
    interpolated_df = checked_df.filter("estimate IS NOT NULL").selectExpr(
        "time", "estimate", "size(rejected)"
    )
    assert_same_rows(
        interpolated_df,
        [(TIMES[22], 12.0, 1), (TIMES[24], 14.0, 0), (TIMES[25], 15.0, 0)],
    )


def test_field_rainfall_partition_count_scales_with_field_days(spark):
    daily_df = make_daily_summary_df(spark, [hour(1, DAYS[0], precipitation=1.0)])
    sites_df = frame(spark, "sites", [make_site(1, 10.0, 20.0)])

    def count_partitions(num_fields: int) -> int:
        period_exprs = [
            "DATE'1969-01-01' AS sown_on",
            "DATE'1969-12-31' AS harvested_on",
        ]
        plantings_df = spark.range(num_fields).selectExpr(
            "id AS planting_id", "10D AS latitude", "20D AS longitude", *period_exprs
        )
        plan = get_physical_plan(
            neighbourhood.interpolate_field_rain(plantings_df, sites_df, daily_df)
        )
        return max(map(int, re.findall(r"hashpartitioning\(bucket#\d+, (\d+)\)", plan)))

    for num_fields in (100_000, 1_000_000):
        assert num_fields * 365 / count_partitions(num_fields) <= 1_000_000


def test_large_micro_batch_merge_uses_small_tasks(spark, staged, network_dir, tmp_path):
    latest_df = stream_latest_readings(spark, network_dir, str(tmp_path))
    assert_same_rows(
        latest_df.selectExpr("count(*)", "sum(copies)"),
        [(NUM_READINGS, staged.count())],
    )
    assert get_max_rows_per_task(tmp_path / "readings") < NUM_READINGS / 2


def test_rollback_uses_small_tasks_and_shuffles_hourly_rows_once(
    spark, staged, network_dir, tmp_path
):
    outcome_counts_df = (
        load_rollback(spark, network_dir, str(tmp_path)).groupBy("outcome").count()
    )
    assert_same_rows(
        outcome_counts_df,
        [("restated", len(SITE_IDS)), ("kept", len(SITE_IDS) * (len(DAYS) - 1))],
    )
    assert get_max_rows_per_task(tmp_path / "staging") < NUM_READINGS / 2
    assert get_max_rows_per_task(tmp_path / "quarantine") < 24 * len(SITE_IDS) / 2
    assert (
        get_physical_plan(
            read_daily_summaries(spark, network_dir, *FEATURE_VARIABLES)
        ).count("Exchange")
        == 1
    )


def test_daily_imputation_repartitions_by_site_and_date_before_aggregating(
    spark, staged
):
    daily_df = impute_daily_totals(
        get_latest_readings(staged, "temperature_2m"), "temperature_2m"
    )
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(site_id#\w+, date#\w+, (\d+)\)",
        plan := get_physical_plan(daily_df),
    )
    assert (
        int(shuffle_match.group(1)) >= len(SITE_IDS)
        and "partial_avg" not in plan[shuffle_match.end() :]
    )
    assert daily_df.filter("temperature_2m = 24 * site_id").count() == len(
        SITE_IDS
    ) * len(DAYS)


def test_typed_archive_is_written_without_sort(spark, staged, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if path.endswith("readings"):
            statement = "EXPLAIN INSERT INTO by_year SELECT site_id, year FROM {typed}"
            plans.append(spark.sql(statement, typed=writer._df).first()[0])
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    spark.sql(
        "CREATE TABLE by_year (site_id bigint, year int) USING parquet PARTITIONED BY (year)"
    )
    try:
        assert archive_typed_rows(staged, str(tmp_path)).count() == staged.count()
    finally:
        spark.sql("DROP TABLE by_year")
    assert "WriteFiles" in plans[0] and "Sort " not in plans[0]


def test_adjacent_hour_lookup_uses_small_tasks(spark, staged):
    hourly_df = with_adjacent_hours(
        get_latest_readings(staged, "temperature_2m"), "temperature_2m"
    ).filter("before IS NOT NULL")
    partition_sizes = [
        size
        for _, size in hourly_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == NUM_READINGS - len(SITE_IDS)
        and max(partition_sizes) < NUM_READINGS / 2
    )
