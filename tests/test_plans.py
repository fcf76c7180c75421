"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import (
    dates,
    make_daily_summary_df,
    frame,
    hour,
    append_tables,
    make_site,
)
from tests.plans import get_physical_plan, count_shuffled_rows
from tilth.climate.temperature import heat_waves
from tilth.crops.seasons import dry_spells
from tilth.operators.readings import read_daily_summaries
from tilth.operators.sequences import join_periods, with_period_days
from tilth.plans.staging import get_latest_staged_rows
from tilth.quality.repairs import unit_harmonised_readings
from tilth.sources.tables import read_hourly
from tilth.spatial.neighbourhood import (
    check_against_neighbours,
    field_rainfall_interpolation,
)


def test_job_scans_staging_once_with_column_pruning(spark, sample_dir):
    plan = get_physical_plan(heat_waves(spark, sample_dir))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", columns) == [
        "site_id",
        "time",
        "temperature_2m",
        "ingested_at",
    ]


def test_daily_summaries_parse_timestamps_once_and_use_hash_aggregation(
    spark, sample_dir
):
    plan = get_physical_plan(read_daily_summaries(spark, sample_dir))
    assert plan.count("octet_length") == 1
    assert "Sort" not in plan and "Python" not in plan


def test_season_filter_runs_before_first_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_physical_plan(dry_spells(spark, sample_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search(r"Filter .*month\(", pre_shuffle_plan)


def test_unit_conversion_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        unit_harmonised_readings(spark, sample_dir)
    )


def test_field_rainfall_does_not_shuffle_by_planting_and_date(spark, sample_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)",
        get_physical_plan(field_rainfall_interpolation(spark, sample_dir)),
    )
    assert shuffle_keys and not any(
        "planting_id" in key and "date" in key for key in shuffle_keys
    )


@pytest.mark.parametrize("whole_rows", [False, True])
def test_readings_are_deduplicated_before_shuffle(
    spark, tmp_path, settings, whole_rows
):
    settings({"spark.sql.adaptive.enabled": "false"})
    data_dir = append_tables(
        tmp_path, hourly_data=[hour(1, "1969-07-01T12:00", rain=1.0)] * 5000
    )
    result_df = (
        get_latest_staged_rows(read_hourly(spark, data_dir))
        if whole_rows
        else read_daily_summaries(spark, data_dir, "rain")
    )
    assert set(count_shuffled_rows(result_df)) == {1}


def test_period_joins_spread_skewed_keys_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plantings_df = spark.range(40_000).selectExpr(
        "id", "1L AS site_id", "DATE'1969-07-01' AS sown", "DATE'1969-07-02' AS cut"
    )
    daily_df = make_daily_summary_df(spark, [hour(1, date(1969, 7, 1))]).select(
        "site_id", "date"
    )
    period_args = (["site_id"], "sown", "cut")
    for joined_df in (
        join_periods(plantings_df, daily_df, *period_args).filter("date = sown"),
        with_period_days(plantings_df, daily_df, *period_args, spread_by="id").filter(
            "size(days) = 1"
        ),
    ):
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 40_000
            and max(partition_sizes) < 10_000
            and "SortMergeJoin" in get_physical_plan(joined_df)
        )


def test_neighbour_check_shuffles_do_not_exceed_input_row_count(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    sites_df = frame(
        spark,
        "sites",
        [make_site(site_id, 10 + site_id / 20, 20.0) for site_id in range(30)],
    )
    rows = [
        hour(site_id, day, temperature_2m=20.0)
        for site_id in range(30)
        for day in dates(date(1970, 1, 1), 64)
    ]
    assert max(
        count_shuffled_rows(
            check_against_neighbours(make_daily_summary_df(spark, rows), sites_df)
        )
    ) <= len(rows)
