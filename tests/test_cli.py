"""End-to-end CLI tests, from argument parsing to output tables."""

import json

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tests.building import document, hour, append_tables, make_response
from tests.comparing import assert_same_rows
from tilth.cli import main

BODY = document(
    ["1970-07-01T00:00", "1970-07-01T01:00"],
    temperature_2m=[10, 30],
    precipitation=[2, 3],
)

pytestmark = pytest.mark.usefixtures("spark")


def tilth(command: str) -> None:
    main(command.split())


def test_list_prints_job_names_and_descriptions(capsys):
    tilth("list")
    assert any(
        "heat_waves" in line and "heat-stress days" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_adopt_extract_and_transform_as_separate_steps(spark, tmp_path):
    existing_row = hour(1, "1970-07-01T00:00", precipitation=100.0)
    data_dir = append_tables(
        tmp_path / "data",
        hourly_data=[existing_row],
        daily_data=[],
        archive_responses=[make_response(1, BODY)],
    )
    tilth(f"adopt --data {data_dir} --staging {tmp_path}/staging")
    tilth(
        f"extract --responses {data_dir} --folder {tmp_path}/extract --staging {tmp_path}/staging"
    )
    tilth(
        f"transform --staging {tmp_path}/staging --warehouse {tmp_path} --per-site --latest-only"
        " --precipitation-divisor 1 --table-name seasonal Seasons"
    )
    seasons_df = spark.read.parquet(f"{tmp_path}/Seasons")
    assert_same_rows(
        seasons_df.select("site_id", "GDD", "precipitation"), [(1, 10.0, 5.0)]
    )


def test_warehouse_connector_receives_qualified_table_names_and_options(
    spark, tmp_path, settings
):
    class NoOpWriter(DataSourceWriter):
        def write(self, rows):
            list(rows)
            return WriterCommitMessage()

    class Recording(DataSource):
        def writer(self, schema, overwrite):
            (tmp_path / self.options["path"]).write_text(
                f"{self.options['temporaryGcsBucket']} {overwrite}"
            )
            return NoOpWriter()

    spark.dataSource.register(Recording)
    settings({"spark.tilth.warehouse.temporaryGcsBucket": "bucket"})
    data_dir = append_tables(
        tmp_path / "data", hourly_data=[hour(1, "1970-07-01T00:00")]
    )
    tilth(
        f"transform --staging {data_dir} --format Recording --warehouse project.weather --table-name daily Days"
    )
    recorded_writes = {
        path.name: path.read_text() for path in tmp_path.glob("project.*")
    }
    assert recorded_writes == {
        f"project.weather.{table}": "bucket True"
        for table in ("Days", "monthly", "seasonal")
    }
