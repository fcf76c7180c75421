"""Test the warehouse tables against hand-calculated values."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.building import frame, hour
from tests.comparing import assert_same_rows, collect_tuples
from tilth.functions.agronomy import Season
from tilth.operators.features import FeatureSettings
from tilth.plans.transform import (
    INPUT_COLUMNS,
    TABLES,
    run_transform,
    transform_daily_table,
)
from tilth.sources.schemas import SchemaError
from tilth.sources.warehouse import Warehouse

VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
    "diffuse_radiation",
    "soil_temperature_6cm",
    "wind_speed_10m",
)
HOURLY_ROWS = [
    hour(1, time, **dict(zip(VARIABLES, values)))
    for time, *values in [
        ("1967-07-01T00:00", 30, 80, 1, 0, 100, 10, "20", 2),
        ("1967-07-01T01:00", 40, 70, 2, 3600, 200, 20, "22", 4),
        ("1967-07-01T02:00", 38, 60, None, 1800, 300, 30, None, 6),
        ("1967-12-01T00:00", 5, 50, 0, 0, 50, 5, None, 1),
        ("1967-12-01T01:00", 9, 50, 0, 0, 50, 5, None, 1),
        ("1968-07-01T00:00", 20, 90, 10, 3600, 400, 40, "30", 3),
        ("1968-11-30T23:00", None, 90, 20, None, 400, 40, "25", 3),
        ("bad", 99, 1, 5, 60, 1, 1, "21", 9),
    ]
]


@pytest.fixture
def publish(spark, tmp_path):
    def build_warehouse(rows, **options) -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path))
        run_transform(frame(spark, "hourly_data", rows), warehouse, **options)
        return warehouse

    return build_warehouse


def test_builds_all_tables_without_site_or_ingestion_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    run_transform(
        frame(spark, "hourly_data", HOURLY_ROWS).select(*INPUT_COLUMNS), warehouse
    )
    daily_rows = collect_tuples(warehouse.read("daily"))
    assert_same_rows(
        [row[:11] for row in daily_rows],
        [
            (None, 99.0, 99.0, 99.0, 1.0, 0.5, 60.0, 0.0864, 0.0864, 21.0, 9.0),
            (
                date(1967, 7, 1),
                36.0,
                40.0,
                30.0,
                70.0,
                0.3,
                5400.0,
                51.84,
                5.184,
                21.0,
                4.0,
            ),
            (date(1967, 12, 1), 7.0, 9.0, 5.0, 50.0, 0.0, 0.0, 8.64, 0.864, None, 1.0),
            (
                date(1968, 7, 1),
                20.0,
                20.0,
                20.0,
                90.0,
                1.0,
                3600.0,
                34.56,
                3.456,
                30.0,
                3.0,
            ),
            (
                date(1968, 11, 30),
                None,
                None,
                None,
                90.0,
                2.0,
                None,
                34.56,
                3.456,
                25.0,
                3.0,
            ),
        ],
    )
    assert_same_rows(
        [(row[0], *row[11:]) for row in daily_rows],
        [
            (None, 89.0, 1, 0.0, 0.25, 0.1728, 0.00288, None, None),
            (date(1967, 7, 1), 25.0, 1, 0.0, 0.15, 57.024, 0.01056, "7", "1967"),
            (date(1967, 12, 1), 0.0, 0, None, 0.0, 9.504, 0.0, "12", "1967"),
            (date(1968, 7, 1), 10.0, 0, 1.0, 0.5, 38.016, 0.01056, "7", "1968"),
            (date(1968, 11, 30), None, 0, 4 / 9, 1.0, 38.016, 0.0, "11", "1968"),
        ],
    )
    assert_same_rows(
        warehouse.read("monthly"),
        [
            (None, None, 89.0, 0.5, 60.0, 0.0864),
            ("1967", "7", 25.0, 0.3, 5400.0, 51.84),
            ("1967", "12", 0.0, 0.0, 0.0, 8.64),
            ("1968", "7", 10.0, 1.0, 3600.0, 34.56),
            ("1968", "11", None, 2.0, None, 34.56),
        ],
    )
    assert_same_rows(
        warehouse.read("seasonal"),
        [
            ("1967", 25.0, 0.3, 5400.0, 51.84, 5.184, 1.1570838237598053, 0.0),
            ("1968", 10.0, 3.0, 3600.0, 69.12, 6.912, 1.1570838237598053, 1.0),
        ],
    )


def test_rainfall_indices_handle_single_season_and_zero_or_null_precipitation(publish):
    rows = [
        hour(1, "1967-07-01T00:00", precipitation=3.0),
        hour(2, "1967-07-01T00:00", precipitation=0.0),
        hour(3, "1967-07-01T00:00"),
    ]
    seasonal_df = publish(rows, keys=["site_id"]).read("seasonal")
    assert_same_rows(
        seasonal_df.select("site_id", "rainfall_variability", "drought_index"),
        [(1, None, 0.0), (2, 0.0, 0.0), (3, 0.0, None)],
    )


def test_drought_index_and_heat_stress_tolerate_floating_point_error(publish):
    rows = [
        hour(1, "1967-07-01T00:00", precipitation=0.1, temperature_2m=35.0000001),
        hour(1, "1967-07-01T01:00", precipitation=0.2),
        hour(1, "1967-07-02T00:00", precipitation=0.3, temperature_2m=35.000001),
    ]
    assert_same_rows(
        publish(rows).read("daily").select("heat_stress", "drought_index"),
        [(0, 0.0), (1, 0.0)],
    )


@pytest.mark.parametrize("latest_only, factor", [(False, 2), (True, 1)])
def test_duplicates_double_sums_unless_latest_only_is_set(publish, latest_only, factor):
    monthly_df = publish(HOURLY_ROWS[:3] * 2, latest_only=latest_only).read("monthly")
    assert_same_rows(
        monthly_df, [("1967", "7", 25.0, 0.3 * factor, 5400.0 * factor, 51.84 * factor)]
    )


def test_settings_override_units_base_temperature_and_season(publish):
    settings = FeatureSettings(
        5.0, radiation_factor=0.0036, precipitation_divisor=1.0, season=Season(12, 7)
    )
    seasonal_df = publish(HOURLY_ROWS, settings=settings).read("seasonal")
    assert_same_rows(
        seasonal_df.select("year", "GDD", "precipitation", "direct_radiation"),
        [("1966", 30.0, 3.0, 2.16), ("1967", 17.0, 10.0, 1.8)],
    )


@pytest.mark.parametrize(
    "usual_units, expected", [(False, (58.0, 0.1)), (True, (10.0, 2.54))]
)
def test_converts_source_units_only_when_enabled(publish, usual_units, expected):
    imperial_values = {
        "temperature_2m": 68.0,
        "temperature_2m_unit": "°F",
        "precipitation": 1.0,
        "precipitation_unit": "inch",
    }
    warehouse = publish(
        [hour(1, "1967-07-01T00:00", **imperial_values)],
        settings=FeatureSettings(usual_units=usual_units),
    )
    assert_same_rows(
        warehouse.read("monthly").select("GDD", "precipitation"), [expected]
    )


def test_rerun_overwrites_previous_output(publish):
    publish(HOURLY_ROWS)
    warehouse = publish(HOURLY_ROWS[3:5])
    assert [warehouse.read(table).count() for table in TABLES] == [1, 1, 0]


def test_missing_staging_fails_before_any_write(spark, tmp_path):
    with pytest.raises(AnalysisException):
        transform_daily_table(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "warehouse")
        )
    assert not list(tmp_path.iterdir())


def test_staging_read_failure_preserves_existing_tables(spark, publish):
    warehouse = publish(HOURLY_ROWS)
    failing_df = frame(spark, "hourly_data", HOURLY_ROWS).repartition(2)
    failing_df = failing_df.withColumn(
        "precipitation", when(col("time") == "bad", raise_error("lost")).cast("double")
    )
    with pytest.raises(PySparkException):
        run_transform(failing_df, warehouse)
    assert [warehouse.read(table).count() for table in TABLES] == [5, 5, 2]


def test_rejects_staging_schema_mismatch(spark, tmp_path):
    staged_df = (
        frame(spark, "hourly_data", HOURLY_ROWS)
        .drop("precipitation")
        .withColumn("temperature_2m", lit("warm"))
    )
    with pytest.raises(
        SchemaError, match="temperature_2m is string.*precipitation is missing"
    ):
        run_transform(staged_df, Warehouse(spark, str(tmp_path)))


def test_warehouse_supports_custom_format_and_table_names(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "orc", table_names={"daily": "Days"})
    run_transform(frame(spark, "hourly_data", HOURLY_ROWS), warehouse)
    assert spark.read.orc(str(tmp_path / "Days")).count() == 5
