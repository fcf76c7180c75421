"""Transform job: build the daily, monthly and seasonal warehouse tables from hourly staging."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tilth.functions.clock import HOURS_PER_DAY, days_in_month
from tilth.operators.features import (
    DEFAULT_SETTINGS,
    FEATURE_VARIABLES,
    TOTALLED_VARIABLES,
    FeatureSettings,
    daily_table,
    compute_daily_features,
    monthly_table,
    seasonal_table,
)
from tilth.operators.readings import (
    BY_SITE,
    convert_to_standard_units,
    get_latest_readings,
    read_daily_summaries,
    summarise_days,
    parse_staged_rows,
)
from tilth.sources.schemas import validate_schema
from tilth.sources.tables import is_before, read_hourly
from tilth.sources.warehouse import Warehouse
from tilth.workspace import materialise, make_unique_path, run_concurrently

TABLES = ("daily", "monthly", "seasonal")
INPUT_COLUMNS = ("time", *FEATURE_VARIABLES)


def run_transform(
    hourly: DataFrame,
    warehouse: Warehouse,
    keys: Sequence[str] = (),
    latest_only: bool = False,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    tables: Sequence[str] = TABLES,
) -> None:
    """Overwrite the warehouse tables with features computed from ``hourly``, grouped by ``keys``.

    Unless ``latest_only`` is set, all staged rows are included, and those with an invalid timestamp are
    grouped under a null date. Staging is read once, before any write, so all tables reflect the same
    snapshot and none is modified if the read fails.
    """
    validate_schema(hourly, "hourly_data", INPUT_COLUMNS)
    hourly = convert_to_standard_units(hourly) if settings.usual_units else hourly
    variables = FEATURE_VARIABLES if "daily" in tables else TOTALLED_VARIABLES
    readings = (
        get_latest_readings(hourly, *variables)
        if latest_only
        else parse_staged_rows(hourly.select(*keys, "time", *variables))
    )
    publish_tables(readings, warehouse, keys, settings, tables)


def publish_tables(
    readings: DataFrame,
    warehouse: Warehouse,
    keys: Sequence[str],
    settings: FeatureSettings = DEFAULT_SETTINGS,
    tables: Sequence[str] = TABLES,
) -> None:
    """Compute features from typed rows or deduplicated readings and overwrite the warehouse tables."""
    filtered = (
        readings.filter(settings.season.holds("date"))
        if set(tables) == {"seasonal"}
        else readings
    )
    features = materialise(
        compute_daily_features(summarise_days(filtered, keys), settings)
    )
    builders = {
        "daily": daily_table,
        "monthly": monthly_table,
        "seasonal": partial(seasonal_table, season=settings.season),
    }
    write_tasks = [
        partial(warehouse.overwrite, table, builders[table](features, keys))
        for table in tables
    ]
    run_concurrently(readings.sparkSession, *write_tasks)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, site count, and GDD and precipitation totals of each per-site warehouse table."""
    totals = [
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("site_id").alias("sites"),
            F.sum("GDD").alias("GDD"),
            F.sum("precipitation").alias("precipitation"),
        )
        for table in TABLES
    ]
    return reduce(DataFrame.unionByName, totals)


def transform_daily_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish all three tables, treating staging as a single series, and return the stored daily table."""
    warehouse = _open_warehouse(spark, folder)
    run_transform(read_hourly(spark, data_dir), warehouse)
    return warehouse.read("daily")


def transform_monthly_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return monthly degree days, precipitation and sunshine, treating staging as a single series."""
    warehouse = _open_warehouse(spark, folder)
    run_transform(read_hourly(spark, data_dir), warehouse, tables=["monthly"])
    return warehouse.read("monthly")


def transform_seasonal_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return June to November totals and rainfall indices, treating staging as a single series."""
    warehouse = _open_warehouse(spark, folder)
    run_transform(read_hourly(spark, data_dir), warehouse, tables=["seasonal"])
    return warehouse.read("seasonal")


def site_daily_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return per-site daily features from deduplicated readings, scaled to each site's history."""
    features = compute_daily_features(
        read_daily_summaries(spark, data_dir, *FEATURE_VARIABLES)
    )
    return _open_warehouse(spark, folder).publish(
        "site_daily", daily_table(features, BY_SITE)
    )


def site_monthly_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return per-site monthly totals and the fraction of hours covered, from deduplicated readings."""
    features = compute_daily_features(
        read_daily_summaries(spark, data_dir, *TOTALLED_VARIABLES)
    )
    coverage = F.sum("row_count") / (HOURS_PER_DAY * F.max(days_in_month("date")))
    return _open_warehouse(spark, folder).publish(
        "site_monthly", monthly_table(features, BY_SITE, coverage=coverage)
    )


def site_seasonal_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish and return per-site seasonal totals and rainfall indices from deduplicated readings."""
    features = compute_daily_features(
        read_daily_summaries(spark, data_dir, *TOTALLED_VARIABLES)
    )
    return _open_warehouse(spark, folder).publish(
        "site_seasonal", seasonal_table(features, BY_SITE)
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_run_at: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Publish per-site tables from loads before ``first_run_at``, then from all loads; return control totals."""
    hourly = read_hourly(spark, data_dir)
    warehouse = _open_warehouse(spark, folder)
    for snapshot in (hourly.filter(is_before("ingested_at", first_run_at)), hourly):
        run_transform(snapshot, warehouse, BY_SITE)
    return compute_control_totals(warehouse)


def _open_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(spark, folder or make_unique_path(spark, "warehouse"))
