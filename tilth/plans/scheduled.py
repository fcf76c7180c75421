"""Daily job: run the extract, then the transform. Safe to call and retry from any scheduler."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.features import DEFAULT_SETTINGS, FeatureSettings
from tilth.operators.readings import BY_SITE
from tilth.plans.extract import ExtractPipeline
from tilth.plans.transform import run_transform
from tilth.sources.schemas import HOURLY, SECTIONS
from tilth.sources.staging import Staging
from tilth.sources.tables import read_responses, read_table
from tilth.sources.warehouse import Warehouse
from tilth.workspace import make_unique_path, run_concurrently


def run_daily(
    responses: DataFrame,
    pipeline: ExtractPipeline,
    warehouse: Warehouse,
    keys: Sequence[str] = BY_SITE,
    latest_only: bool = False,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> Counter:
    """Load new responses, publish the warehouse tables from staging, and return response counts by outcome.

    A failed extract raises, so the warehouse never reflects a partial load.
    """
    outcomes = pipeline.run(responses)
    run_transform(
        pipeline.staging.read(HOURLY.table), warehouse, keys, latest_only, settings
    )
    return outcomes


def initialise_staging(spark: SparkSession, data_dir: str, staging: Staging) -> None:
    """Seed ``staging`` with copies of the two staging tables in ``data_dir``, leaving the source unchanged."""
    copy_tasks = [
        partial(
            staging.append,
            section.table,
            read_table(spark, data_dir, section.table),
            batch="adopted",
        )
        for section in SECTIONS
    ]
    run_concurrently(spark, *copy_tasks)


def scheduled_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract into a copy of staging, publish per-site tables, and return the stored seasonal table."""
    folder = folder or make_unique_path(spark, "daily-run")
    pipeline = ExtractPipeline(spark, folder)
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    initialise_staging(spark, data_dir, pipeline.staging)
    run_daily(read_responses(spark, data_dir), pipeline, warehouse)
    return warehouse.read("seasonal")
