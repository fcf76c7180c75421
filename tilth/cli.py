"""Command-line interface. See ``python -m tilth --help``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tilth.catalogue import find_jobs
from tilth.functions.agronomy import Season
from tilth.operators.features import DEFAULT_SETTINGS, FeatureSettings
from tilth.operators.readings import BY_SITE
from tilth.plans.extract import ExtractPipeline
from tilth.plans.migration import migrate_single_site, restore_archive
from tilth.plans.scheduled import initialise_staging, run_daily
from tilth.plans.transform import run_transform
from tilth.session import build_session, get_settings_by_prefix
from tilth.sources.database import DatabaseStaging
from tilth.sources.responses import read_response_files
from tilth.sources.schemas import HOURLY
from tilth.sources.staging import ParquetStaging, Staging
from tilth.sources.tables import read_responses
from tilth.sources.warehouse import Warehouse

WAREHOUSE_PREFIX = "spark.tilth.warehouse."


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the scheduler sees a non-zero exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tilth").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{job.area:<10} {name:<33} {job.summary}")


def _run_job(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    job_kwargs = {"folder": options.folder} if job.stores_tables else {}
    result = job.run(build_session(options.job), options.data, **job_kwargs)
    if options.output:
        result.write.mode("overwrite" if options.overwrite else "error").parquet(
            options.output
        )
    else:
        result.show()


def _adopt(options: argparse.Namespace) -> None:
    spark = build_session("adopt")
    initialise_staging(spark, options.data, _create_staging(spark, options))


def _migrate(options: argparse.Namespace) -> None:
    spark = build_session("migrate")
    source = (
        spark.read.parquet(options.files)
        if options.files
        else _create_database_staging(spark, options).read(options.table)
    )
    migrate_single_site(
        source, options.folder, options.site_id, options.loaded_at
    ).orderBy("year", "month").show()


def _restore(options: argparse.Namespace) -> None:
    totals = restore_archive(
        build_session("restore"),
        options.archive,
        options.folder,
        options.loaded_at,
        options.site_id,
    )
    totals.orderBy("year", "variable").show()


def _extract(options: argparse.Namespace) -> None:
    spark = build_session("extract")
    ExtractPipeline(spark, options.folder, _create_staging(spark, options)).run(
        _load_responses(spark, options)
    )


def _transform(options: argparse.Namespace) -> None:
    spark = build_session("transform")
    run_transform(
        _create_staging(spark, options).read(HOURLY.table),
        **_build_publish_kwargs(spark, options),
    )


def _daily(options: argparse.Namespace) -> None:
    spark = build_session("daily")
    pipeline = ExtractPipeline(spark, options.folder, _create_staging(spark, options))
    run_daily(
        _load_responses(spark, options),
        pipeline,
        **_build_publish_kwargs(spark, options),
    )


def _load_responses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.response_files:
        return read_response_files(spark, options.response_files)
    return read_responses(spark, options.responses)


def _create_staging(spark: SparkSession, options: argparse.Namespace) -> Staging:
    if options.staging:
        return ParquetStaging(spark, options.staging)
    return _create_database_staging(spark, options)


def _create_database_staging(
    spark: SparkSession, options: argparse.Namespace
) -> DatabaseStaging:
    return DatabaseStaging.from_session(
        spark, connections=options.connections, years=options.scan_years
    )


def _build_publish_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    connector_options = get_settings_by_prefix(spark, WAREHOUSE_PREFIX)
    return {
        "warehouse": Warehouse(
            spark,
            options.warehouse,
            options.format,
            connector_options,
            dict(options.table_name),
        ),
        "keys": BY_SITE if options.per_site else (),
        "latest_only": options.latest_only,
        "settings": FeatureSettings(
            options.base_temperature,
            options.heat_threshold,
            options.radiation_factor,
            options.precipitation_divisor,
            Season(*options.season),
            options.usual_units,
        ),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tilth", description="Weather, crop and solar analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, summary: str, *option_groups) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)

    add_command(
        "extract",
        _extract,
        "load new responses into archive and staging",
        _add_extract_options,
        _add_staging_options,
    )
    add_command(
        "transform",
        _transform,
        "replace the warehouse tables from staging",
        _add_staging_options,
        _add_transform_options,
    )
    add_command(
        "daily",
        _daily,
        "extract, then transform",
        _add_extract_options,
        _add_staging_options,
        _add_transform_options,
    )
    add_command(
        "adopt",
        _adopt,
        "start staging as a copy of existing tables",
        _add_data_option,
        _add_staging_options,
    )
    add_command(
        "migrate",
        _migrate,
        "take over a keyless table of one site",
        _add_migrate_options,
        _add_import_options,
    )
    add_command(
        "restore",
        _restore,
        "rebuild staging from yearly archive files",
        _add_restore_options,
        _add_import_options,
    )
    add_command("list", _list_jobs, "list the jobs that 'run' knows")
    add_command(
        "run",
        _run_job,
        "run one job on a data folder",
        _add_data_option,
        _add_run_options,
    )
    return parser


def _add_data_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    parser.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace an existing output"
    )
    parser.add_argument(
        "--folder", help="where a job keeps its own tables; a stream resumes from it"
    )


def _add_extract_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--responses", help="a data folder that holds archive_responses"
    )
    source_group.add_argument(
        "--response-files", help="a folder of site_id=N/*.json files"
    )
    parser.add_argument(
        "--folder",
        required=True,
        help="where the archive, quarantine and ledger are kept",
    )


def _add_staging_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--staging", help="the folder of Parquet staging")
    backend_group.add_argument(
        "--database",
        action="store_true",
        help="stage in the database set by spark.tilth.jdbc.*",
    )
    _add_database_options(parser)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--connections", type=int, help="per database table; default one for each core"
    )
    parser.add_argument(
        "--scan-years",
        type=int,
        nargs="+",
        default=(),
        help="also cut database scans at these years",
    )


def _add_migrate_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--files", help="the table as Parquet")
    source_group.add_argument(
        "--table", help="its name in the database set by spark.tilth.jdbc.*"
    )
    parser.add_argument(
        "--site-id", type=int, required=True, help="the site that its rows belong to"
    )
    _add_database_options(parser)


def _add_restore_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--archive",
        required=True,
        help="a folder with one Parquet file or folder of hours per year",
    )
    parser.add_argument("--site-id", type=int, help="the site of files that name none")


def _add_import_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        required=True,
        help="the ingested_at to give the rows",
    )
    parser.add_argument(
        "--folder",
        required=True,
        help="where staging, quarantine and warehouse are written",
    )


def _add_transform_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder, schema or dataset of the published tables",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help=f"a Spark data source, set up by {WAREHOUSE_PREFIX}*",
    )
    parser.add_argument(
        "--table-name", nargs=2, action="append", default=[], metavar=("TABLE", "NAME")
    )
    parser.add_argument(
        "--per-site",
        action="store_true",
        help="one series per site instead of one in all",
    )
    parser.add_argument(
        "--latest-only",
        action="store_true",
        help="count only the latest copy of each hour",
    )
    parser.add_argument(
        "--usual-units",
        action="store_true",
        help="convert to °C, mm and km/h by the unit columns",
    )
    for name in (
        "base_temperature",
        "heat_threshold",
        "radiation_factor",
        "precipitation_divisor",
    ):
        default = getattr(DEFAULT_SETTINGS, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help=f"default {default}",
        )
    months = DEFAULT_SETTINGS.season.first_month, DEFAULT_SETTINGS.season.last_month
    parser.add_argument(
        "--season",
        type=int,
        nargs=2,
        default=months,
        metavar=("FIRST_MONTH", "LAST_MONTH"),
    )
