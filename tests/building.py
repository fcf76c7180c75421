"""Builders for small test input tables. Columns omitted from a row default to null."""

import json
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from tilth.operators.readings import get_latest_readings, summarise_days
from tilth.sources.schemas import INPUT_SCHEMAS, TEXT_VARIABLES

LOADED_AT = datetime(2025, 5, 1)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, typing the soil variables as strings."""
    dtypes = {
        name: "string" if name in TEXT_VARIABLES else dtype
        for name, dtype in INPUT_SCHEMAS[table].items()
    }
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in dtypes.items()})
    )


def frame(spark, table: str, rows: list[dict]):
    """Build a DataFrame with an input table's schema."""
    return from_arrow(spark, make_arrow_table(table, rows))


def from_arrow(spark, table: pa.Table):
    """Convert an Arrow table to a DataFrame, using TIMESTAMP_NTZ for timestamps."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def append_tables(data_dir, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for table, rows in tables.items():
        table_dir = Path(data_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so that a running stream never reads a partial file.
        pq.write_table(make_arrow_table(table, rows), table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_readings_df(spark, rows: list[dict]):
    """Build a DataFrame of the latest readings from hourly rows."""
    return get_latest_readings(frame(spark, "hourly_data", rows))


def make_daily_summary_df(spark, rows: list[dict]):
    """Build a DataFrame of daily summaries from hourly rows."""
    return summarise_days(make_readings_df(spark, rows))


def hour(
    site_id: int,
    time: datetime | date | str | None,
    ingested_at: datetime = LOADED_AT,
    **values,
) -> dict:
    """Build an hourly staging row. A plain date is treated as noon on that day."""
    if isinstance(time, date):
        time = (
            f"{time:%Y-%m-%dT%H:%M}" if isinstance(time, datetime) else f"{time}T12:00"
        )
    return {"site_id": site_id, "time": time, "ingested_at": ingested_at, **values}


def make_site(
    site_id: int,
    latitude: float | None = None,
    longitude: float | None = None,
    **overrides,
) -> dict:
    """Build a row of the ``sites`` table."""
    defaults = {"utc_offset_seconds": 0, "first_year": 1969, "last_year": 1970}
    return {
        "site_id": site_id,
        "latitude": latitude,
        "longitude": longitude,
        **defaults,
        **overrides,
    }


def dates(start_date: date, num_days: int) -> list[date]:
    """Return ``num_days`` consecutive dates, beginning with ``start_date``."""
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def document(
    times: list[str | None], days: list[str] | None = None, **variables: list
) -> dict:
    """Build a valid archive API response body."""
    days = ["1970-07-01"] if days is None else days
    return {
        "latitude": 1.5,
        "hourly_units": {
            "time": "iso8601",
            "temperature_2m": "°C",
            "precipitation": "mm",
        },
        "hourly": {"time": times, **variables},
        "daily_units": {"time": "iso8601", "daylight_duration": "s"},
        "daily": {
            "time": days,
            "sunrise": [f"{day}T06:00" for day in days],
            "daylight_duration": [43200] * len(days),
        },
    }


def make_response(response_id: int, body: dict | str | None, **overrides) -> dict:
    """Build an ``archive_responses`` row. Defaults to the first attempt of its own request, with HTTP status 200."""
    defaults = {
        "request_id": response_id,
        "site_id": 1,
        "start_date": date(1970, 7, 1),
        "end_date": date(1970, 7, 1),
        "attempt": 1,
        "fetched_at": LOADED_AT + timedelta(minutes=response_id),
        "http_status": 200,
    }
    return {
        "response_id": response_id,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **defaults,
        **overrides,
    }
