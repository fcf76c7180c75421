"""Variables requested from the weather archive, and the schemas of the input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Schema = Mapping[str, str]
"""An ordered mapping of column names to SQL types."""

# The hourly and daily variables of an archive request, with their types.
HOURLY_VARIABLES = {
    "temperature_2m": "double",
    "relative_humidity_2m": "bigint",
    "dew_point_2m": "double",
    "precipitation_probability": "double",
    "precipitation": "double",
    "rain": "double",
    "pressure_msl": "double",
    "surface_pressure": "double",
    "cloud_cover": "bigint",
    "wind_speed_10m": "double",
    "wind_direction_10m": "bigint",
    "soil_temperature_6cm": "double",
    "soil_temperature_18cm": "double",
    "soil_moisture_0_to_1cm": "double",
    "soil_moisture_3_to_9cm": "double",
    "is_day": "bigint",
    "sunshine_duration": "double",
    "direct_radiation": "double",
    "diffuse_radiation": "double",
}
DAILY_VARIABLES = {
    "sunrise": "string",
    "sunset": "string",
    "daylight_duration": "double",
}

# These are always null in the earliest years, so a staging table whose schema was inferred from
# its first load stores them as strings. Staging tables created by this library use numeric types.
TEXT_VARIABLES = (
    "precipitation_probability",
    "soil_temperature_6cm",
    "soil_temperature_18cm",
    "soil_moisture_0_to_1cm",
    "soil_moisture_3_to_9cm",
)


@dataclass(frozen=True, eq=False)
class Section:
    """The hourly or daily section of a response, and its target staging table."""

    name: str
    variables: Schema

    @property
    def table(self) -> str:
        """The name of the staging table."""
        return f"{self.name}_data"

    @property
    def members(self) -> Schema:
        """The section's array fields and their element types."""
        return {"time": "string", **self.variables}

    @property
    def unit_columns(self) -> dict[str, str]:
        """A mapping from each field to the staging column that holds its unit."""
        return {
            "time": "time_units",
            **{name: f"{name}_unit" for name in self.variables},
        }

    @property
    def staging_schema(self) -> Schema:
        """The schema of the staging table."""
        unit_schema = dict.fromkeys(self.unit_columns.values(), "string")
        return {
            "site_id": "bigint",
            **self.members,
            **unit_schema,
            "ingested_at": "timestamp_ntz",
        }


HOURLY = Section("hourly", HOURLY_VARIABLES)
DAILY = Section("daily", DAILY_VARIABLES)
SECTIONS = (HOURLY, DAILY)

INPUT_SCHEMAS: dict[str, Schema] = {
    HOURLY.table: HOURLY.staging_schema,
    DAILY.table: DAILY.staging_schema,
    "archive_responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "site_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "attempt": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "sites": {
        "site_id": "bigint",
        "site_name": "string",
        "district_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "elevation": "double",
        "utc_offset_seconds": "int",
        "first_year": "int",
        "last_year": "int",
    },
    "plantings": {
        "planting_id": "bigint",
        "site_id": "bigint",
        "crop_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "sown_on": "date",
        "harvested_on": "date",
        "area_ha": "double",
        "yield_t_ha": "double",
    },
    "crops": {
        "crop_id": "bigint",
        "crop_name": "string",
        "base_temperature": "double",
        "heat_threshold": "double",
        "season_start_month": "int",
        "season_end_month": "int",
        "maturity_gdd": "double",
    },
    "site_soils": {"site_id": "bigint", "water_capacity_mm": "double"},
    "crop_water": {"crop_id": "bigint", "water_coefficient": "double"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def validate_schema(
    df: DataFrame, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Validate ``df`` against the input table's schema and return it. Checks only ``columns`` if given."""
    expected = INPUT_SCHEMAS[table]
    actual = dict(df.dtypes)
    errors = [
        f"{name} is {actual.get(name, 'missing')}, expected {expected[name]}"
        for name in columns or expected
        if actual.get(name) != expected[name]
        and not (name in TEXT_VARIABLES and actual.get(name) == "string")
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df
