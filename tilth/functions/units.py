"""Conversions from the archive's source units to standard units."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

# Factors for converting one hour at 1 W/m² to MJ/m² and kWh/m².
MJ_PER_WATT_HOUR = 0.0036
WATT_HOURS_PER_KWH = 1000

# For each variable: source unit -> function that converts to °C, mm or km/h.
CONVERSIONS = {
    "temperature_2m": {
        "°C": lambda value: value,
        "°F": lambda value: (value - 32) / 1.8,
    },
    "precipitation": {
        "mm": lambda value: value,
        "inch": lambda value: value * 25.4,
    },
    "wind_speed_10m": {
        "km/h": lambda value: value,
        "m/s": lambda value: value * 3.6,
        "mph": lambda value: value * 1.609344,
        "kn": lambda value: value * 1.852,
    },
}


def to_standard_unit(variable: str) -> Column:
    """Convert a staged variable based on its unit column, returning null if the unit is null or unknown."""
    value = col(variable)
    unit = col(f"{variable}_unit")
    return coalesce(
        *[
            when(unit == name, convert(value))
            for name, convert in CONVERSIONS[variable].items()
        ]
    )


def value_if_unit_matches(variable: str, unit: str) -> Column:
    """Return a staged variable's value if its unit is exactly ``unit``, otherwise null."""
    return when(col(f"{variable}_unit") == unit, col(variable))
