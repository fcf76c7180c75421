"""Degree days, heat stress, growing seasons and evapotranspiration."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    coalesce,
    col,
    cos,
    dayofyear,
    greatest,
    last_day,
    least,
    lit,
    month,
    pmod,
    radians,
    sin,
    sqrt,
    tan,
)

from tilth.functions import ColumnLike, as_column
from tilth.functions.numbers import exceeds, floor_at_zero

BASE_TEMPERATURE = 10.0
HEAT_THRESHOLD = 35.0
WET_DAY_MM = 1.0


@dataclass(frozen=True)
class Season:
    """An inclusive range of calendar months, which may cross a year boundary."""

    first_month: int = 6
    last_month: int = 11

    def __post_init__(self):
        if not (1 <= self.first_month <= 12 and 1 <= self.last_month <= 12):
            raise ValueError(f"months run from 1 to 12: {self}")

    def holds(self, date: ColumnLike) -> Column:
        """Return whether a date or timestamp falls within the season."""
        return (
            pmod(month(date) - self.first_month, lit(12))
            <= (self.last_month - self.first_month) % 12
        )

    def year(self, date: ColumnLike) -> Column:
        """Return the start year of the season containing ``date``."""
        return season_year(date, lit(self.first_month))

    def ends_on(self, date: ColumnLike) -> Column:
        """Return whether ``date`` is the last day of the season."""
        return (month(date) == self.last_month) & (as_column(date) == last_day(date))


GROWING_SEASON = Season()


def season_year(date: ColumnLike, first_month: ColumnLike) -> Column:
    """Return the start year of the 12-month period that begins in ``first_month`` and contains ``date``."""
    return F.year(date) - (month(date) < as_column(first_month)).cast("int")


def mid_temperature() -> Column:
    """Return the midpoint of the daily ``max_temperature`` and ``min_temperature``."""
    return (col("max_temperature") + col("min_temperature")) / 2


def degree_days(base: Column | float = BASE_TEMPERATURE) -> Column:
    """Compute daily growing degree days (midpoint temperature above ``base``), or null if temperatures are missing."""
    return floor_at_zero(mid_temperature() - base)


def is_heat_stressed(threshold: Column | float = HEAT_THRESHOLD) -> Column:
    """Return whether the daily mean ``temperature_2m`` exceeds ``threshold``, or false if it is null."""
    return coalesce(exceeds("temperature_2m", threshold), lit(False))


def extraterrestrial_radiation(latitude: ColumnLike, date: ColumnLike) -> Column:
    """Compute daily top-of-atmosphere radiation in MJ/m² (FAO paper 56, equation 21)."""
    latitude = radians(latitude)
    day_angle = 2 * math.pi * dayofyear(date) / 365
    declination = 0.409 * sin(day_angle - 1.39)
    # Clamp the acos argument: beyond the polar circles the sun may not rise or set at all.
    sunset_angle = acos(
        least(greatest(-tan(latitude) * tan(declination), lit(-1.0)), lit(1.0))
    )
    exposure = sunset_angle * sin(latitude) * sin(declination)
    exposure += cos(latitude) * cos(declination) * sin(sunset_angle)
    return 37.586 * (1 + 0.033 * cos(day_angle)) * exposure


def hargreaves_demand(extraterrestrial_mj: ColumnLike) -> Column:
    """Estimate daily evapotranspiration in mm from temperature extremes (Hargreaves and Samani, 1985)."""
    sqrt_range = sqrt(col("max_temperature") - col("min_temperature"))
    return floor_at_zero(
        0.0023
        * 0.408
        * as_column(extraterrestrial_mj)
        * (mid_temperature() + 17.8)
        * sqrt_range
    )


def radiation_demand(temperature: ColumnLike, solar_mj: ColumnLike) -> Column:
    """Estimate daily evapotranspiration in mm from mean temperature and measured solar radiation."""
    return floor_at_zero(
        0.0135 * (as_column(temperature) + 17.8) * as_column(solar_mj) / 2.45
    )
