"""Monthly solar energy maps interpolated with ordinary kriging.

Sites are first aggregated into *stations*, one per cube of a 3D spatial grid. Only a few dozen cubes
fit within a grid point's search radius regardless of site density, so every site contributes while
each point's kriging system stays small.
"""

import calendar
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    collect_list,
    cos,
    count_distinct,
    degrees,
    explode,
    expr,
    flatten,
    floor,
    get,
    hypot,
    least,
    lit,
    month,
    pandas_udf,
    pmod,
    radians,
    sequence,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from tilth.functions.geo import AXES, EARTH_RADIUS_KM, to_cartesian
from tilth.functions.numbers import sum_columns, floor_at_zero
from tilth.functions.units import WATT_HOURS_PER_KWH
from tilth.operators.neighbours import join_within_radius
from tilth.operators.readings import select_complete_solar_days, read_daily_summaries
from tilth.operators.sites import with_cartesian_coordinates
from tilth.sources.tables import read_sites
from tilth.workspace import materialise

CUBES_PER_RADIUS = 4
# Lower bounds for a variogram fitted to few or very similar stations, in (kWh/m^2/day)^2.
MIN_DAY_VARIANCE = 0.01
MIN_VARIANCE_PER_KM = 1e-4


@dataclass(frozen=True)
class Variogram:
    """Linear variogram of mean daily energy, with a single-day sampling variance and a slope per km."""

    day_variance: float
    variance_per_km: float


def map_solar_energy(
    daily_summaries: DataFrame,
    sites: DataFrame,
    step_degrees: float = 0.25,
    radius_km: float = 60.0,
) -> DataFrame:
    """Estimate kWh/m^2 and its standard error per calendar month for grid cells within ``radius_km`` of a station.

    ``latitude`` and ``longitude`` give the cell centre. The error increases with distance from the
    sites and is larger where they have few days of data.
    """
    stations = materialise(
        pool_stations(daily_summaries, sites, radius_km / CUBES_PER_RADIUS)
    )
    kriging_udf = _make_kriging_function(fit_variogram(stations, radius_km))
    station_array = array(*[col(f"to_{axis}") for axis in AXES], "dates", "energy")
    days_in_month = get(lit(list(calendar.mdays)), "month")
    return (
        _explode_to_cells_within_radius(stations, step_degrees, radius_km)
        .groupBy("month", "latitude", "longitude")
        .agg(
            kriging_udf(flatten(sort_array(collect_list(station_array)))).alias(
                "daily"
            ),
            F.sum("sites").alias("sites"),
            F.min("distance").alias("nearest_km"),
        )
        .select(
            "month",
            "latitude",
            "longitude",
            floor_at_zero(days_in_month * col("daily.energy")).alias("energy_kwh"),
            (days_in_month * col("daily.error")).alias("uncertainty_kwh"),
            "sites",
            "nearest_km",
        )
    )


def pool_stations(
    daily_summaries: DataFrame, sites: DataFrame, cube_km: float
) -> DataFrame:
    """Compute mean daily energy, centroid, and distinct site and date counts per cube and calendar month.

    Sites in a cube have correlated cloud cover, so each date counts once however many sites report it.
    """
    cube_keys = [floor(col(axis) / cube_km).alias(f"cube_{axis}") for axis in AXES]
    return (
        select_complete_solar_days(daily_summaries)
        .join(with_cartesian_coordinates(sites), "site_id")
        .groupBy(*cube_keys, month("date").alias("month"))
        .agg(
            (avg("radiation") / WATT_HOURS_PER_KWH).alias("energy"),
            *[avg(axis).alias(axis) for axis in AXES],
            count_distinct("site_id").alias("sites"),
            count_distinct("date").alias("dates"),
        )
        .select("month", *AXES, "energy", "sites", "dates")
    )


def fit_variogram(stations: DataFrame, radius_km: float) -> Variogram:
    """Fit a variogram by least squares to the semivariances of station pairs within ``radius_km``."""
    neighbours = stations.select(
        "month", struct("energy", "dates").alias("other"), *AXES
    )
    pairs = join_within_radius(
        stations, neighbours, AXES, radius_km, keys=["month"]
    ).where("distance > 0")
    terms = [expr("(1 / dates + 1 / other.dates) / 2"), col("distance")]
    semivariance = expr("pow(energy - other.energy, 2) / 2")
    sums = pairs.agg(
        *[
            zeroifnull(F.sum(term * factor))
            for term in terms
            for factor in (*terms, semivariance)
        ]
    )
    normal_equations = np.reshape(sums.first(), (2, 3))
    day_variance, variance_per_km = np.linalg.lstsq(
        normal_equations[:, :2], normal_equations[:, 2]
    )[0].tolist()
    return Variogram(
        max(day_variance, MIN_DAY_VARIANCE), max(variance_per_km, MIN_VARIANCE_PER_KM)
    )


def solar_resource_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly solar energy and its uncertainty on a quarter-degree grid around the sites."""
    return map_solar_energy(
        read_daily_summaries(spark, data_dir, "radiation"), read_sites(spark, data_dir)
    )


def _explode_to_cells_within_radius(
    stations: DataFrame, step: float, radius_km: float
) -> DataFrame:
    """Return a row per station and cell centre within the radius, with centre-to-station offsets in ``to_<axis>``."""
    num_rows = round(180 / step)
    num_columns = round(360 / step)
    latitude_radius = math.degrees(radius_km / EARTH_RADIUS_KM)
    latitude = degrees(atan2("z", hypot("x", "y")))
    longitude = degrees(atan2("y", "x"))
    # Meridians converge, so the radius spans more longitude towards a pole, up to the full circle.
    longitude_radius = least(
        latitude_radius
        / cos(radians(least(F.abs(latitude) + latitude_radius, lit(90.0)))),
        lit(180.0),
    )
    first_row, last_row = [
        floor((latitude + 90 + sign * latitude_radius) / step) for sign in (-1, 1)
    ]
    first_column, last_column = [
        floor((longitude + 180 + sign * longitude_radius) / step) for sign in (-1, 1)
    ]
    return (
        stations.withColumn("row", explode(sequence(first_row, last_row)))
        .where(col("row").between(0, num_rows - 1))
        .withColumn(
            "column",
            explode(
                sequence(
                    first_column, least(last_column, first_column + num_columns - 1)
                )
            ),
        )
        .withColumns(
            {
                "latitude": (col("row") + 0.5) * step - 90,
                "longitude": (pmod("column", lit(num_columns)) + 0.5) * step - 180,
            }
        )
        .withColumns(
            {
                f"to_{axis}": col(axis) - centre
                for axis, centre in to_cartesian().items()
            }
        )
        .withColumn(
            "distance", sqrt(sum_columns(col(f"to_{axis}") ** 2 for axis in AXES))
        )
        .where(col("distance") <= radius_km)
    )


def _make_kriging_function(variogram: Variogram):
    day_variance = variogram.day_variance
    variance_per_km = variogram.variance_per_km

    def solve_kriging_system(flattened_stations: np.ndarray) -> tuple[float, float]:
        stations = flattened_stations.reshape(-1, 5)
        offsets = stations[:, :3]
        date_counts = stations[:, 3]
        energy = stations[:, 4]
        pairwise_distances = np.linalg.norm(offsets[:, None] - offsets, axis=-1)
        # The last row and column (the Lagrange multiplier) constrain the weights to sum to one.
        matrix = np.ones((len(stations) + 1,) * 2)
        matrix[:-1, :-1], matrix[-1, -1] = (
            variance_per_km * pairwise_distances - np.diag(day_variance / date_counts),
            0,
        )
        rhs = np.append(variance_per_km * np.linalg.norm(offsets, axis=-1), 1)
        weights = np.linalg.solve(matrix, rhs)
        return weights[:-1] @ energy, math.sqrt(weights @ rhs)

    @pandas_udf("energy double, error double")
    def krige(neighbourhoods: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(solve_kriging_system, neighbourhoods), columns=["energy", "error"]
        )

    return krige
