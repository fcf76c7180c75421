"""Spatiotemporal clustering of heat-stress days into regional events.

Sites are bucketed into grid cubes small enough that any two sites in a cube are within the linking
distance. All hot sites in a cube on the same date are therefore connected without pairwise comparison,
and the graph has one node per cube and hot spell instead of one per site and day.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    floor,
    lag,
    lit,
    sqrt,
    struct,
    when,
)

from tilth.functions.agronomy import HEAT_THRESHOLD, is_heat_stressed
from tilth.functions.geo import AXES, arc_to_chord_km
from tilth.functions.numbers import sum_columns
from tilth.operators.components import connected_components
from tilth.operators.neighbours import join_within_radius
from tilth.operators.readings import select_daily_temperatures, read_daily_summaries
from tilth.operators.sites import with_cartesian_coordinates
from tilth.sources.tables import read_sites
from tilth.workspace import materialise


def cluster_heat_events(
    daily_summaries: DataFrame,
    sites: DataFrame,
    radius_km: float = 50.0,
    threshold: float = HEAT_THRESHOLD,
) -> DataFrame:
    """Return one row per connected component of hot site-days.

    Hot site-days are linked if they fall on consecutive dates at the same site, or on the same date at
    sites within the radius. Sites without coordinates are never linked to other sites.
    """
    chord_km = arc_to_chord_km(radius_km)
    site_cubes = _assign_grid_cubes(sites, chord_km)
    previous_day_hot = lag("date").over(
        Window.partitionBy("site_id").orderBy("date")
    ) == date_sub("date", 1)
    hot_days = materialise(
        select_daily_temperatures(daily_summaries.filter(is_heat_stressed(threshold)))
        .withColumn("carries_on", coalesce(previous_day_hot, lit(False)))
        .join(site_cubes, "site_id", "left")
        .withColumn("cube_id", coalesce("cube_id", "site_id"))
    )
    cube_days = _label_hot_spells(hot_days)
    other_cube_days = cube_days.selectExpr(
        "cube_id AS other_cube_id", "date", "node AS other_node"
    )
    edges = (
        _find_connected_cubes(hot_days, chord_km)
        .join(cube_days, ["cube_id", "date"])
        .join(other_cube_days, ["other_cube_id", "date"])
    )
    return (
        hot_days.join(cube_days, ["cube_id", "date"])
        .join(connected_components(edges, "node", "other_node"), "node", "left")
        .groupBy(coalesce("root", "node").alias("event"), "site_id")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("site_days"),
            F.max("temperature").alias("peak_temperature"),
        )
        .groupBy("event")
        .agg(
            F.min("start_date").alias("start_date"),
            F.min(struct("start_date", "site_id"))["site_id"].alias("first_site_id"),
            F.max("end_date").alias("end_date"),
            count("*").alias("sites"),
            F.sum("site_days").alias("site_days"),
            F.max("peak_temperature").alias("peak_temperature"),
        )
        .drop("event")
    )


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heat-stress days into events across neighbouring sites and consecutive dates."""
    return cluster_heat_events(
        read_daily_summaries(spark, data_dir, "temperature_2m"),
        read_sites(spark, data_dir),
    )


def _assign_grid_cubes(sites: DataFrame, chord_km: float) -> DataFrame:
    """Assign each site with coordinates a ``cube_id``, which is the lowest site id in its grid cube."""
    side_km = 0.999 * chord_km / math.sqrt(len(AXES))
    cell_columns = {f"cell_{axis}": floor(col(axis) / side_km) for axis in AXES}
    gridded_sites = with_cartesian_coordinates(sites).withColumns(cell_columns)
    cubes = gridded_sites.groupBy(*cell_columns).agg(F.min("site_id").alias("cube_id"))
    return gridded_sites.join(cubes, list(cell_columns)).select(
        "site_id", "cube_id", *AXES
    )


def _label_hot_spells(hot_days: DataFrame) -> DataFrame:
    """Label each cube and hot date with its spell's ``node``. A spell continues while any of its sites stays hot."""
    spell_start = F.max(when(~col("carries_on"), col("date"))).over(
        Window.partitionBy("cube_id").orderBy("date")
    )
    return (
        hot_days.groupBy("cube_id", "date")
        .agg(bool_or("carries_on").alias("carries_on"))
        .select(
            "cube_id",
            "date",
            struct(spell_start.alias("start"), "cube_id").alias("node"),
        )
    )


def _find_connected_cubes(hot_days: DataFrame, chord_km: float) -> DataFrame:
    """Find the cube pairs and dates where a hot site in one cube is within ``chord_km`` of a hot site in the other.

    Uses a semi join, which only checks for existence and stops at the first match.
    """
    hot_points = (
        hot_days.dropna(subset=list(AXES)).select("cube_id", "date", *AXES).distinct()
    )
    bounding_boxes = hot_points.groupBy(col("cube_id").alias("other_cube_id")).agg(
        *[((F.max(axis) + F.min(axis)) / 2).alias(axis) for axis in AXES],
        *[((F.max(axis) - F.min(axis)) / 2).alias(f"half_{axis}") for axis in AXES],
    )
    half_diagonal = sqrt(sum_columns(col(f"half_{axis}") ** 2 for axis in AXES))
    candidates = join_within_radius(
        hot_points.withColumn("here", struct(*AXES)),
        bounding_boxes,
        AXES,
        1.5 * chord_km,
    ).filter(
        (col("cube_id") < col("other_cube_id"))
        & (col("distance") <= (chord_km + half_diagonal) * 1.001)
    )
    other_points = hot_points.select(struct("*").alias("there"))
    join_conditions = [
        col("other_cube_id") == col("there.cube_id"),
        col("date") == col("there.date"),
    ]
    matches = candidates.join(
        other_points, [*join_conditions, _euclidean_distance() <= chord_km], "left_semi"
    )
    return matches.select("cube_id", "other_cube_id", "date").distinct()


def _euclidean_distance() -> Column:
    return sqrt(
        sum_columns((col(f"here.{axis}") - col(f"there.{axis}")) ** 2 for axis in AXES)
    )
