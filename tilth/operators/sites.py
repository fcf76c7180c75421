"""Enrich rows with attributes from the site registry.

The registry grows with the network, so these joins have no broadcast hint. Spark broadcasts it
automatically only while its measured size is below the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tilth.functions.geo import to_cartesian

DEFAULT_WATER_CAPACITY_MM = 150.0


def with_district(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add ``district_id``, which is null for sites that are unregistered or have no district."""
    return df.join(sites_df.select("site_id", "district_id"), "site_id", "left")


def join_required_site_attributes(
    df: DataFrame, sites_df: DataFrame, *attribute_cols: str
) -> DataFrame:
    """Inner join the given site attributes, dropping sites that are unregistered or have a null in any of them."""
    return df.join(sites_df.select("site_id", *attribute_cols).dropna(), "site_id")


def with_water_capacity(df: DataFrame, soils_df: DataFrame | None) -> DataFrame:
    """Add the site's soil ``water_capacity_mm``, falling back to the default where it is missing."""
    if soils_df is None:
        return df.withColumn("water_capacity_mm", lit(DEFAULT_WATER_CAPACITY_MM))
    return df.join(soils_df, "site_id", "left").fillna(
        DEFAULT_WATER_CAPACITY_MM, "water_capacity_mm"
    )


def with_cartesian_coordinates(locations_df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` to sites or fields, dropping those missing latitude or longitude."""
    return locations_df.dropna(subset=["latitude", "longitude"]).withColumns(
        to_cartesian()
    )
