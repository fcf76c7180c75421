"""Nearest-site lookup, neighbour temperature checks and rainfall interpolation for fields.

Sites with the same coordinates have the same neighbours, so positions are deduplicated before any
distance join: a thousand co-located sites need one lookup instead of a million pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tilth.functions.clock import date_bucket
from tilth.functions.geo import AXES, chord_to_arc_km, arc_to_chord_km
from tilth.functions.numbers import DECIMALS, round_for_comparison
from tilth.operators.neighbours import join_within_radius, nearest_neighbours
from tilth.operators.readings import (
    select_daily_temperatures,
    select_daily_precipitation,
    read_daily_summaries,
)
from tilth.operators.sites import (
    with_cartesian_coordinates,
    join_required_site_attributes,
)
from tilth.sizing import MAX_TASKS
from tilth.sources.tables import read_plantings, read_sites
from tilth.workspace import materialise

# For joins to nearby fields and sites, a site's daily readings are packed into one row per block of this many days.
RECORD_BLOCK_DAYS = 32
# Limits aggregation state: a task holds two sums per field and day.
FIELD_DAYS_PER_TASK = 1_000_000

_COORDINATES = ["latitude", "longitude"]


def find_nearest_sites(
    sites: DataFrame, count: int = 3, radius_km: float = 50.0
) -> DataFrame:
    """Return each site's ``count`` nearest neighbours within the radius, breaking ties by lowest id."""
    nearest = nearest_neighbours(
        with_cartesian_coordinates(sites),
        "site_id",
        AXES,
        count,
        max_distance=arc_to_chord_km(radius_km),
        closeness=lambda chord: round_for_comparison(chord_to_arc_km(chord)),
        tolerance=2 * 10.0**-DECIMALS,
    )
    return nearest.select(
        "site_id",
        "place",
        "neighbour_id",
        chord_to_arc_km("distance").alias("distance_km"),
    )


def check_against_neighbours(
    daily_summaries: DataFrame,
    sites: DataFrame,
    radius_km: float = 50.0,
    min_neighbours: int = 2,
    max_difference: float = 3.0,
) -> DataFrame:
    """Compare each site's daily temperature with the median of all other sites within the radius.

    Readings are shuffled to their neighbourhoods as one array per block of days and exploded only in the
    task that sorts them. Each neighbourhood, including its centre sites, is sorted once per date. A site's
    leave-one-out median is then derived from its own rank and the three values around the middle.
    """
    members = sites.join(_build_neighbourhoods(sites, radius_km), _COORDINATES).select(
        "site_id", "centre_id", "at_centre"
    )
    rank_window = Window.partitionBy("centre_id", "block", "date").orderBy(
        "temperature", "site_id"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = col("rank")
    neighbour_count = col("neighbours")
    lower_median_rank = floor((neighbour_count + 1) / 2)

    def get_middle_value(offset: int) -> Column:
        return F.max(when(rank == lower_median_rank + offset, col("temperature"))).over(
            full_window
        )

    def get_middle_excluding_self(offset: int) -> Column:
        return when(
            rank > lower_median_rank + offset, get_middle_value(offset)
        ).otherwise(get_middle_value(offset + 1))

    median = when(neighbour_count % 2 == 1, get_middle_excluding_self(0)).otherwise(
        (get_middle_excluding_self(0) + get_middle_excluding_self(1)) / 2
    )
    is_suspect = (
        round_for_comparison(F.abs(col("temperature") - col("neighbour_median")))
        > max_difference
    )
    return (
        select_daily_temperatures(daily_summaries)
        .groupBy("site_id", date_bucket("date", RECORD_BLOCK_DAYS).alias("block"))
        .agg(collect_list(struct("date", "temperature")).alias("record"))
        .select("site_id", "block", "record.date", "record.temperature")
        .join(members.hint("merge"), "site_id")
        .repartition("centre_id", "block")
        .select(
            "centre_id",
            "block",
            "site_id",
            "at_centre",
            inline(arrays_zip("date", "temperature")),
        )
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "neighbours": F.count("*").over(full_window) - 1,
            }
        )
        .withColumn("neighbour_median", median)
        .filter(col("at_centre") & (neighbour_count >= min_neighbours))
        .select(
            "site_id",
            "date",
            "temperature",
            "neighbours",
            "neighbour_median",
            is_suspect.alias("suspect"),
        )
    )


def interpolate_field_rain(
    plantings: DataFrame,
    sites: DataFrame,
    daily_summaries: DataFrame,
    radius_km: float = 30.0,
) -> DataFrame:
    """Estimate each field's rainfall from sowing through harvest, weighting nearby sites by inverse distance squared.

    Fields far outnumber sites, so site readings are replicated to the fields' partitions. The exploded
    (field, site, day) rows then exist only in the task that aggregates them and are never shuffled.
    Field-days are counted first so that the task count, rather than the task size, grows with the input.
    """
    chord_radius = arc_to_chord_km(radius_km)
    fields = with_cartesian_coordinates(
        plantings.filter("sown_on <= harvested_on")
    ).select("planting_id", "sown_on", "harvested_on", *AXES)
    blocks = sequence(
        date_bucket("sown_on", RECORD_BLOCK_DAYS),
        date_bucket("harvested_on", RECORD_BLOCK_DAYS),
    )
    precipitation_blocks = with_cartesian_coordinates(
        join_required_site_attributes(
            select_daily_precipitation(daily_summaries), sites, *_COORDINATES
        )
        .groupBy(*_COORDINATES, "date")
        .agg(F.sum("total_mm").alias("summed_mm"), F.count("*").alias("reporting"))
        .groupBy(*_COORDINATES, date_bucket("date", RECORD_BLOCK_DAYS).alias("block"))
        .agg(collect_list(struct("date", "summed_mm", "reporting")).alias("record"))
    )
    field_blocks = fields.withColumn("block", explode(blocks))
    required_tasks = min(
        field_blocks.count() * RECORD_BLOCK_DAYS // FIELD_DAYS_PER_TASK + 1, MAX_TASKS
    )
    num_tasks = max(
        required_tasks, plantings.sparkSession.sparkContext.defaultParallelism
    )
    estimates = (
        join_within_radius(
            precipitation_blocks,
            field_blocks,
            AXES,
            chord_radius,
            keys=["block"],
            tasks=num_tasks,
        )
        .withColumn("weight", 1 / greatest(chord_to_arc_km("distance"), lit(1.0)) ** 2)
        .select(
            "bucket",
            "planting_id",
            "sown_on",
            "harvested_on",
            "weight",
            inline("record"),
        )
        .filter("date BETWEEN sown_on AND harvested_on")
        .groupBy("bucket", "planting_id", "date")
        .agg(expr("sum(weight * summed_mm) / sum(weight * reporting) AS estimate"))
        .select("planting_id", "estimate")
    )
    nearby_site_counts = join_within_radius(
        _get_distinct_positions(sites), fields, AXES, chord_radius
    ).select("planting_id", "sites")
    return (
        fields.selectExpr("planting_id", "0L AS sites")
        .unionByName(nearby_site_counts)
        .unionByName(estimates, allowMissingColumns=True)
        .groupBy("planting_id")
        .agg(
            F.sum("sites").alias("nearby_sites"),
            F.count("estimate").alias("estimated_days"),
            F.sum("estimate").alias("precipitation_mm"),
        )
    )


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's three nearest neighbours within 50 km, for filling gaps in its readings."""
    return find_nearest_sites(read_sites(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each site's daily temperature against the sites within 50 km."""
    return check_against_neighbours(
        read_daily_summaries(spark, data_dir, "temperature_2m"),
        read_sites(spark, data_dir),
    )


def field_rainfall_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the precipitation on each planted field from the sites within 30 km."""
    plantings = read_plantings(spark, data_dir)
    sites = read_sites(spark, data_dir)
    return interpolate_field_rain(
        plantings, sites, read_daily_summaries(spark, data_dir, "precipitation")
    )


def _build_neighbourhoods(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the positions in each distinct neighbourhood, with an ``at_centre`` flag.

    Positions with an identical set of positions within the radius, as in a dense cluster, are all
    centres of one shared neighbourhood. They are matched by a 128-bit fingerprint of that set.
    """
    positions = materialise(_get_distinct_positions(sites).drop("sites"))
    chord_radius = arc_to_chord_km(radius_km)
    centres = positions.selectExpr("struct(*) AS centre", *AXES)
    fingerprint = array(
        *[bit_xor(xxhash64(lit(salt), "position_id")) for salt in range(2)]
    )
    fingerprinted_positions = materialise(
        join_within_radius(positions, centres, AXES, chord_radius)
        .groupBy("bucket", "centre")
        .agg(fingerprint.alias("fingerprint"))
        .select("centre.*", "fingerprint")
    )
    distinct_centres = fingerprinted_positions.groupBy(
        col("fingerprint").alias("central")
    ).agg(
        F.min("position_id").alias("centre_id"),
        *[min_by(axis, "position_id").alias(axis) for axis in AXES],
    )
    return join_within_radius(
        distinct_centres, fingerprinted_positions, AXES, chord_radius
    ).withColumn("at_centre", expr("fingerprint = central"))


def _get_distinct_positions(sites: DataFrame) -> DataFrame:
    """Return distinct positions with their site count as ``sites`` and lowest site id as ``position_id``."""
    return with_cartesian_coordinates(
        sites.groupBy(_COORDINATES).agg(
            F.min("site_id").alias("position_id"), F.count("*").alias("sites")
        )
    )
