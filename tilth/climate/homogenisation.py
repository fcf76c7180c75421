"""Detect and correct level shifts in a site's temperature series using neighbouring sites.

Neighbours form a *group*: a district plus any nearby sites whose district is missing or too
small. A group's temperatures are modelled as one level per day plus one offset per *segment*, an
interval of a site's series without a shift (Caussinus and Mestre, 2004). The residuals are tested
for a change point (Alexandersson, 1986), the segment is split there, and the model is refitted
until no change points remain. There are no pairwise site comparisons, so the cost per site does
not grow with group size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tilth.operators.components import connected_components
from tilth.operators.levels import fit_levels
from tilth.operators.lookups import join_salted
from tilth.operators.readings import (
    convert_to_standard_units,
    get_latest_readings,
    summarise_days,
)
from tilth.sources.tables import read_hourly, read_sites
from tilth.spatial.neighbourhood import find_nearest_sites
from tilth.workspace import materialise

# Only makes the levels and offsets identifiable; too small to shrink a step noticeably.
_PENALTY = 1e-3


@dataclass(frozen=True)
class ShiftTest:
    """Data coverage and significance thresholds for shift detection.

    A day is valid if the site and ``min_neighbours`` other sites each have ``min_hours`` temperature
    readings: with a single neighbour, it is ambiguous which site shifted. A shift needs ``min_days``
    valid days on each side and a magnitude of at least ``min_degrees`` and ``min_score`` standard errors.
    The score threshold is well above the usual critical value because daily values are autocorrelated.
    Sites whose district has too few other sites use neighbours within ``radius_km``.
    """

    min_hours: int = 22
    min_neighbours: int = 2
    min_days: int = 7
    min_degrees: float = 0.5
    min_score: float = 6.5
    radius_km: float = 50.0


def homogenise(
    daily_summaries: DataFrame, sites: DataFrame, thresholds: ShiftTest = ShiftTest()
) -> DataFrame:
    """Return each daily temperature with the ``adjustment`` that aligns it with the site's latest segment.

    ``segment`` increments at each shift. ``neighbours`` counts the sites that the day was compared
    against; series without neighbours are returned unchanged.
    """
    observations = materialise(
        daily_summaries.dropna(subset="temperature_2m")
        .join(
            group_neighbours(sites, thresholds.min_neighbours, thresholds.radius_km),
            "site_id",
            "left",
        )
        .select(
            "site_id",
            "area_id",
            "date",
            col("temperature_2m").alias("value"),
            when(
                col("temperature_hours") >= thresholds.min_hours, col("area_id")
            ).alias("group_id"),
            xxhash64("site_id").alias("member_id"),
        )
    )
    results = []
    # The loop terminates because every iteration splits a segment and segments have a minimum length.
    while True:
        fitted = materialise(
            fit_levels(observations.dropna(subset="group_id"), _PENALTY)
        )
        neighbour_counts = fitted.groupBy("group_id", "date").agg(
            (count("*") - 1).alias("neighbours")
        )
        shifts = materialise(
            _detect_shifts(
                fitted.join(neighbour_counts, ["group_id", "date"]), thresholds
            )
        )
        offsets = fitted.groupBy("member_id").agg(F.max("offset").alias("offset"))
        # Groups without a shift have converged and are excluded from later iterations.
        active_areas = shifts.selectExpr("group_id AS area_id")
        converged = observations.join(active_areas, "area_id", "left_anti")
        results.append(
            converged.join(neighbour_counts, ["group_id", "date"], "left").join(
                offsets, "member_id", "left"
            )
        )
        if shifts.isEmpty():
            return _apply_adjustments(reduce(DataFrame.unionByName, results))
        new_member_id = when(
            col("date") >= col("shift_date"), xxhash64("site_id", "shift_date")
        )
        observations = materialise(
            observations.join(active_areas, "area_id", "left_semi")
            .join(_select_strongest_shifts(shifts), "member_id", "left")
            .withColumn("member_id", coalesce(new_member_id, "member_id"))
            .drop("shift_date")
        )


def group_neighbours(
    sites: DataFrame, min_neighbours: int, radius_km: float
) -> DataFrame:
    """Assign each site to a group, using the group's lowest site ID as ``area_id``.

    A site with fewer than ``min_neighbours`` others in its district links that district to those of its
    ``min_neighbours`` nearest sites. Large districts initiate no links, so groups do not chain across a continent.
    """
    district_key = struct(
        "district_id", when(col("district_id").isNull(), col("site_id"))
    )
    site_districts = sites.select("site_id", district_key.alias("home"))
    districts = site_districts.groupBy("home").agg(
        F.min("site_id").alias("node"), count("*").alias("size")
    )
    site_districts = materialise(
        join_salted(site_districts, districts, ["home"], "site_id")
    )
    edges = (
        find_nearest_sites(sites, min_neighbours, radius_km)
        .join(site_districts.filter(col("size") <= min_neighbours), "site_id")
        .join(
            site_districts.selectExpr("site_id AS neighbour_id", "node AS other"),
            "neighbour_id",
        )
    )
    site_components = join_salted(
        site_districts,
        connected_components(edges, "node", "other"),
        ["node"],
        "site_id",
        "left",
    )
    return site_components.select("site_id", coalesce("root", "node").alias("area_id"))


def record_homogenisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily temperature in Celsius, corrected for level shifts relative to its neighbours."""
    daily_summaries = summarise_days(
        get_latest_readings(
            convert_to_standard_units(read_hourly(spark, data_dir)), "temperature_2m"
        )
    )
    return homogenise(daily_summaries, read_sites(spark, data_dir))


def _detect_shifts(fitted: DataFrame, thresholds: ShiftTest) -> DataFrame:
    """Return each segment's most likely shift date and its reduction in squared error, if significant."""
    # The level includes the site itself; the leave-one-out residual is larger and has higher variance.
    weight = col("neighbours") / (col("neighbours") + 1)
    residual = (col("value") - col("offset") - col("level")) / weight
    segment_window = Window.partitionBy("member_id").orderBy("date")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_before_and_after(value: Column) -> tuple[Column, Column]:
        return F.sum(value).over(preceding_window), F.sum(value).over(
            full_window
        ) - F.sum(value).over(preceding_window)

    days_before, days_after = sum_before_and_after(lit(1))
    weight_before, weight_after = sum_before_and_after(weight)
    sum_before, sum_after = sum_before_and_after(weight * residual)
    step, gain = col("step"), col("gain")
    return (
        fitted.filter(col("neighbours") >= thresholds.min_neighbours)
        .select(
            "group_id",
            "member_id",
            "date",
            least(coalesce(days_before, lit(0)), days_after).alias("shorter_side"),
            (days_before + days_after).alias("days"),
            (sum_after / weight_after - sum_before / weight_before).alias("step"),
            (weight_before * weight_after / (weight_before + weight_after)).alias(
                "leverage"
            ),
            F.sum(weight * residual * residual).over(full_window).alias("squares"),
        )
        .filter(col("shorter_side") >= thresholds.min_days)
        .withColumn("gain", step * step * col("leverage"))
        .groupBy("group_id", "member_id")
        .agg(
            F.max(
                struct(gain, col("date").alias("shift_date"), step, "squares", "days")
            ).alias("best")
        )
        .select("group_id", "member_id", "best.*")
        .filter(F.abs(step) >= thresholds.min_degrees)
        .filter(
            gain * (col("days") - 2)
            >= thresholds.min_score**2 * (col("squares") - gain)
        )
    )


def _select_strongest_shifts(shifts: DataFrame) -> DataFrame:
    """Select the shifts to apply in this iteration: those with at least half their group's maximum gain.

    A shift biases the group's level, causing spurious shifts in unaffected neighbours with at most
    a quarter of its gain. Weaker candidates are therefore deferred until the stronger ones are modelled.
    """
    max_gains = shifts.groupBy("group_id").agg(F.max("gain").alias("strongest"))
    return (
        shifts.join(max_gains, "group_id")
        .filter("gain >= strongest / 2")
        .select("member_id", "shift_date")
    )


def _apply_adjustments(observations: DataFrame) -> DataFrame:
    site_window = Window.partitionBy("site_id").orderBy("date")
    latest_offset = last("offset").over(
        site_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_segment_start = ~col("member_id").eqNullSafe(lag("member_id").over(site_window))
    return observations.withColumns(
        {
            "adjustment": zeroifnull(latest_offset - col("offset")),
            "opens": is_segment_start,
        }
    ).select(
        "site_id",
        "date",
        col("value").alias("temperature"),
        zeroifnull("neighbours").alias("neighbours"),
        count_if("opens").over(site_window).cast("int").alias("segment"),
        "adjustment",
        (col("value") + col("adjustment")).alias("homogenised_temperature"),
    )
