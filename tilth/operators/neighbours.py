"""Distance joins between points, implemented as equi-joins on grid cells.

Points have a coordinate column for each of the ``axes``; distances are Euclidean.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tilth.functions.numbers import sum_columns
from tilth.workspace import materialise

# A cell with more targets than this is salted across several tasks.
TARGETS_PER_TASK = 256
# Pads the search radius so that floating-point error in the coordinates cannot exclude a point on the boundary.
_RADIUS_PADDING_FACTOR = 1 + 1e-9


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    axes: Sequence[str],
    radius: float,
    keys: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join each probe to every target with the same ``keys`` within ``radius``, adding their ``distance``.

    Apart from the keys, the two sides may share only the axis columns, which are dropped. Probes are replicated
    to every cell in range. Targets are not replicated, but are scanned twice. All matches of a target
    therefore have the same ``bucket``, so an aggregation that also groups by it needs no shuffle.

    Spark sizes partitions by the join's input. If that aggregation is far larger, set the partition count with ``tasks``.
    """
    cell_size = lit(2.0 * radius)
    cell_keys = [*_cell_columns(axes), *keys]
    targets = _assign_grid_cell(targets, axes, cell_size)
    salt_counts = targets.groupBy(cell_keys).agg(
        ceil(count("*") / TARGETS_PER_TASK).alias("shares")
    )
    row_salt = pmod(xxhash64(*targets.columns), col("shares"))
    all_salts = explode(sequence(lit(0), col("shares") - 1))

    def assign_buckets(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(salt_counts, cell_keys).withColumn("share", salt)
        bucketed = salted.withColumn(
            "bucket", concat_ws(" ", *cell_keys, "share")
        ).drop("shares", "share")
        return bucketed.repartition(tasks, "bucket") if tasks else bucketed

    probes = assign_buckets(
        _explode_to_nearby_cells(probes, axes, cell_size, lit(radius)), all_salts
    ).drop(*cell_keys)
    return (
        assign_buckets(targets, row_salt)
        .join(probes.hint("merge"), "bucket")
        .withColumn("distance", _distance(axes, lambda axis: col(f"target_{axis}")))
        .filter(col("distance") <= radius)
        .drop(*axes, *_cell_columns(axes), *[f"target_{axis}" for axis in axes])
    )


def nearest_neighbours(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    max_distance: float = 1e9,
    closeness: Callable[[Column], Column] = lambda distance: distance,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Find each point's exact ``k`` nearest neighbours, as ``place``, ``neighbour_id`` and ``distance``.

    Neighbours are ranked by ``closeness(distance)``, with ties broken by lowest key. ``closeness`` may
    treat distances that differ by up to ``tolerance`` as ties.

    For each position, first compute a radius guaranteed to contain enough points, then search only
    within it, on a grid whose cell size matches the radius. Dense regions get finer grids, so the
    number of comparisons per point does not grow with density.
    """
    axes, num_candidates = list(axes), k + 1
    # Among points with identical coordinates, only those with the lowest keys can be selected as neighbours.
    eligible = materialise(
        points.select(col(key).alias("neighbour_id"), *axes)
        .withColumn(
            "copy", row_number().over(Window.partitionBy(axes).orderBy("neighbour_id"))
        )
        .filter(col("copy") <= num_candidates)
    )
    radius = least(col("sure_radius") + tolerance, lit(max_distance))
    probes = materialise(
        _with_radius_upper_bound(eligible, axes, k)
        .filter("copy = 1")
        .select(
            *axes,
            radius.alias("radius"),
            F.pow(lit(2.0), ceil(log2(radius))).alias("side"),
        )
    )
    # Cell sizes are powers of two between the tolerance and the maximum distance, so there are a few dozen at most.
    cell_sizes = probes.agg(collect_set("side")).scalar()
    targets = (
        eligible.drop("copy")
        .withColumn("side", cell_sizes)
        .withColumn("side", explode("side"))
    )
    cell_size = col("side")
    rank_window = Window.partitionBy(axes).orderBy(
        closeness(col("distance")), "neighbour_id"
    )
    candidates = (
        _explode_to_nearby_cells(probes, axes, cell_size, col("radius"))
        .join(
            _assign_grid_cell(targets, axes, cell_size), ["side", *_cell_columns(axes)]
        )
        .withColumn("distance", _distance(axes, lambda axis: col(f"target_{axis}")))
        .filter("distance <= radius")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= num_candidates)
        .groupBy(axes)
        .agg(
            sort_array(collect_list(struct("rank", "neighbour_id", "distance"))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["neighbour_id"] != col(key)),
        1,
        k,
    )
    return (
        points.join(candidates, axes)
        .select(key, posexplode(neighbours).alias("index", "entry"))
        .select(
            key,
            (col("index") + 1).alias("place"),
            "entry.neighbour_id",
            "entry.distance",
        )
    )


def _with_radius_upper_bound(
    points: DataFrame, axes: Sequence[str], k: int
) -> DataFrame:
    """Add the distance to the ``k``-th closest of a point's neighbours along a Z-order curve.

    Any ``k`` other points give a valid upper bound; Z-ordering only tightens it. The bound is null
    where a range partition has too few points.
    """
    z_order_window = Window.partitionBy("stretch").orderBy("curve", "copy")
    offsets = [offset for offset in range(-2 * k, 2 * k + 1) if offset]
    nearby_points = array_compact(
        array(*[lead("position", offset).over(z_order_window) for offset in offsets])
    )
    distances = transform(
        "nearby", lambda other: _distance(axes, lambda axis: other[axis])
    )
    return (
        points.withColumn("curve", _z_order(axes))
        .repartitionByRange("curve")
        .withColumns({"stretch": spark_partition_id(), "position": struct(*axes)})
        .withColumn("nearby", nearby_points)
        .withColumn("sure_radius", get(sort_array(distances), k - 1))
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Build a Z-order sort key by interleaving the coordinate bits into a high word and a low word."""
    dimensions = len(axes)
    bits_per_axis = min(60 // dimensions, 24)

    def interleave_bits(shift: int) -> Column:
        dilated_coords = []
        for index, axis in enumerate(axes):
            # asinh is monotonic and maps any magnitude below 4 million into the range -16 to 16.
            scaled = floor((asinh(axis) + 16) * 2.0 ** (2 * bits_per_axis - 5))
            digits = F.bin(shiftright(scaled, shift).bitwiseAND(2**bits_per_axis - 1))
            # Parsing the binary digits in base 2^dimensions leaves gaps for the bits of the other axes.
            dilated_coords.append(
                shiftleft(conv(digits, 2**dimensions, 10).cast("bigint"), index)
            )
        return sum_columns(dilated_coords)

    return struct(
        interleave_bits(bits_per_axis).alias("coarse"), interleave_bits(0).alias("fine")
    )


def _cell_columns(axes: Sequence[str]) -> list[str]:
    return [f"cell_{axis}" for axis in axes]


def _assign_grid_cell(
    targets: DataFrame, axes: Sequence[str], cell_size: Column
) -> DataFrame:
    cells = {f"cell_{axis}": floor(col(axis) / cell_size) for axis in axes}
    return targets.withColumns(cells).withColumnsRenamed(
        {axis: f"target_{axis}" for axis in axes}
    )


def _explode_to_nearby_cells(
    probes: DataFrame, axes: Sequence[str], cell_size: Column, radius: Column
) -> DataFrame:
    padded_radius = radius * _RADIUS_PADDING_FACTOR
    for axis in axes:
        cell_range = sequence(
            floor((col(axis) - padded_radius) / cell_size),
            floor((col(axis) + padded_radius) / cell_size),
        )
        probes = probes.withColumn(f"cell_{axis}", explode(cell_range))

    def clamp_to_cell(axis: str) -> Column:
        lower_bound = col(f"cell_{axis}") * cell_size
        return least(greatest(col(axis), lower_bound), lower_bound + cell_size)

    return probes.filter(_distance(axes, clamp_to_cell) <= padded_radius)


def _distance(axes: Sequence[str], get_other_coord: Callable[[str], Column]) -> Column:
    return sqrt(sum_columns((col(axis) - get_other_coord(axis)) ** 2 for axis in axes))
