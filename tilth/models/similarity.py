"""Climate similarity between sites: nearest-neighbour analogues and k-means climate zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tilth.functions.numbers import sum_columns, has_variation
from tilth.operators.neighbours import nearest_neighbours
from tilth.operators.projection import with_series_statistics
from tilth.operators.readings import read_readings
from tilth.workspace import materialise

PROFILE_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "direct_radiation",
)
Z_SCORE_COLUMNS = tuple(f"{name}_score" for name in PROFILE_VARIABLES)
MAX_STARTS = 8


def build_climate_profiles(readings: DataFrame) -> DataFrame:
    """Compute each site's means of ``PROFILE_VARIABLES`` and their z-scores across all sites."""
    means = materialise(
        readings.groupBy("site_id")
        .agg(*[avg(name).alias(name) for name in PROFILE_VARIABLES])
        .dropna()
    )
    scaling_stats = {
        z_col: struct(
            avg(name).alias("mean"),
            when(has_variation(name), stddev_pop(name)).alias("deviation"),
        )
        for name, z_col in zip(PROFILE_VARIABLES, Z_SCORE_COLUMNS)
    }
    z_scores = {
        z_col: coalesce(
            (col(name) - col(f"{z_col}.mean")) / col(f"{z_col}.deviation"), lit(0.0)
        )
        for name, z_col in zip(PROFILE_VARIABLES, Z_SCORE_COLUMNS)
    }
    # The z-scores are join keys downstream, so they must be bit-identical on every read.
    return materialise(
        with_series_statistics(means, (), **scaling_stats).withColumns(z_scores)
    )


def find_analogues(readings: DataFrame, k: int = 5) -> DataFrame:
    """Find each site's exact ``k`` nearest neighbours by standardised climate profile."""
    neighbours = nearest_neighbours(
        build_climate_profiles(readings), "site_id", Z_SCORE_COLUMNS, k
    )
    return neighbours.withColumnRenamed("neighbour_id", "analogue_id")


def cluster_into_zones(
    readings: DataFrame, num_zones: int = 5, max_unexplained: float = 0.5
) -> DataFrame:
    """Return each site's profile and k-means ``zone``, with zones numbered from coolest to warmest.

    Raises if no clustering is found whose within-zone fraction of the variance is at most ``max_unexplained``.
    """
    profiles = build_climate_profiles(readings)
    centroids = [
        list(row)
        for row in profiles.select(*Z_SCORE_COLUMNS)
        .distinct()
        .limit(num_zones + 1)
        .collect()
    ]
    if len(centroids) > num_zones:
        centroids = _fit_centroids(profiles, num_zones, max_unexplained)
    clustered = profiles.withColumn("cluster", _nearest_centroid(sorted(centroids)))
    cluster_temps = clustered.groupBy("cluster").agg(
        avg("temperature_2m").alias("warmth")
    )
    clusters_by_temp = cluster_temps.agg(
        sort_array(collect_list(struct("warmth", "cluster")))["cluster"]
    ).scalar()
    zone = array_position(clusters_by_temp, col("cluster")).cast("int")
    return clustered.select("site_id", *PROFILE_VARIABLES, zone.alias("zone"))


def climate_analogue_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five closest climate analogues, so that crop knowledge can be transferred between them."""
    return find_analogues(read_readings(spark, data_dir, *PROFILE_VARIABLES))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sites into five agro-climatic zones by their recorded weather."""
    return cluster_into_zones(read_readings(spark, data_dir, *PROFILE_VARIABLES))


def _fit_centroids(
    profiles: DataFrame, num_zones: int, max_unexplained: float
) -> list[list[float]]:
    """Run k-means with new seeds until no cluster is empty and the unexplained variance is within the limit."""
    vectors = VectorAssembler(
        inputCols=list(Z_SCORE_COLUMNS), outputCol="features"
    ).transform(profiles)
    total_sum_squares = profiles.agg(
        F.sum(sum_columns(col(z_col) ** 2 for z_col in Z_SCORE_COLUMNS))
    ).first()[0]
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=num_zones, seed=attempt, initSteps=2 + attempt, maxIter=300, tol=1e-3
        ).fit(vectors)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_zones
            and model.summary.trainingCost <= max_unexplained * total_sum_squares
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"{MAX_STARTS} starts found no {num_zones} zones that leave at most {max_unexplained:.0%} of the variance"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    squared_distances = [
        sum_columns(
            (col(z_col) - value) ** 2 for z_col, value in zip(Z_SCORE_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    distance_array = array(*squared_distances).cast("array<double>")
    return array_position(distance_array, array_min(distance_array))
