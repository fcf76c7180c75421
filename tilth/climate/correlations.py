"""Per-site correlations between daily weather features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, when

from tilth.functions.numbers import correlation, has_variation
from tilth.operators.readings import read_daily_summaries

FEATURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
    "sunshine_duration",
    "direct_radiation",
)


def correlate_features(
    daily_summaries: DataFrame, features: Sequence[str] = FEATURES, min_days: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair per site, using days where both are non-null."""
    feature_pairs = [
        expr(
            f"struct('{a}' AS variable_a, '{b}' AS variable_b,"
            f" IF({b} IS NULL, NULL, {a}) AS a, IF({a} IS NULL, NULL, {b}) AS b)"
        )
        for a, b in combinations(sorted(features), 2)
    ]
    is_defined = (count("a") >= min_days) & has_variation("a") & has_variation("b")
    # Repartition by site before exploding, so each row is shuffled once rather than once per feature pair.
    return (
        daily_summaries.repartition("site_id")
        .select("site_id", inline(array(*feature_pairs)))
        .groupBy("site_id", "variable_a", "variable_b")
        .agg(
            count("a").alias("days"),
            when(is_defined, correlation("a", "b")).alias("correlation"),
        )
    )


def variable_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site correlations between daily temperature, humidity, wind, rain and solar features."""
    return correlate_features(read_daily_summaries(spark, data_dir, *FEATURES))
