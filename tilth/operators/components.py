"""Connected components by star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tilth.operators.lookups import join_salted
from tilth.workspace import Scratch, materialise


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots have no row of their own. Each iteration roughly halves path lengths and uses only aggregations
    and joins, so neither a large component nor a high-degree node has to fit in one task.
    """
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    # A checkpoint would propagate Spark's size estimate, which squares every iteration; a table reports its actual size.
    with Scratch(input_edges.sparkSession) as scratch:
        edges = scratch.store(edges.filter("node != root").distinct())
        while not _is_star_forest(edges):
            edges = scratch.store(_small_star(_large_star(edges)))
        return materialise(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = join_salted(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "node", "left"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(child.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter("hangs AND edges > 1").isEmpty()
