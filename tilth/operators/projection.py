"""Projections that the optimiser should not inline or reorder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, explode, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating expensive expressions such as parsers only once per row.

    Predicate pushdown copies a projected expression into the filter, so it runs twice per row. A filter
    on a generator's output cannot be pushed below it, so each value is exploded from a single-element array.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def with_series_statistics(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-series aggregates to every row. Without keys, all rows form one series.

    With keys, each window partition must be bounded in size, as a site's daily rows are. Without keys, ``df`` is
    scanned twice, for a scalar subquery and for the rows themselves, so it should be stored or materialised.
    """
    if keys:
        series_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(series_window) for name, expr in aggregates.items()}
        )
    global_stats = df.agg(
        struct(*[expr.alias(name) for name, expr in aggregates.items()])
    ).scalar()
    return df.withColumn("overall", global_stats).select(*df.columns, "overall.*")
