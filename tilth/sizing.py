"""Partition sizing that scales task count, rather than task size, with the input.

Spark sizes tasks by compressed bytes. A staged row takes about 12 bytes in Parquet but 600 in a sort,
so a default-sized task would hold gigabytes of data and spill most of it.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Target on-disk bytes per task: about 300,000 staged rows.
TASK_BYTES = 4 * 2**20
# Ratio of a row's shuffle size to its Parquet size.
SHUFFLE_GROWTH = 4
# Above this count, scheduling overhead outweighs the spill cost of larger tasks.
MAX_TASKS = 20_000

_UNKNOWN_BYTES = 2**63 - 1
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df`` from plan statistics. Non-file sources count as zero."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(str(relation.computeStats().sizeInBytes())) for relation in relations]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition hourly rows by ``keys``, with one partition per ``TASK_BYTES`` of source files.

    Spark chooses the partition count if that would leave cores idle or ``df`` has no source files.
    """
    spark = df.sparkSession
    num_tasks = _task_count(input_bytes(df))
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > default_tasks
        else df.repartition(*keys)
    )


@contextmanager
def small_tasks(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Temporarily size all scan and shuffle partitions for ``stored_bytes`` of full-width staged rows.

    Session settings that already produce smaller tasks are kept. A scan cannot split a Parquet row group.
    """
    split_bytes = max(TASK_BYTES, stored_bytes // MAX_TASKS)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_bytes * SHUFFLE_GROWTH,
    }
    overrides = {
        key: size
        for key, size in size_limits.items()
        if size < _get_configured_bytes(spark, key)
    }
    num_tasks = _task_count(stored_bytes)
    if num_tasks > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = num_tasks
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _task_count(stored_bytes: int) -> int:
    return min(math.ceil(stored_bytes / TASK_BYTES), MAX_TASKS)


def _get_configured_bytes(spark: SparkSession, key: str) -> float:
    size_string = spark.conf.get(key, None)
    return (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            size_string
        )
        if size_string
        else math.inf
    )
