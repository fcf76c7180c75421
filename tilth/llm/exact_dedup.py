"""Exact deduplication using collision-free block ids instead of hashes (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id.
Adjacent ids are then paired and each pair is assigned an id in the same way, halving the number of
ids per text at each level. Once a single id remains, it forms the text's content id together with
the level. Two texts share a content id only if they are byte-for-byte identical.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    dense_rank,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tilth.llm.arrays import split_bytes
from tilth.operators.lookups import join_salted
from tilth.workspace import Scratch, materialise

BLOCK_BYTES = 4096
NAME_BUCKETS = 2**24


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, treating null as an empty string."""
    # Most runs are already a single space and need no change, so the pattern skips them.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " "
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    carry: Mapping[str, Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group exact duplicates and return each row's ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` flag.

    Texts are compared after ``collapse_whitespace``, so null and empty texts form one group. The row
    with the smallest id (``keep_id``) is kept. Repeated rows are all counted and returned, but only one
    is marked as kept. ``carry`` defines extra output columns, which may reference the normalised text
    as ``squeezed``. Rows with a null id and all other columns are dropped. Empty input gives an empty result.
    """
    carry = dict(carry or {})
    normalised_df = docs_df.filter(col("doc_id").isNotNull()).withColumn(
        "squeezed", collapse_whitespace("text")
    )
    metadata = struct("doc_id", *(column.alias(name) for name, column in carry.items()))
    content_df = normalised_df.select(
        metadata.alias("about"), col("squeezed").cast("binary").alias("content")
    )
    with Scratch(docs_df.sparkSession) as scratch:
        content_ids_df = assign_content_ids(content_df, scratch, block_bytes)
        group_keys = ["level", "name"]
        agg_exprs = F.min(struct("about.doc_id", "row")).alias("first"), count(
            "*"
        ).alias("group_size")
        groups_df = join_salted(
            content_ids_df,
            content_ids_df.groupBy(group_keys).agg(*agg_exprs),
            group_keys,
            "row",
        )
        keep_id = col("first.doc_id").alias("keep_id")
        is_kept = (col("first.row") == col("row")).alias("kept")
        return materialise(
            groups_df.select(
                "about.doc_id",
                keep_id,
                "group_size",
                is_kept,
                *(f"about.{name}" for name in carry),
            )
        )


def assign_content_ids(
    content_df: DataFrame, scratch: Scratch, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a content id (``level``, ``name``), ``about`` metadata and unique ``row`` id for each binary ``content``."""
    num_blocks = greatest(ceil(length("content") / block_bytes), lit(1)).cast("int")
    parts = content_df.withColumns(
        {"row": monotonically_increasing_id(), "parts": num_blocks}
    )
    parts = parts.select(
        "row",
        "about",
        "parts",
        posexplode(split_bytes("content", block_bytes)).alias("place", "key"),
    )
    parts = parts.withColumn("about", when(col("place") == 0, col("about")))
    level_results = []
    while True:
        ids_df = _assign_key_ids(parts, scratch)
        level_results.append(
            ids_df.filter("parts = 1").select(
                "row", "about", lit(len(level_results)).alias("level"), "name"
            )
        )
        if ids_df.filter("parts > 1").isEmpty():
            return reduce(DataFrame.unionByName, level_results)
        parts = _pair_adjacent_ids(ids_df.filter("parts > 1"))


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids in a text into one key. An unpaired trailing id becomes its own key."""
    left_id, right_id = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return ids_df.groupBy("row", shiftright("place", 1).alias("place")).agg(
        any_value("about", True).alias("about"),
        shiftright(F.max("parts") + 1, 1).alias("parts"),
        concat_ws(",", left_id, right_id).cast("binary").alias("key"),
    )


def _assign_key_ids(parts: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace ``key`` with an integer id (``name``) derived from its hash bucket and dense rank within it.

    The hash only selects the bucket, so ids depend solely on the set of keys. Keys are sorted and
    deduplicated within each partition before the shuffle to avoid skew: a block shared by many texts
    is shuffled once per partition rather than once per occurrence.
    """
    sorted_df = parts.sortWithinPartitions("key").withColumn("run", lit(0).cast("long"))
    runs_df = scratch.store(
        sorted_df.mapInArrow(_number_runs, sorted_df.schema.toNullable())
    )
    keys_df = runs_df.filter(col("key").isNotNull()).withColumn(
        "bucket", pmod(xxhash64("key"), lit(NAME_BUCKETS))
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("key")).cast("long")
    key_ids_df = keys_df.select(
        "run", (rank * NAME_BUCKETS + col("bucket")).alias("name")
    )
    return scratch.store(
        runs_df.drop("key").join(key_ids_df.hint("merge"), "run").drop("run")
    )


def _number_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal keys in a sorted partition, keeping the key only on the run's first row."""
    last_run_id = TaskContext.get().partitionId() << 36
    last_key = None
    for batch in batches:
        keys = batch["key"]
        is_run_start = np.append(
            keys[0].as_py() != last_key,
            pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False),
        )
        run_ids = last_run_id + np.cumsum(is_run_start)
        updated_cols = {"key": pc.if_else(is_run_start, keys, None), "run": run_ids}
        yield pa.record_batch(
            {name: updated_cols.get(name, batch[name]) for name in batch.schema.names}
        )
        last_run_id = run_ids[-1]
        last_key = keys[-1].as_py()
