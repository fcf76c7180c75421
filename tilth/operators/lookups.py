"""Joins and filters for skewed keys, where a single value may account for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_ROWS = 100_000
NUM_SALTS = 256
ROWS_PER_SALT = 256
MAX_LISTED_VALUES = 10_000
SIEVE_WORDS = 2**19


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a lookup of fixed-width columns on ``key``, broadcasting it if its row count is small.

    Otherwise, shuffling on a low-cardinality key would concentrate the work in a few tasks, so
    ``df`` is salted by ``spread_by`` and the lookup is replicated for every salt.
    """
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return df.join(broadcast(lookup), key, how)
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated_lookup, [key, "salt"], how).drop("salt")


def salt_skewed_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with a salt column, ``key_share``, that splits the hot keys of ``df`` evenly.

    Keys are counted first, and only the rows of ``table`` with a hot key are replicated. The target rows per salt
    is at least the total row count divided by ``MAX_BROADCAST_ROWS``, so the hot keys always fit in a broadcast.
    """
    key_counts = df.groupBy(xxhash64(*keys).alias("busy_key")).count()
    rows_per_salt = greatest(
        key_counts.agg(F.sum("count")).scalar() / MAX_BROADCAST_ROWS, lit(ROWS_PER_SALT)
    )
    hot_keys = key_counts.select(
        "busy_key", ceil(col("count") / rows_per_salt).alias("key_shares")
    ).filter("key_shares > 1")
    num_salts = coalesce("key_shares", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn("busy_key", xxhash64(*keys)).join(
            broadcast(hot_keys), "busy_key", "left"
        )
        return joined.withColumn("key_share", salt).drop("busy_key", "key_shares")

    # Equal keys produce the same hash only if their types match.
    table = table.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    row_salt = pmod(xxhash64(spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(df, row_salt), add_salt(table, all_salts)


def join_salted(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    max_broadcast_rows: int = 0,
) -> DataFrame:
    """Inner or left join, salting the hot keys of ``df`` to spread them across tasks. Scans its keys twice.

    If ``max_broadcast_rows`` is set, ``table`` is counted first and, if it fits, broadcast to avoid shuffling ``df``.
    """
    if (
        max_broadcast_rows
        and table.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    ):
        return df.join(broadcast(table), list(keys), how)
    df, table = salt_skewed_keys(df, table, keys, spread_by)
    return df.join(table.hint("merge"), [*keys, "key_share"], how).drop("key_share")


def split_by_possible_match(
    df: DataFrame, other_df: DataFrame, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on the SQL expressions in ``values`` and rows that cannot.

    Avoids shuffling ``df`` by broadcasting a single-hash Bloom filter of ``other_df``, at most ``SIEVE_WORDS`` 64-bit
    words long. False positives increase as more bits are set. The expressions must have the same types on both sides.
    """
    hash_expr = f"xxhash64({', '.join(values)})"
    word_index = f"pmod(shiftright({hash_expr}, 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bloom_filter = other_df.groupBy(expr(f"{word_index} AS sieve_word")).agg(
        expr(f"bit_or({bit_mask}) AS sieve_bits")
    )
    joined = df.join(
        broadcast(bloom_filter), expr(f"{word_index} = sieve_word"), "left"
    )
    might_match = expr(f"(coalesce(sieve_bits, 0) & {bit_mask}) != 0")
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def prefilter_by_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``wanted``, using a pushdown predicate that can skip files and pages.

    The columns of ``wanted`` must be non-null integers, ordered from coarsest to finest. The predicate has IN lists
    for the longest prefix of those columns with at most ``MAX_LISTED_VALUES`` distinct combinations.
    """
    while wanted.columns:
        distinct_keys = wanted.distinct().limit(MAX_LISTED_VALUES + 1).collect()
        if len(distinct_keys) <= MAX_LISTED_VALUES:
            predicates = [
                f"{name} IN ({', '.join(map(str, set(values)))})"
                for name, values in zip(wanted.columns, zip(*distinct_keys))
            ]
            return df.filter(" AND ".join(predicates) or "false")
        wanted = wanted.drop(wanted.columns[-1])
    return df
