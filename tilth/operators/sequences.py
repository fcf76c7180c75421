"""Time-series operators, partitioned into blocks of days so that no task processes an entire series."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from tilth.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_bucket,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from tilth.operators.lookups import join_salted, salt_skewed_keys
from tilth.operators.projection import with_columns_evaluated_once
from tilth.sizing import spread

BLOCK_DAYS = 64


def assign_overlapping_blocks(
    df: DataFrame,
    hours_back: int = 0,
    hours_ahead: int = 0,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Assign each row a ``block`` and replicate it to neighbouring blocks whose windows need it.

    A window partitioned by site and block then covers the requested lookback and lookahead from
    ``second``. Filter on ``at_home`` afterwards to keep each input row exactly once.
    """
    first_block, own_block, last_block = (
        _block_id_sql(block_days, offset) for offset in (-hours_ahead, 0, hours_back)
    )
    replicated_df = df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return replicated_df.selectExpr("*", f"block = {own_block} AS at_home")


def with_adjacent_hours(readings_df: DataFrame, value_col: str) -> DataFrame:
    """Add the site's ``value_col`` from exactly one hour earlier and later as ``before`` and ``after``.

    Readings a whole number of hours apart share the same ``past_hour`` offset. Partitioning by it
    makes the reading one hour away the adjacent row, even if the site has sub-hourly readings.
    """

    def get_adjacent_value(offset_function: str) -> Column:
        over_clause = "OVER (PARTITION BY site_id, block, past_hour ORDER BY second)"
        return expr(
            f"IF(abs({offset_function}(second) {over_clause} - second) = {SECONDS_PER_HOUR}, {offset_function}({value_col}) {over_clause}, NULL)"
        )

    return (
        spread(
            assign_overlapping_blocks(readings_df, hours_back=1, hours_ahead=1),
            "site_id",
            "block",
        )
        .selectExpr("*", f"pmod(second, {SECONDS_PER_HOUR}) AS past_hour")
        .withColumns(
            {"before": get_adjacent_value("lag"), "after": get_adjacent_value("lead")}
        )
        .filter("at_home")
        .drop("block", "at_home")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_hours: int,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    constant: Sequence[str] = (),
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Group each key's rows into maximal runs (gaps and islands). ``second`` must be unique per key.

    A run continues while the next row is at most ``max_gap_hours`` later and has the same values in the
    ``constant`` columns. Returns the keys, the constant columns, ``start`` and ``end`` in epoch seconds,
    ``length``, the ``measures``, and ``start_time`` and ``end_time``. ``measures`` maps each column to an
    aggregate function, such as sum or max, that can also merge its own partial results.

    Runs are computed within each block first, so only one row per partial run is merged across blocks.
    """
    agg_functions = {"start": F.min, "end": F.max, "length": F.sum, **(measures or {})}
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_functions.items()]

    def merge_adjacent_runs(
        partial_runs_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window_sql = f"PARTITION BY {', '.join(partition_cols)} ORDER BY start"
        same_run_conditions = [
            f"start <= lag(`end`) OVER ({window_sql}) + {max_gap_hours * SECONDS_PER_HOUR}"
        ]
        same_run_conditions += [
            f"{name} <=> lag({name}) OVER ({window_sql})" for name in constant
        ]
        return (
            partial_runs_df.selectExpr(
                "*", f"IF({' AND '.join(same_run_conditions)}, 0, 1) AS opens"
            )
            .selectExpr(
                "*", f"sum(opens) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS run"
            )
            .groupBy(*partition_cols, "run", *constant)
            .agg(*agg_exprs)
            .drop("run")
        )

    block_sql = _block_id_sql(block_days)
    single_row_runs_df = df.selectExpr(
        "*",
        "second AS start",
        "second AS `end`",
        "1 AS length",
        f"{block_sql} AS block",
    )
    runs_df = merge_adjacent_runs(
        merge_adjacent_runs(single_row_runs_df, [*keys, "block"]), keys
    )
    return runs_df.withColumns(
        {
            "start_time": epoch_to_timestamp("start"),
            "end_time": epoch_to_timestamp("end"),
        }
    )


def consecutive_days_group_id(*keys: str) -> Column:
    """Return a group ID for each run of consecutive dates within a key. Dates must be unique per key."""
    return unix_date("date") - row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )


def calendar_window(start_offset: int, end_offset: int, *keys: str):
    """Return a per-key range window from ``start_offset`` to ``end_offset`` days after each row's ``date``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def join_periods(
    periods_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    block_days: int = 32,
) -> DataFrame:
    """Left join each period to the daily rows with the same key and a ``date`` from ``start_col`` to ``end_col``.

    Joining on key and date block limits comparisons to nearby days, and skewed blocks are salted.
    A block with no matching days yields one row with a null ``date``. The join fans out, so a shuffle
    is forced: a broadcast join would limit parallelism to the few input splits of ``periods_df``.
    """
    block_ids = sequence(
        date_bucket(start_col, block_days), date_bucket(end_col, block_days)
    )
    period_blocks_df, daily_df = salt_skewed_keys(
        periods_df.withColumn("block", explode(block_ids)),
        daily_df.withColumn("block", date_bucket("date", block_days)),
        [*keys, "block"],
        spread_by=xxhash64(*periods_df.columns),
    )
    key_aliases = {name: f"day_{name}" for name in (*keys, "block", "key_share")}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    in_period = col("date").between(col(start_col), col(end_col))
    joined_df = period_blocks_df.join(
        daily_df.withColumnsRenamed(key_aliases).hint("merge"),
        [*key_conditions, in_period],
        "left",
    )
    return joined_df.drop("block", "key_share", *key_aliases.values())


def with_period_days(
    periods_df: DataFrame,
    daily_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    spread_by: str,
    block_days: int = 128,
) -> DataFrame:
    """Add ``days``, an array of the key's daily rows from ``start_col`` to ``end_col``, sorted by ``date``.

    Periods with the same start and end blocks filter a shared array, which avoids shuffling one row
    per period and day. The array is null or empty if no days match.
    """
    span_keys = [*keys, "first_block", "last_block"]
    bucketed_periods_df = periods_df.withColumns(
        {
            "first_block": date_bucket(start_col, block_days),
            "last_block": date_bucket(end_col, block_days),
        }
    )
    day_struct = struct(
        "date", *[name for name in daily_df.columns if name not in (*keys, "date")]
    )
    blocks_df = daily_df.groupBy(
        *keys, date_bucket("date", block_days).alias("block")
    ).agg(collect_list(day_struct).alias("days"))
    span_days_df = (
        bucketed_periods_df.select(span_keys)
        .distinct()
        .withColumn("block", explode(sequence("first_block", "last_block")))
        .join(blocks_df, [*keys, "block"])
        .groupBy(span_keys)
        .agg(sort_array(flatten(collect_list("days"))).alias("days"))
    )
    period_days = F.filter(
        "days", lambda day: day["date"].between(col(start_col), col(end_col))
    )
    joined_df = join_salted(
        bucketed_periods_df, span_days_df, span_keys, spread_by, "left"
    )
    return with_columns_evaluated_once(joined_df, days=period_days).drop(
        "first_block", "last_block"
    )


def with_next_event(
    probes_df: DataFrame, events_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``next_event``, the key's earliest event time at or after each probe row (a forward as-of join).

    Distinct probe and event timestamps are unioned and sorted in hourly buckets to avoid a range join.
    A timestamp with no next event in its own hour falls back to the first event in a later hour.
    """
    join_keys = [*keys, time_col]
    timeline_df = (
        probes_df.select(join_keys)
        .unionByName(
            events_df.select(*join_keys, col(time_col).alias("event")),
            allowMissingColumns=True,
        )
        .groupBy(join_keys)
        .agg(F.min("event").alias("event"))
        .withColumn("hour", floor(to_epoch_seconds(time_col) / SECONDS_PER_HOUR))
    )
    later_hours_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_events_df = (
        timeline_df.groupBy(*keys, "hour")
        .agg(F.min("event").alias("event"))
        .select(
            *keys,
            "hour",
            F.min("event").over(later_hours_window).alias("in_later_hour"),
        )
    )
    rest_of_hour_window = Window.partitionBy(*keys, "hour").orderBy(desc(time_col))
    next_events_df = (
        timeline_df.withColumn("in_same_hour", F.min("event").over(rest_of_hour_window))
        .join(later_events_df, [*keys, "hour"])
        .select(
            *join_keys, coalesce("in_same_hour", "in_later_hour").alias("next_event")
        )
    )
    return probes_df.join(next_events_df, join_keys).select(
        *probes_df.columns, "next_event"
    )


def _block_id_sql(block_days: int, offset_hours: int = 0) -> str:
    """Return SQL for the ID of the block containing ``second`` shifted by ``offset_hours``."""
    return f"floor((second + {offset_hours * SECONDS_PER_HOUR}) / {block_days * SECONDS_PER_DAY})"
