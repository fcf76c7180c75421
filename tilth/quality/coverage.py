"""Coverage checks that measure staging completeness and find missing data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    dayofyear,
    explode,
    expr,
    get,
    getbit,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    least,
    lit,
    make_date,
    sequence,
    shiftleft,
    unix_date,
    when,
    xxhash64,
)

from tilth.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_bits,
    epoch_to_timestamp,
)
from tilth.operators.readings import (
    DAY_KEY,
    parse_valid_date_rows,
    parse_valid_time_rows,
)
from tilth.operators.sites import with_district
from tilth.sources.tables import read_daily, read_hourly, read_sites

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def build_hour_bitmaps(hourly: DataFrame) -> DataFrame:
    """Build an ``hour_bits`` bitmap per site and date, with a bit set for each hour that has a row.

    Partial aggregation collapses duplicates and hours, so only one integer per day is shuffled.
    """
    return (
        parse_valid_time_rows(hourly)
        .groupBy(DAY_KEY)
        .agg(hour_bits().alias("hour_bits"))
    )


def build_refetch_manifest(sites: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return one request per site and expected year, marked as missing, partial or complete."""
    present_hours = (
        build_hour_bitmaps(hourly)
        .groupBy("site_id", F.year("date").alias("year"))
        .agg(F.sum(bit_count("hour_bits")).alias("present_hours"))
    )
    end_date = make_date("year", lit(12), lit(31))
    requests = (
        _filter_valid_year_ranges(sites)
        .select("site_id", explode(sequence("first_year", "last_year")).alias("year"))
        .withColumns(
            {
                "start_date": _year_start(col("year")),
                "end_date": end_date,
                "expected_hours": (dayofyear(end_date) * HOURS_PER_DAY).cast("bigint"),
            }
        )
    )
    status = (
        when(col("present_hours") == 0, "missing")
        .when(col("present_hours") == col("expected_hours"), "complete")
        .otherwise("partial")
    )
    return (
        requests.join(present_hours, ["site_id", "year"], "left")
        .fillna(0, "present_hours")
        .withColumn("status", status)
    )


def find_gaps(sites: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return every contiguous interval of missing hours within each site's expected years."""
    expected_ranges = _filter_valid_year_ranges(sites).select(
        "site_id",
        _to_epoch_hour(_year_start(col("first_year"))).alias("wanted_from"),
        _to_epoch_hour(_year_start(col("last_year") + 1)).alias("wanted_until"),
    )
    covered_intervals = (
        _find_covered_intervals(build_hour_bitmaps(hourly))
        .join(expected_ranges, "site_id")
        .filter("present_from >= wanted_from AND present_from < wanted_until")
        # An empty sentinel interval closes the trailing gap, including the single gap of a site with no data.
        .unionByName(
            expected_ranges.withColumns(
                dict.fromkeys(("present_from", "present_until"), col("wanted_until"))
            )
        )
    )
    window = Window.partitionBy("site_id").orderBy("present_from")
    return (
        covered_intervals.withColumn(
            "missing_from", coalesce(lag("present_until").over(window), "wanted_from")
        )
        .filter("missing_from < present_from")
        .select(
            "site_id",
            epoch_to_timestamp(col("missing_from") * SECONDS_PER_HOUR).alias(
                "gap_start"
            ),
            epoch_to_timestamp((col("present_from") - 1) * SECONDS_PER_HOUR).alias(
                "gap_end"
            ),
            (col("present_from") - col("missing_from")).alias("missing_hours"),
        )
    )


def reconcile_staging(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the site-days whose load counts differ between the hourly and daily staging tables."""
    # Times that share a minute differ in their hour, so one hour bitmap per minute counts distinct times.
    hourly_loads = (
        parse_valid_time_rows(hourly)
        .groupBy(
            *DAY_KEY,
            col("ingested_at").alias("hourly_load"),
            expr("pmod(second DIV 60, 60) AS minute")
        )
        .agg(hour_bits().alias("hour_bits"))
    )
    daily_loads = parse_valid_date_rows(daily).select(
        *DAY_KEY, col("ingested_at").alias("daily_load")
    )
    grouping_columns = ["hourly_load", "daily_load", "minute"]
    problem = (
        when(col("hourly_loads") == 0, "no_hourly")
        .when(col("daily_loads") == 0, "no_daily")
        .otherwise("unequal_loads")
    )
    return (
        hourly_loads.unionByName(daily_loads, allowMissingColumns=True)
        .groupingSets(
            [[*DAY_KEY, column] for column in grouping_columns],
            *DAY_KEY,
            *grouping_columns
        )
        .agg(bit_or("hour_bits").alias("hour_bits"))
        .groupBy(DAY_KEY)
        .agg(
            count("hourly_load").alias("hourly_loads"),
            count("daily_load").alias("daily_loads"),
            F.sum(
                when(col("minute").isNotNull(), bit_count("hour_bits")).otherwise(0)
            ).alias("hourly_times"),
        )
        .filter("hourly_loads != daily_loads")
        .select(
            *DAY_KEY,
            problem.alias("problem"),
            "hourly_loads",
            "daily_loads",
            "hourly_times"
        )
    )


def estimate_distinct_readings(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Count staged rows and estimate distinct site-hours with HyperLogLog, by district and year.

    Site-years are disjoint, so their estimates can be summed. Their errors are independent,
    which reduces the relative error of the totals.
    """
    sketch = hll_sketch_agg(xxhash64("site_id", "second"), SKETCH_BITS)
    site_years = (
        parse_valid_time_rows(hourly)
        .groupBy("site_id", F.year("date").alias("year"))
        .agg(
            count("*").alias("staged_rows"),
            hll_sketch_estimate(sketch).alias("estimate"),
        )
    )
    levels = lit(["district_year", "district", "year", "all"])
    return (
        with_district(site_years, sites)
        .cube("district_id", "year")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            F.sum("staged_rows").alias("staged_rows"),
            F.sum(least("estimate", "staged_rows")).alias("distinct_readings"),
        )
        .select("level", "district_id", "year", "staged_rows", "distinct_readings")
    )


def refetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly requests each site needs and how many of their hours are staged."""
    return build_refetch_manifest(
        read_sites(spark, data_dir), read_hourly(spark, data_dir)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the intervals of expected hours that are missing from staging."""
    return find_gaps(read_sites(spark, data_dir), read_hourly(spark, data_dir))


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the site-days for which a load reached only one of the two staging tables."""
    return reconcile_staging(read_hourly(spark, data_dir), read_daily(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplication in staging by district and year, using approximate distinct counts."""
    return estimate_distinct_readings(
        read_hourly(spark, data_dir), read_sites(spark, data_dir)
    )


def _filter_valid_year_ranges(sites: DataFrame) -> DataFrame:
    return sites.filter("first_year <= last_year")


def _year_start(year: Column) -> Column:
    return make_date(year, lit(1), lit(1))


def _to_epoch_hour(date: Column) -> Column:
    return unix_date(date).cast("bigint") * HOURS_PER_DAY


def _find_covered_intervals(daily_bitmaps: DataFrame) -> DataFrame:
    """Convert each day's runs of set bits to half-open epoch-hour intervals ``[present_from, present_until)``."""

    def get_set_bit_positions(bitmap: Column) -> Column:
        positions = F.filter(
            sequence(lit(0), lit(HOURS_PER_DAY)), lambda hour: getbit(bitmap, hour) == 1
        )
        # Fast path: nearly every day has a single run, so only one bit is set and no scan is needed.
        return when(bit_count(bitmap) == 1, array(bit_count(bitmap - 1))).otherwise(
            positions
        )

    current = col("hour_bits")
    previous = shiftleft("hour_bits", 1)
    run_starts = current.bitwiseAND(bitwise_not(previous))
    run_ends = previous.bitwiseAND(bitwise_not(current))
    day_start_hour = _to_epoch_hour(col("date"))
    return (
        daily_bitmaps.withColumns(
            {
                "rise": get_set_bit_positions(run_starts),
                "fall": get_set_bit_positions(run_ends),
            }
        )
        .select("site_id", "date", inline(arrays_zip("rise", "fall")))
        .select(
            "site_id",
            (day_start_hour + col("rise")).alias("present_from"),
            (day_start_hour + col("fall")).alias("present_until"),
        )
    )
