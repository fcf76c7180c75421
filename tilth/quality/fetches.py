"""Quality checks for archive fetches: response validation, schema drift and failed requests."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    map_keys,
    sequence,
    struct,
    transform,
    when,
)

from tilth.functions.clock import month_index
from tilth.operators.sequences import with_next_event
from tilth.sources.responses import HTTP_OK, rejected_responses, validate, with_document
from tilth.sources.schemas import SECTIONS, Section
from tilth.sources.tables import read_responses
from tilth.sources.warehouse import Warehouse
from tilth.workspace import materialise, make_unique_path, run_concurrently

HTTP_RATE_LIMITED = 429
MAX_ATTEMPTS = 5


def triage_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate responses, quarantine the rejected ones, and publish and return the outcomes."""
    validated = materialise(validate(responses).drop("document"))
    outcomes = validated.select(
        "response_id", "site_id", "outcome", "year", "hourly_rows", "daily_rows"
    )
    published_outcomes, _ = run_concurrently(
        responses.sparkSession,
        partial(warehouse.publish, "outcomes", outcomes),
        partial(warehouse.overwrite, "quarantine", rejected_responses(validated)),
    )
    return published_outcomes


def find_schema_drift(responses: DataFrame) -> DataFrame:
    """Summarise ``unexpected``, ``absent`` and ``all_null`` variables with counts and first and last seen times."""
    # Parse each field as raw JSON text so that any field name and type is accepted.
    documents = with_document(
        responses, {section.name: "map<string, string>" for section in SECTIONS}
    )
    findings = flatten(
        array_compact(array(*[_schema_drift_findings(section) for section in SECTIONS]))
    )
    return (
        documents.select("site_id", "fetched_at", inline(findings))
        .groupBy("section", "variable", "finding")
        .agg(
            count("*").alias("responses"),
            count_distinct("site_id").alias("sites"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def find_failed_requests(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Find requests whose last attempt failed, and when a later successful response first covered their dates."""
    attempt = struct(
        "attempt",
        "response_id",
        "site_id",
        "start_date",
        "end_date",
        "fetched_at",
        "http_status",
    )
    status = col("http_status")
    failed_requests = materialise(
        responses.groupBy("request_id")
        .agg(
            F.max(attempt).alias("last"),
            count("*").alias("attempts"),
            count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
        )
        .select("request_id", "attempts", "rate_limited", "last.*")
        .filter(~status.eqNullSafe(HTTP_OK))
    )
    outcome = (
        when(status != HTTP_RATE_LIMITED, "refused")
        .when(col("attempt") >= max_attempts, "gave_up")
        .otherwise("pending")
    )
    return failed_requests.join(
        _find_recovery_times(failed_requests, responses.filter(status == HTTP_OK)),
        "request_id",
        "left",
    ).select(
        "request_id",
        "site_id",
        "start_date",
        "end_date",
        "attempts",
        "rate_limited",
        outcome.alias("outcome"),
        "recovered_at",
    )


def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each landed response can be loaded, and quarantine the rest with a rejection reason."""
    warehouse = Warehouse(spark, output_dir or make_unique_path(spark, "validation"))
    return triage_responses(read_responses(spark, data_dir), warehouse)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variables that the archive added, dropped or returned as all nulls."""
    return find_schema_drift(read_responses(spark, data_dir))


def failed_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests and whether a later fetch recovered their data."""
    return find_failed_requests(read_responses(spark, data_dir))


def _schema_drift_findings(section: Section) -> Column:
    """Return an array of a section's schema drift findings, or null if the section is missing."""
    fields = col(f"document.{section.name}")
    received = map_keys(fields)
    requested = lit(list(section.members))
    all_null_pattern = r"\A\[\s*+null\s*+(?:,\s*+null\s*+)*+\]\z"
    variables_by_finding = {
        "unexpected": array_except(received, requested),
        "absent": array_except(requested, received),
        "all_null": F.filter(
            requested, lambda name: fields[name].rlike(all_null_pattern)
        ),
    }

    def build_finding_structs(finding: str) -> Column:
        labels = lit(section.name).alias("section"), lit(finding).alias("finding")
        return transform(
            variables_by_finding[finding],
            lambda name: struct(name.alias("variable"), *labels),
        )

    return concat(*map(build_finding_structs, variables_by_finding))


def _find_recovery_times(
    failed_requests: DataFrame, successful_responses: DataFrame
) -> DataFrame:
    """Return the time of the first later successful response that covers each failed request's dates.

    A frequently fetched site has many responses but few distinct date ranges. Requests are therefore
    joined to the distinct ranges on site and month before looking up each range's next response.
    """
    range_keys = ["site_id", "first_day", "last_day"]
    responses = successful_responses.selectExpr(
        "site_id", "start_date AS first_day", "end_date AS last_day", "fetched_at"
    )

    def explode_months(start: Column | str, end: str) -> Column:
        return explode(sequence(month_index(start), month_index(end)))

    date_ranges = (
        responses.select(range_keys)
        .distinct()
        .withColumn("month", explode_months("first_day", "last_day"))
    )
    candidates = (
        failed_requests.withColumn(
            "month", explode_months(least("start_date", "end_date"), "start_date")
        )
        .join(date_ranges, ["site_id", "month"])
        .filter("first_day <= start_date AND end_date <= last_day")
        .select("request_id", *range_keys, "fetched_at")
    )
    recoveries = with_next_event(candidates, responses, range_keys, "fetched_at")
    return recoveries.groupBy("request_id").agg(
        F.min("next_event").alias("recovered_at")
    )
