"""Extract job: load landed responses into the yearly archive and staging, exactly once."""

import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tilth.plans.archive import YearArchive
from tilth.sources import files
from tilth.sources.responses import USABLE, rejected_responses, unpack, validate
from tilth.sources.schemas import DAILY, HOURLY, SECTIONS, Section
from tilth.sources.staging import ParquetStaging, Staging
from tilth.sources.tables import read_responses
from tilth.workspace import materialise, make_unique_path, run_concurrently

log = logging.getLogger(__name__)

WRITE_STEPS = ("archive", "hourly", "daily", "quarantine")


class BatchLedger:
    """Persistent record of each batch's claimed responses and completed write steps.

    A batch ID is a sequence number plus a random suffix, so IDs do not collide when two ledgers
    feed the same staging tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> str | None:
        """Return the latest batch ID, if any. Numbers are contiguous, so a binary search avoids a full listing."""

        def read_batch_id(batch_number: int) -> str:
            return files.read_text(
                self.spark, f"{self._progress_path(f'{batch_number:09d}')}/claimed"
            )

        upper_bound = 1
        while read_batch_id(upper_bound):
            upper_bound *= 2
        return (
            read_batch_id(
                bisect_left(
                    range(upper_bound), True, 1, key=lambda n: not read_batch_id(n)
                )
                - 1
            )
            or None
        )

    def claim(self, responses: DataFrame) -> str | None:
        """Open a batch for unclaimed responses and return its ID, or None if there are none.

        Response bodies are not read. The first batch is opened even if empty, because it creates the tables.
        """
        batch_number = int(_parse_batch_number(self.latest() or "0")) + 1
        batch = f"{batch_number:09d}-{uuid.uuid4().hex}"
        new_ids = responses.select("response_id")
        if batch_number > 1:
            # Ignore any claim with this number: it is left over from a run that failed before opening its batch.
            prior_claims = self._read(f"{self.folder}/claims").filter(
                col("number") < batch_number
            )
            new_ids = new_ids.join(
                prior_claims.filter(_response_id_range_filter(new_ids)),
                "response_id",
                "left_anti",
            )
        new_ids.write.mode("overwrite").parquet(self._claim_path(batch))
        if batch_number > 1 and self.claimed_by(batch).isEmpty():
            return None
        self.note(batch, "claimed")
        return batch

    def claimed_by(self, batch: str) -> DataFrame:
        """Return the response IDs claimed by a batch."""
        return self._read(self._claim_path(batch))

    def note(self, batch: str, step: str) -> None:
        """Mark a batch step as complete."""
        files.write_text(self.spark, f"{self._progress_path(batch)}/{step}", batch)

    def writes_due(self, batch: str) -> list[str]:
        """Return the batch's write steps that are not yet marked complete."""
        completed_steps = set(
            files.iter_visible_names(self.spark, self._progress_path(batch))
        )
        return [step for step in WRITE_STEPS if step not in completed_steps]

    def _progress_path(self, batch: str) -> str:
        return f"{self.folder}/progress/{_parse_batch_number(batch)}"

    def _claim_path(self, batch: str) -> str:
        return f"{self.folder}/claims/number={_parse_batch_number(batch)}"

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema("response_id bigint").parquet(path)


class ExtractPipeline:
    """Loads responses in batches. The archive, quarantine, ledger and default staging are stored under ``folder``.

    Each step in ``WRITE_STEPS`` is idempotent and is recorded in the ledger on completion, so the next
    run resumes an interrupted one and responses that are already loaded are skipped.
    A folder must always be used with the same ``sections``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        staging: Staging | None = None,
        sections: Sequence[Section] = SECTIONS,
    ):
        self.spark = spark
        self.sections = {section.name: section for section in sections}
        self.archive = YearArchive(spark, f"{folder}/archive", sections)
        self.staging = staging or ParquetStaging(spark, f"{folder}/staging")
        self.ledger = BatchLedger(spark, f"{folder}/ledger")
        self._quarantine = f"{folder}/quarantine"

    def run(self, responses: DataFrame, writes: Sequence[str] = WRITE_STEPS) -> Counter:
        """Load new responses and return their counts by outcome.

        Raises if a write fails. Any of ``WRITE_STEPS`` omitted from ``writes`` stays pending, as it would
        after a failure, and is executed first on the next run.
        """
        outcomes, last_batch = Counter(), self.ledger.latest()
        if last_batch and (pending_steps := self.ledger.writes_due(last_batch)):
            if (
                not self.ledger.claimed_by(last_batch)
                .join(responses, "response_id", "left_anti")
                .isEmpty()
            ):
                raise ValueError(
                    f"batch {last_batch} is unfinished, and some of its responses are no longer offered"
                )
            outcomes += self._load(
                last_batch, self._of_batch(responses, last_batch), pending_steps
            )
        if batch := self.ledger.claim(responses):
            # The first batch is the largest and claims every response, so skip the join on the response bodies.
            outcomes += self._load(
                batch,
                self._of_batch(responses, batch) if last_batch else responses,
                writes,
            )
        skipped = {
            outcome: count
            for outcome, count in sorted(outcomes.items())
            if outcome != USABLE
        }
        level = logging.WARNING if skipped else logging.INFO
        log.log(
            level,
            "loaded %d responses, skipped %d %s",
            outcomes[USABLE],
            sum(skipped.values()),
            skipped,
        )
        return outcomes

    def quarantined(self) -> DataFrame:
        """Return the rejected responses, unchanged, with their ``outcome`` and ``batch``."""
        return self.spark.read.parquet(self._quarantine)

    def _of_batch(self, responses: DataFrame, batch: str) -> DataFrame:
        """Return a batch's responses. The ID range filter is pushed down, so the scan skips old response bodies."""
        claimed_ids = self.ledger.claimed_by(batch)
        return responses.filter(_response_id_range_filter(claimed_ids)).join(
            claimed_ids, "response_id", "left_semi"
        )

    def _load(self, batch: str, responses: DataFrame, writes: Sequence[str]) -> Counter:
        validated = materialise(validate(responses))
        write_tasks = [partial(self._write, step, validated, batch) for step in writes]
        counts, *_ = run_concurrently(
            self.spark, validated.groupBy("outcome").count().collect, *write_tasks
        )
        return Counter(dict(counts))

    def _write(self, step: str, validated: DataFrame, batch: str) -> None:
        if step == "archive":
            self.archive.store(validated)
        elif step == "quarantine":
            rejected_responses(validated).write.mode("overwrite").parquet(
                f"{self._quarantine}/batch={batch}"
            )
        elif section := self.sections.get(step):
            self.staging.append(
                section.table, unpack(validated, section, "year"), batch
            )
        self.ledger.note(batch, step)


def compute_extract_totals(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Return staged response counts, row counts and total precipitation per site and year."""
    group_keys = ["site_id", "year", "response_id"]
    per_response = [
        hourly.groupBy(group_keys).agg(
            F.count("*").alias("hourly_rows"),
            F.sum("precipitation").alias("precipitation"),
        ),
        daily.groupBy(group_keys).agg(F.count("*").alias("daily_rows")),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), per_response)
        .fillna(0, ["hourly_rows", "daily_rows"])
        .groupBy("site_id", "year")
        .agg(
            count_distinct("response_id").alias("responses"),
            F.sum("hourly_rows").alias("hourly_rows"),
            F.sum("daily_rows").alias("daily_rows"),
            F.sum("precipitation").alias("precipitation_mm"),
        )
    )


def extract_hourly_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate landed responses, archive and stage their hourly data, and return the hourly staging table."""
    return _extract_and_read(spark, data_dir, folder, HOURLY)


def extract_daily_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate landed responses, archive and stage their daily sun times, and return the daily staging table."""
    return _extract_and_read(spark, data_dir, folder, DAILY)


def scheduled_run_resume(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Simulate an extract failure before the daily append, then retry, rerun and return staging totals."""
    folder = folder or make_unique_path(spark, "extract")
    for writes in (("archive", "hourly"), WRITE_STEPS, WRITE_STEPS):
        pipeline = ExtractPipeline(spark, folder)
        pipeline.run(read_responses(spark, data_dir), writes)
    return compute_extract_totals(
        pipeline.staging.read(HOURLY.table), pipeline.staging.read(DAILY.table)
    )


def _parse_batch_number(batch: str) -> str:
    return batch.partition("-")[0]


def _response_id_range_filter(responses: DataFrame) -> Column:
    return col("response_id").between(
        *responses.agg(F.min("response_id"), F.max("response_id")).first()
    )


def _extract_and_read(
    spark: SparkSession, data_dir: str, folder: str | None, section: Section
) -> DataFrame:
    pipeline = ExtractPipeline(
        spark,
        f"{folder or make_unique_path(spark, 'extract')}/{section.name}",
        sections=[section],
    )
    pipeline.run(read_responses(spark, data_dir))
    return pipeline.staging.read(section.table).select(*section.staging_schema)
