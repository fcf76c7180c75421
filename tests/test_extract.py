"""Test that the extract pipeline and archive load each response exactly once across failures and reruns."""

import pytest

from tests.building import document, frame, hour, make_response
from tests.comparing import assert_same_rows, collect_tuples
from tilth.plans.archive import YearArchive
from tilth.plans.extract import WRITE_STEPS, ExtractPipeline, BatchLedger
from tilth.plans.scheduled import run_daily
from tilth.sources.schemas import DAILY, HOURLY
from tilth.sources.tables import read_hourly
from tilth.sources.warehouse import Warehouse


def answer(
    response_id: int,
    year: str = "1970",
    hours: int = 2,
    days: list[str] | None = None,
    **facts,
) -> dict:
    timestamps = [f"{year}-07-01T{hour_of_day:02d}:00" for hour_of_day in range(hours)]
    body = document(
        timestamps,
        days,
        precipitation=[1.0] * hours,
        soil_temperature_6cm=[20.5] * hours,
    )
    return make_response(response_id, body, **facts)


def make_responses_df(spark, *rows):
    return frame(spark, "archive_responses", list(rows))


def get_staged_ids(pipeline: ExtractPipeline, section) -> list[int]:
    return sorted(
        response_id
        for response_id, in collect_tuples(
            pipeline.staging.read(section.table).select("response_id")
        )
    )


def archived(archive: YearArchive, section) -> list[tuple]:
    return sorted(
        collect_tuples(
            archive.read(section).groupBy("site_id", "year", "response_id").count()
        )
    )


def test_only_new_responses_are_loaded_and_counted(spark, tmp_path):
    pipeline = ExtractPipeline(spark, str(tmp_path))
    first_batch = [answer(1), make_response(2, "{}")]
    assert pipeline.run(make_responses_df(spark, *first_batch)) == {
        "usable": 1,
        "empty": 1,
    }
    assert pipeline.run(make_responses_df(spark, *first_batch)) == {}
    assert pipeline.run(
        make_responses_df(
            spark,
            *first_batch,
            answer(3, hours=1),
            make_response(4, None, http_status=429),
        )
    ) == {
        "usable": 1,
        "http_error": 1,
    }
    assert get_staged_ids(pipeline, HOURLY) == [1, 1, 3]
    assert get_staged_ids(pipeline, DAILY) == [1, 3]
    assert archived(pipeline.archive, HOURLY) == [(1, "1970", 3, 1)]
    assert_same_rows(
        pipeline.quarantined().select("response_id", "body"), [(2, "{}"), (4, None)]
    )
    assert read_hourly(spark, f"{tmp_path}/staging").count() == 3


@pytest.mark.parametrize("lost_notes", [{"claimed"}, set(WRITE_STEPS)])
def test_retry_is_idempotent_after_ledger_write_failure(
    spark, tmp_path, monkeypatch, lost_notes
):
    ExtractPipeline(spark, str(tmp_path)).run(make_responses_df(spark, answer(1)))
    responses_df = make_responses_df(spark, answer(1), answer(2), make_response(3, ""))
    original_note = BatchLedger.note

    def failing_note(ledger, batch, event):
        if event in lost_notes:
            raise OSError("power cut")
        original_note(ledger, batch, event)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchLedger, "note", failing_note)
        ExtractPipeline(spark, str(tmp_path)).run(responses_df)
    pipeline = ExtractPipeline(spark, str(tmp_path))
    pipeline.run(responses_df)
    assert get_staged_ids(pipeline, HOURLY) == [1, 1, 2, 2]
    assert get_staged_ids(pipeline, DAILY) == [1, 2]
    assert archived(pipeline.archive, DAILY) == [(1, "1970", 2, 1)]
    assert pipeline.quarantined().count() == 1


def test_resuming_unfinished_batch_raises_when_its_responses_are_missing(
    spark, tmp_path
):
    pipeline = ExtractPipeline(spark, str(tmp_path))
    pipeline.run(make_responses_df(spark, answer(1)), writes=["hourly"])
    with pytest.raises(ValueError, match="unfinished"):
        pipeline.run(make_responses_df(spark, answer(2)))


def test_ledger_returns_latest_batch_for_any_batch_count(spark, tmp_path):
    ledger = BatchLedger(spark, str(tmp_path))
    assert ledger.latest() is None
    for batch_number in range(1, 20):
        ledger.note(f"{batch_number:09d}-suffix", "claimed")
        assert ledger.latest() == f"{batch_number:09d}-suffix"


def test_daily_run_supports_non_local_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bucket.link./data", tmp_path.as_uri()
    )
    pipeline = ExtractPipeline(spark, "viewfs://bucket/data/work")
    warehouse = Warehouse(spark, "viewfs://bucket/data/tables")
    for count in (1, 2):
        run_daily(
            make_responses_df(spark, *map(answer, range(count))), pipeline, warehouse
        )
    assert archived(pipeline.archive, HOURLY) == [(1, "1970", 1, 2)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/tables/seasonal").select("precipitation"),
        [(0.4,)],
    )
