"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tilth.llm.jobs import read_corpus_table


def collect_doc_ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_filters_rows_and_remaining_documents_are_packed(
    spark, sample_dir, tmp_path
):
    sequences_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_dfs = [
        read_corpus_table(spark, sample_dir),
        *(
            spark.read.parquet(f"{tmp_path}/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
    ]
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:]):
        assert (
            output_df.schema == input_df.schema
            and output_df.exceptAll(input_df).isEmpty()
            and output_df.count() < input_df.count()
        )
    assert collect_doc_ids(
        sequences_df.select(explode("doc_ids").alias("doc_id"))
    ) == collect_doc_ids(stage_dfs[-1])
    high_quality_ids = collect_doc_ids(
        read_corpus_table(spark, sample_dir, "labels").filter("quality = 1")
    )
    assert len(high_quality_ids & collect_doc_ids(stage_dfs[1])) > 0.98 * len(
        high_quality_ids
    )


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, empty):
    text = generate_text(random.Random(0), 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, text + " more"),
        (22, "one"),
        (22, "two"),
        (None, "no id"),
    ]
    docs_df = documents(spark, [] if empty else rows).withColumns(
        dict.fromkeys(["lang", "source", "topic"], lit(None).cast("string"))
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    sequences_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    deduplicated_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("ngram_jaccard_join", "source_mixing")
    )
    expected = [
        (doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in (0, 2, 4, 5, 6, 7, 8)
    ] + [(20, text), (22, "two")]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [] if empty else expected
    )
    assert (
        mixed_df.columns == docs_df.columns
        and mixed_df.exceptAll(deduplicated_df).isEmpty()
    )
    assert collect_doc_ids(
        sequences_df.select(explode("doc_ids").alias("doc_id"))
    ) == collect_doc_ids(mixed_df)
