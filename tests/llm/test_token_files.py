"""Tests that token files round-trip losslessly and preserve document order."""

import random
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from tests.comparing import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tilth.llm.jobs import TOKEN_FILE_VOCABULARY, read_corpus_table, token_file_index
from tilth.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_shard,
    read_token_files,
    write_token_files,
)
from tilth.llm.tokenising import Vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.named(TOKEN_FILE_VOCABULARY)


def expected_rows(vocabulary: Vocabulary, rows: list[tuple]) -> list[tuple]:
    tokenizer = vocabulary.load()
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    return expected


def test_rank_encoding_uses_one_to_four_bytes_with_separate_control_stream():
    ranks = np.array([255, 256, 65_536, 2**32 - 1], "<u4")
    control, data = encode_ranks(ranks)
    assert control.tolist() == [0b11_10_01_00]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255]
    assert decode_ranks(control, data).tolist() == ranks.tolist()


def test_edge_case_and_duplicate_rows_round_trip_in_order_across_shards(
    spark, tmp_path, vocabulary
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 40) for _ in range(200)),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += rows[:3]
    output_dir = tmp_path / "with a space"
    write_token_files(
        documents(spark, [*rows, (None, "no id")]),
        str(output_dir),
        vocabulary,
        shard_tokens=20_000,
    )
    assert collect_tuples(
        read_token_files(spark, str(output_dir)).orderBy("start")
    ) == expected_rows(vocabulary, rows)

    shards = sorted((output_dir / "shards").glob("part-*"))
    stored_ids = []
    for shard in shards:
        with shard.open("rb") as stream:
            stored_ids += [
                doc_id for doc_ids, _, _ in read_shard(stream) for doc_id in doc_ids
            ]
    assert len(shards) > 3 and stored_ids == sorted(doc_id for doc_id, _ in rows)
    token_count = sum(row[2] for row in expected_rows(vocabulary, rows))
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * token_count


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path, vocabulary):
    docs_df = documents(spark, ["one text", "another"])
    write_token_files(docs_df, str(tmp_path), vocabulary)
    (shard,) = (tmp_path / "shards").glob("part-*")
    (tmp_path / "shards" / "part-00000-lost.txt").write_bytes(shard.read_bytes()[:-2])
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), vocabulary)
    # Delete the .crc file (specific to the local file system), or Hadoop would detect the corruption first.
    shard.with_name(f".{shard.name}.crc").unlink()
    shard.write_bytes(shard.read_bytes()[:-2] + b"\x01\x01")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(ValueError, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path))


def test_shard_is_split_across_tasks_on_hadoop_file_system(
    spark, settings, tmp_path, vocabulary
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri()
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(1)
    rows = list(enumerate(generate_text(rng, 20) for _ in range(150)))
    write_token_files(documents(spark, rows), "viewfs://tokens/data/corpus", vocabulary)
    settings({"spark.sql.files.maxPartitionBytes": "499"})
    stored_rows = (
        read_token_files(spark, "viewfs://tokens/data/corpus")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:4] for row in stored_rows) == expected_rows(vocabulary, rows)
    assert len({row.task for row in stored_rows}) > 20


def test_empty_input_round_trips(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_index_matches_reference_tokenizer(spark, sample_dir, vocabulary):
    expected = expected_rows(
        vocabulary,
        collect_tuples(read_corpus_table(spark, sample_dir).select("doc_id", "text")),
    )
    assert sorted(collect_tuples(token_file_index(spark, sample_dir))) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
