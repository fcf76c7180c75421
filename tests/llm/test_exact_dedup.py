"""Tests that block-based exact deduplication groups texts if and only if they are equal."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tilth.llm import exact_dedup
from tilth.llm.exact_dedup import find_exact_duplicates
from tilth.workspace import Scratch


def reference_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), not rank)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(sorted(ids))
    ]


def test_distinguishes_short_texts_when_all_hashes_collide(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(exact_dedup, "NAME_BUCKETS", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("1,", repeat=length)
    ]
    rows = list(enumerate(texts + texts[::3]))
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), block_bytes=2),
        reference_exact_duplicates(rows),
    )


def test_handles_edge_cases_long_texts_and_duplicate_ids(spark):
    text = generate_text(random.Random(0), 4000)
    variants = [
        text,
        text.replace(" ", " \n\t"),
        text + " ",
        text[:-1] + "?",
        text.upper(),
        text[:4096],
        text[:8192],
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *variants,
                *reversed(EDGE_CASE_TEXTS),
                "a\x0bb",
                "a b",
                "a\u00a0b",
            ]
        )
    )
    rows += [rows[4], rows[9], (4, "another text under the same id")]
    assert_same_rows(
        find_exact_duplicates(documents(spark, [*rows, (None, "one")])),
        reference_exact_duplicates(rows),
    )


def test_hot_block_is_emitted_once_per_task(spark, monkeypatch):
    original_store, key_counts = Scratch.store, []

    def spy_store(scratch, df):
        stored_df = original_store(scratch, df)
        key_counts.extend(
            [stored_df.filter("key IS NOT NULL").count()]
            if "key" in stored_df.columns
            else []
        )
        return stored_df

    monkeypatch.setattr(Scratch, "store", spy_store)
    duplicates_df = find_exact_duplicates(
        documents(spark, ["the same"] * 3000, parts=3)
    )
    assert duplicates_df.filter("keep_id = 0 AND group_size = 3000").count() == 3000
    assert key_counts == [3]


@pytest.mark.parametrize("rows", [[], [(None, "no id")]])
def test_empty_or_null_id_input_returns_no_rows(spark, rows):
    assert find_exact_duplicates(documents(spark, rows)).collect() == []
