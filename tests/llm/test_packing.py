"""Tests that sequence packing matches a reference best-fit decreasing implementation and preserves all tokens."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tilth.llm.jobs import PACKING_VOCABULARY, packed_pieces
from tilth.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    assign_pieces_to_sequences,
    plan_best_fit,
)
from tilth.llm.tokenising import Vocabulary


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths.remove(max(candidates))
        sequence_lengths.append(max(candidates, default=0) + length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(assignments: list[tuple[int, int, int]]) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(40))
def test_plan_matches_reference_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 16, 100])
    lengths = [
        rng.randint(1, rng.choice([capacity, 1 + capacity // 5])) for _ in range(300)
    ]
    assignments = []
    for length, steps in plan_best_fit(Counter(lengths), capacity).items():
        for rank in range(lengths.count(length)):
            step = [step for step in steps if step.first_rank <= rank][-1]
            sequence_index, slot = divmod(rank - step.first_rank, step.each)
            assignments.append(
                (
                    step.first_sequence + sequence_index,
                    step.filled + slot * length,
                    length,
                )
            )
    assert contiguous_sequence_lengths(assignments) == reference_sequence_lengths(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    plan = plan_best_fit(
        {length: rng.randint(1, 10**9) for length in range(1, 2049)}, 2048
    )
    assert sum(map(len, plan.values())) < 2048 * 11


def test_edge_case_documents_round_trip_through_packing(spark):
    rng = random.Random(0)
    vocabulary = Vocabulary.named(PACKING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(80)),
    ]
    pieces_by_doc = defaultdict(dict)
    for row in assemble_sequences(
        assign_pieces_to_sequences(
            tokenise_and_chunk(documents(spark, texts), vocabulary, 64), 64
        )
    ).collect():
        assert row.n_tokens == sum(row.lengths) <= 64
        for doc_id, piece, token_ids in zip(
            row.doc_ids,
            row.pieces,
            np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)),
        ):
            pieces_by_doc[doc_id][piece] = token_ids.tolist()
    tokenizer = vocabulary.load()
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert pieces_by_doc[doc_id] == {
            start // 64: token_ids[start : start + 64]
            for start in range(0, len(token_ids), 64)
        }


def test_assignment_of_ties_and_duplicates_is_independent_of_partitioning(spark):
    schema = "doc_id long, piece int, length long, rank string, offset string"
    pieces_df = spark.createDataFrame(
        [(i // 2, 0, 3, "kept", "replaced") for i in range(100)], schema
    )
    assigned_df = assign_pieces_to_sequences(pieces_df.repartition(1), 10)
    assert (
        contiguous_sequence_lengths(
            assigned_df.select("sequence_id", "offset", "length").collect()
        )
        == [3] + [9] * 33
    )
    assert_same_rows(
        assign_pieces_to_sequences(pieces_df.repartition(7), 10).filter(
            "rank = 'kept'"
        ),
        assigned_df,
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        assign_pieces_to_sequences(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_no_valid_documents_produces_no_sequences(spark):
    pieces_df = tokenise_and_chunk(
        documents(spark, [(None, "no id")]), Vocabulary.named(PACKING_VOCABULARY)
    )
    assert assemble_sequences(assign_pieces_to_sequences(pieces_df)).collect() == []


def test_sample_corpus_packing_matches_global_best_fit(spark, sample_dir):
    assignments = (
        packed_pieces(spark, sample_dir)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert contiguous_sequence_lengths(assignments) == reference_sequence_lengths(
        [row.length for row in assignments], 2048
    )
