"""Tests that pruned top-k inner product search matches brute-force scoring."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, collect_tuples
from tilth.llm import top_k
from tilth.llm.top_k import NO_SCORE, BlockSearch, quantise, top_inner_products


def make_vectors_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns(
        {"norm": lit("x"), "band": lit("x")}
    )


def reference_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def test_matches_brute_force_across_norm_bands_with_ties_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    random_vectors = (
        rng.normal(size=(1500, 8))
        * rng.lognormal(2, 1, (1500, 1))
        * 0.6 ** np.arange(8)
    )
    vectors = [
        *random_vectors.astype(int).tolist(),
        *[[90, 3, 0, 0, 0, 0, 0, 1]] * 700,
        [0] * 8,
        [],
        [7, -2],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::40] + rows[-3:]
    result_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), block_values=400
    )
    assert_same_rows(result_df, reference_top_k(dict(queries).items(), rows, 5))


def test_handles_fewer_than_k_candidates_negative_scores_and_invalid_rows(spark):
    valid_rows = [(1, [5, 0]), (2, [-3, 1]), (3, [-3, 1])]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, valid_rows[1], (4, None), (5, [1, None]), (None, [9, 9])]
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df),
        reference_top_k(valid_rows, valid_rows, 5),
    )


def test_pruning_skips_most_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    original_products = top_k._products
    pair_counts = []
    vectors = (
        rng.normal(size=(20_000, 16))
        * rng.lognormal(4, 0.5, (20_000, 1))
        * 0.7 ** np.arange(16)
    ).astype(int)
    table = pa.table({"vec_id": np.arange(len(vectors)), "vector": vectors.tolist()})
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_products(*args),
    )
    scores, _ = BlockSearch(np.eye(16)[:, :3], 5, False).best(
        table[:50], table, np.full(50, NO_SCORE)
    )
    assert (scores == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert sum(pair_counts) < 0.05 * 50 * len(vectors)


def test_block_search_handles_multiple_query_batches():
    vectors = np.random.default_rng(2).integers(
        -4, 5, (2 * top_k.QUERY_BATCH_SIZE + 1, 6)
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "vector": vectors.tolist()})
    products = vectors @ vectors.T
    scores, ids = BlockSearch(np.eye(6)[:, :4], 5, False).best(
        table, table, np.full(len(vectors), NO_SCORE)
    )
    assert (ids == np.argsort(-products, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(products, ids, 1)).all()


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([None],),
        ([math.nan],),
        ([1.0, -math.inf],),
    ]
    embeddings_df = spark.createDataFrame(rows, "embedding array<float>")
    assert collect_tuples(embeddings_df.select(quantise("embedding"))) == [
        ([128, -1],),
        ([],),
        *itertools.repeat((None,), 4),
    ]


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_inner_products(empty_df, overflow_df).collect()
        == top_inner_products(overflow_df, empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="64-bit"):
        top_inner_products(overflow_df, overflow_df)
