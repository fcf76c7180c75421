"""Tests that raking matches all target marginals simultaneously and that sampling follows the fitted rates."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, expr, lit

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import documents
from tilth.llm.jobs import PACKING_VOCABULARY, mixture_draws
from tilth.llm.mixing import (
    OTHER,
    Tempered,
    with_token_count_and_topic,
    fit_mixture,
    rake,
)
from tilth.llm.tokenising import Vocabulary

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.6, "de": 0.3, OTHER: 0.1},
    "topic": {"art": 0.5, "law": 0.5},
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [8, 1, 1])[0]
        lang = rng.choices(
            ["en", "de", None], [7, 2, 1] if source == "web" else [2, 2, 1]
        )[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice(["art", "art", "law"]),
                rng.randint(1, 100),
            )
        )
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["cell", "rate", "values"], lit("extra"))
    )


def compute_token_shares(df, group_col: str, tokens_expr: str) -> dict:
    totals = dict(
        df.groupBy(coalesce(group_col, lit(OTHER)))
        .agg(expr(f"sum({tokens_expr})"))
        .collect()
    )
    return {
        value: token_count / sum(totals.values())
        for value, token_count in totals.items()
    }


def test_raking_preserves_odds_ratio():
    marginals = [
        (np.array([0, 0, 1, 1]), np.array([15.0, 15.0])),
        (np.array([0, 1, 0, 1]), np.array([15.0, 15.0])),
    ]
    cell_counts = np.array([160.0, 40.0, 20.0, 20.0])
    assert cell_counts * rake(cell_counts, marginals, max_rate=1.0)[0] == pytest.approx(
        [10, 5, 5, 10]
    )


@pytest.mark.parametrize(("budget", "max_rate"), [(0.3, 1.0), (1.0, 4.0)])
def test_expected_shares_match_targets_and_sampled_shares_are_close(
    corpus, budget, max_rate
):
    mixture = fit_mixture(corpus, TARGETS, budget=budget, max_rate=max_rate)
    draws_df = mixture.draw(corpus)
    sample_df = mixture.sample(corpus)
    assert mixture.misfit < 1e-8 and sample_df.columns == corpus.columns
    highest_rate, token_fraction = draws_df.selectExpr(
        "max(rate)", "sum(rate * n_tokens) / sum(n_tokens)"
    ).first()
    assert highest_rate <= max_rate and token_fraction == pytest.approx(budget)
    for group_col, target_shares in TARGETS.items():
        assert compute_token_shares(
            draws_df, group_col, "rate * n_tokens"
        ) == pytest.approx(target_shares)
        assert compute_token_shares(sample_df, group_col, "n_tokens") == pytest.approx(
            target_shares, abs=0.02
        )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    mixture = fit_mixture(corpus, {"source": Tempered(exponent=0.0, max_boost=1.5)})
    corpus_shares = compute_token_shares(corpus, "source", "n_tokens")
    assert mixture.shares["source"]["code"] == pytest.approx(
        1.5 * corpus_shares["code"]
    )
    assert_same_rows(mixture.sample(corpus.repartition(5)), mixture.sample(corpus))
    assert (
        not mixture.sample(corpus, seed=1).exceptAll(mixture.sample(corpus)).isEmpty()
    )


def test_infeasible_targets_are_reported(spark, caplog):
    rows = [
        (1, "web", "en", None, 90),
        (2, "books", "en", None, 10),
        (3, "spam", None, None, 50),
        (None, None, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixture = fit_mixture(
        docs, {"source": {"web": 1, "books": 1, "absent": 5}}, budget=0.4
    )
    assert (
        mixture.misfit == pytest.approx(20 / 60) and "cannot all be met" in caplog.text
    )
    assert_same_rows(
        mixture.draw(docs).select("doc_id", "rate"),
        [(1, 1 / 3), (2, 1.0), (3, 0.0), (None, 0.0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, 0)] * 2])
def test_corpus_without_tokens_is_sampled_at_budget_rate(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert collect_tuples(
        fit_mixture(docs, {"source": Tempered()}).draw(docs).select("rate")
    ) == [(0.5,)] * len(rows)


def test_token_count_and_topic_use_whole_text(spark):
    texts = [
        None,
        "",
        "Court; vaccine!",
        "A vaccine, the court, a patient.",
        "word " * 500_000 + "THEOREM",
    ]
    annotated_df = (
        with_token_count_and_topic(documents(spark, texts))
        .orderBy("doc_id")
        .select("n_tokens", "topic")
    )
    assert collect_tuples(annotated_df) == [
        (0, "general"),
        (0, "general"),
        (2, "legal"),
        (6, "health"),
        (500_001, "science"),
    ]
    token_counts_df = with_token_count_and_topic(
        documents(spark, texts[:3]), Vocabulary.named(PACKING_VOCABULARY)
    )
    assert collect_tuples(token_counts_df.orderBy("doc_id").select("n_tokens")) == [
        (1,),
        (1,),
        (5,),
    ]


def test_sample_corpus_mixture_halves_tokens_and_flattens_language_shares(
    spark, sample_dir
):
    draws_df = mixture_draws(spark, sample_dir)
    assert tuple(
        draws_df.selectExpr(
            "sum(rate * n_tokens) / sum(n_tokens)", "max(misfit)"
        ).first()
    ) == pytest.approx((0.5, 0))
    assert (
        compute_token_shares(draws_df, "lang", "rate * n_tokens")["en"]
        < compute_token_shares(draws_df, "lang", "n_tokens")["en"] - 0.05
    )
