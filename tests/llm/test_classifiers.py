"""Tests for the quality and toxicity classifiers on held-out texts. The junk text and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tilth.llm import jobs
from tilth.llm.learning import clean_binary_labels, sample_ids, in_fold
from tilth.llm.quality import CHUNK_BYTES, QualityModel, fit_quality, train_network
from tilth.llm.toxicity import fit_toxicity, estimate_toxic_prior

INSULTS = ["grubwort", "snarfle", "blightling", "muckwit"]
LABELLED_JOBS = [
    (jobs.quality_scores, "quality", jobs.QUALITY_HELD_OUT),
    (jobs.toxicity_scores, "toxic", jobs.TOXICITY_HELD_OUT),
]


def score_texts(spark, model, texts: list) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in sorted(
                collect_tuples(
                    documents(spark, texts).select("doc_id", model.score("text"))
                )
            )
        ]
    )


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    chunks = rng.integers(97, 123, (4, 1, CHUNK_BYTES)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0])
    model = QualityModel(
        {
            name: values.astype(float)
            for name, values in train_network(chunks, labels, 3).weights.items()
        }
    )
    texts = pa.array([chunk.tobytes().decode() for chunk in chunks])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = (
            QualityModel(model.weights | {name: model.weights[name] + delta})
            .probabilities(texts)
            .to_numpy()
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(chunks, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_quality_model_separates_classes_and_scores_whole_text(spark):
    rng = random.Random(0)

    def make_text(is_good: int, num_words: int = 60) -> str:
        return (
            generate_text(rng, num_words)
            if is_good
            else generate_text(rng, num_words).replace(" ", "$$ ")
        )

    rows = [(doc_id, make_text(doc_id % 2)) for doc_id in range(200)]
    labels = make_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(201)),
            (0, 0),
            (1, None),
            (None, 1),
        ],
    )
    model = fit_quality(
        documents(spark, [*rows, rows[0], (200, None), (None, "")]),
        labels,
        max_examples=150,
        steps=100,
    )
    prefix = make_text(1, 1000)
    good, junk, mixed, *edge_scores = score_texts(
        spark,
        model,
        [prefix, make_text(0), prefix + make_text(0, 100_000), *EDGE_CASE_TEXTS],
    )
    assert good > 0.9 and junk < 0.1 and mixed < 0.1
    assert edge_scores[0] == pytest.approx(edge_scores[1]) and all(
        0 <= score <= 1 for score in edge_scores
    )


def test_toxicity_model_learns_when_most_positives_are_unlabelled(spark):
    rng = random.Random(0)

    def make_text(is_toxic: bool) -> str:
        return " ".join(
            [
                generate_text(rng, 30),
                *rng.sample(INSULTS, 2 * is_toxic),
                generate_text(rng, 5),
            ]
        )

    docs = documents(
        spark,
        [
            *(make_text(doc_id % 4 == 0) for doc_id in range(2000)),
            *EDGE_CASE_TEXTS,
            (None, "no id"),
        ],
    )
    positive_labels = make_labels_df(
        spark, [*((doc_id, 1) for doc_id in range(0, 400, 4)), (0, 1), (None, 1)]
    )
    model = fit_toxicity(docs, positive_labels, prior=0.25)
    y_true = np.arange(400) % 2 == 0
    assert (
        (
            score_texts(
                spark, model, [make_text(is_toxic) for is_toxic in y_true.tolist()]
            )
            >= 0.7
        )
        == y_true
    ).mean() > 0.98
    toxic_suffix_score, *edge_scores = score_texts(
        spark, model, ["calm " * 200_000 + "SNARFLE, muckwit!", *EDGE_CASE_TEXTS]
    )
    assert toxic_suffix_score > 0.7 and max(edge_scores) < 0.25


def test_frequent_toxic_near_duplicates_do_not_bias_benign_words(spark):
    rng = random.Random(1)
    spam = f"{generate_text(rng, 200)} {INSULTS[0]} {INSULTS[1]}"
    texts = [
        " ".join([generate_text(rng, 40), *rng.sample(INSULTS, 2 * (doc_id < 200))])
        for doc_id in range(2000)
    ]
    docs = documents(
        spark, texts + [apply_random_edits(rng, spam, 2) for _ in range(1000)]
    )
    labels = make_labels_df(
        spark, [(doc_id, int(not 200 <= doc_id < 2000)) for doc_id in range(3000)]
    )
    prior = estimate_toxic_prior(docs, labels, "quality")
    model = fit_toxicity(docs, labels.filter("quality = 1 AND doc_id % 2 = 0"), prior)
    toxic_score, *clean_scores = score_texts(
        spark,
        model,
        [" ".join(INSULTS[2:]), *(generate_text(rng, 200) for _ in range(100))],
    )
    assert (
        prior == pytest.approx(0.1, abs=0.01)
        and toxic_score > 0.7
        and max(clean_scores) < 0.7
    )


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_scores_default_to_prior_without_labels(spark, texts):
    docs = documents(spark, texts)
    labels = make_labels_df(spark, [])
    assert score_texts(spark, fit_quality(docs, labels), texts).tolist() == [0.5] * len(
        texts
    )
    assert score_texts(
        spark, fit_toxicity(docs, labels, prior=0.1), texts
    ) == pytest.approx([0.1] * len(texts))


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        sample_ids(spark.range(0, 50_000, 1, n).toDF("doc_id"), 300) for n in (1, 40)
    )
    assert single_partition_df.count() == 300
    assert_same_rows(single_partition_df, multi_partition_df)


def test_conflicting_and_invalid_labels_are_dropped(spark):
    labels = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 0), (5, 0)]
    )
    assert_same_rows(clean_binary_labels(labels, "quality"), [(1, 1), (5, 0)])


@pytest.mark.parametrize(("job", "label", "fold"), LABELLED_JOBS)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, job, label, fold):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        job(spark, data_dir)
        .filter("held_out")
        .join(jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = dict(
        held_out_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert min(recalls.values()) > 0.9 and max(recalls.values()) > 0.99


@pytest.mark.parametrize(("job", "label", "fold"), LABELLED_JOBS)
def test_held_out_labels_sources_and_languages_do_not_leak_into_scores(
    spark, tmp_path, data_root, job, label, fold
):
    data_dir = f"{data_root}/sf0.001"
    flipped_label = when(in_fold(**fold), 1 - col(label)).otherwise(col(label))
    jobs.read_corpus_table(spark, data_dir, "labels").withColumn(
        label, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_corpus_table(spark, data_dir).select("doc_id", "text").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, data_dir), tolerance=1e-5)
