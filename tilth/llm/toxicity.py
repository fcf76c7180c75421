"""A toxicity classifier trained with positive-unlabelled learning (nnPU; Kiryo et al., 2017).

Moderation confirms some texts as toxic and leaves the rest unlabelled. Treating those as negatives would
teach the model that most toxic text is clean. Instead, the loss on clean text is estimated as the loss on
unlabelled text minus the prior-weighted contribution of toxic text. Only overfitting can make that
estimate negative, so it is kept non-negative by taking its absolute value (Lu et al., 2020).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sqrt,
)

from tilth.llm.arrays import (
    distinct_by_row,
    to_list_array,
    map_texts,
    counts_to_offsets,
    offsets_to_row_indices,
)
from tilth.llm.learning import (
    Adam,
    clean_binary_labels,
    sample_ids,
    sigmoid,
    downsample_near_duplicates,
)
from tilth.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words
from tilth.workspace import materialise

MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on binary bag-of-words features: sorted word ``hashes``, their ``weights`` and a ``bias``.

    Weights are non-negative, so surrounding a toxic passage with harmless text cannot lower its score.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, based solely on its full content. Null is scored as empty."""
        return map_texts(text, lambda: self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an Arrow array of texts."""
        words = Words.of(texts, WHITE_SPACE_AND_PUNCTUATION)
        features, offsets = _extract_features(
            words.hashes().view(np.int64), words.offsets, self.hashes
        )
        return pa.array(
            sigmoid(
                np.bincount(
                    offsets_to_row_indices(offsets), self.weights[features], len(texts)
                )
                + self.bias
            )
        )


def estimate_toxic_prior(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 10_000
) -> float:
    """Estimate the class prior from up to ``max_examples`` documents of a labelled random sample; never 0 or 1."""
    examples = downsample_near_duplicates(
        docs, sample_ids(clean_binary_labels(labels, label), max_examples), "label"
    )
    num_toxic, num_labelled = examples.agg(F.sum("label"), count("*")).first()
    return ((num_toxic or 0) + 0.5) / (num_labelled + 1)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_words: int = 2_048,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``docs`` with the ``confirmed`` doc_ids as positives. ``prior`` is the toxic fraction of distinct texts.

    Samples at most ``max_confirmed`` positive and ``max_unlabelled`` unlabelled documents, untruncated. Spark
    selects the ``max_words`` words most significantly over-represented in the positives, and only those features
    are collected to the driver. Exact and near duplicates count once. If there are no confirmed examples
    or the input is empty, every text scores ``prior``. Other columns are ignored.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")

    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, WHITE_SPACE_AND_PUNCTUATION)
        return to_list_array(
            *distinct_by_row(words.hashes().view(np.int64), words.offsets)
        )

    positive = sample_ids(
        confirmed.select("doc_id").distinct(), max_confirmed, seed
    ).withColumn("confirmed", lit(True))
    unlabelled = sample_ids(docs.select("doc_id"), max_unlabelled, seed + 1).withColumn(
        "confirmed", lit(False)
    )
    sampled_docs = downsample_near_duplicates(
        docs, positive.union(unlabelled), "confirmed"
    )
    word_hashes = map_texts("text", lambda: hash_distinct_words, "array<long>")
    examples = materialise(
        sampled_docs.select("doc_id", "confirmed", word_hashes.alias("words"))
    )
    vocab_hashes, z_scores = _select_discriminative_words(examples, max_words)

    @arrow_udf("array<int>")
    def extract_features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield to_list_array(
                *_extract_features(*_flatten_with_offsets(batch), vocab_hashes)
            )

    table = examples.select(
        "doc_id", "confirmed", extract_features_udf("words").alias("features")
    ).toArrow()
    table = table.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
    features, offsets = _flatten_with_offsets(table["features"])
    weights, bias = train_positive_unlabelled(
        features, offsets, table["confirmed"].to_numpy(), z_scores, prior, steps
    )
    return ToxicityModel(vocab_hashes[weights > 0], weights[weights > 0], bias)


def train_positive_unlabelled(
    features: np.ndarray,
    offsets: np.ndarray,
    is_positive: np.ndarray,
    z_scores: np.ndarray,
    prior: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under the logistic loss.

    The L1 penalty decreases with each word's z-score, favouring significant words over those that may be noise.
    """
    num_features = len(z_scores)
    model = {"weights": np.zeros(num_features), "bias": np.log([prior / (1 - prior)])}
    if is_positive.all() or not is_positive.any():
        return model["weights"], float(model["bias"][0])
    row_indices = offsets_to_row_indices(offsets)
    optimiser = Adam(model, 0.2, steps)
    toxic_loss_weights = prior * is_positive / is_positive.sum()
    clean_loss_weights = ~is_positive / (~is_positive).sum() - toxic_loss_weights
    l1_penalty = 0.1 * prior / is_positive.sum() * np.exp(MIN_EVIDENCE - z_scores)
    for _ in range(steps):
        logits = (
            np.bincount(row_indices, model["weights"][features], len(is_positive))
            + model["bias"]
        )
        scores = sigmoid(logits)
        clean_risk = clean_loss_weights @ np.logaddexp(0, logits)
        grads = (
            toxic_loss_weights * (scores - 1)
            + np.sign(clean_risk) * clean_loss_weights * scores
        )
        optimiser.step(
            {
                "weights": np.bincount(features, grads[row_indices], num_features)
                + l1_penalty,
                "bias": grads.sum(keepdims=True),
            }
        )
        np.maximum(model["weights"], 0, out=model["weights"])
    return model["weights"], float(model["bias"][0])


def _select_discriminative_words(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the words most over-represented in confirmed examples, and their z-scores."""
    base_rate = examples.agg(avg(col("confirmed").cast("int"))).first()[0]
    if not base_rate or base_rate == 1:
        return np.empty(0, np.int64), np.empty(0)
    by_word = examples.select("confirmed", explode("words").alias("word")).groupBy(
        "word"
    )
    z_score = (count_if("confirmed") - base_rate * count("*")) / sqrt(
        count("*") * base_rate * (1 - base_rate)
    )
    significant_words = by_word.agg(z_score.alias("evidence")).filter(
        col("evidence") >= MIN_EVIDENCE
    )
    top_words = (
        significant_words.orderBy(desc("evidence"), "word")
        .limit(limit)
        .toArrow()
        .sort_by("word")
    )
    return top_words["word"].to_numpy(), top_words["evidence"].to_numpy()


def _extract_features(
    word_hashes: np.ndarray, offsets: np.ndarray, vocab_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices of each row's words in ``vocab_hashes``, and the row offsets."""
    indices = pc.index_in(word_hashes, pa.array(vocab_hashes)).fill_null(-1).to_numpy()
    return distinct_by_row(
        indices[indices >= 0], counts_to_offsets(indices >= 0)[offsets]
    )


def _flatten_with_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), counts_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
