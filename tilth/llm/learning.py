"""Shared training utilities for the classifiers: fold assignment, bounded sampling and an optimiser."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from tilth.llm.arrays import (
    to_list_array,
    map_texts,
    offsets_to_row_indices,
    splitmix64,
)
from tilth.llm.words import Words
from tilth.workspace import materialise

SKETCHES, MINIMA_PER_SKETCH = 6, 3


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string, modulo ``folds``."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per doc_id, dropping values other than 0 and 1 and documents with conflicting labels."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).cast("int").alias("label"),
        F.max(label_col).cast("int").alias("highest"),
    )
    return label_ranges.filter("label = highest").select("doc_id", "label")


def sample_ids(ids: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest ``doc_id`` hashes, keeping the result small enough to broadcast.

    A plain top-k would send ``limit`` rows from every partition to a single node. To avoid that, the
    rows are counted and prefiltered by hash, so only about twice ``limit`` rows are shuffled in total.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1)
    fraction = (2 * limit + 100) / max(ids.count(), 1)
    return (
        ids.filter(id_hash <= fraction * 2.0**63)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )


def downsample_near_duplicates(
    docs: DataFrame, sampled_ids: DataFrame, group_col: str
) -> DataFrame:
    """Join ``text`` onto rows from ``sample_ids``, keeping about one per near-duplicate cluster and ``group_col`` value.

    Otherwise a text that makes up a third of the corpus would make up a third of the training set. A
    row is kept if it has the smallest id in its bucket for every MinHash sketch of its shingles.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.of(texts).shingle_hashes(5)
        minhashes = np.full(
            (SKETCHES * MINIMA_PER_SKETCH, len(texts)), 2**64 - 1, np.uint64
        )
        row_indices = offsets_to_row_indices(offsets)
        for minhash in minhashes:
            hashes = splitmix64(hashes)
            np.minimum.at(minhash, row_indices, hashes)
        sketches = minhashes.T.reshape(-1, MINIMA_PER_SKETCH).sum(axis=1)
        return to_list_array(
            sketches.view(np.int64), np.arange(len(offsets)) * SKETCHES
        )

    examples = docs.select("doc_id", "text").join(
        broadcast(sampled_ids.distinct()), "doc_id"
    )
    examples = examples.groupBy("doc_id", group_col).agg(F.max("text").alias("text"))
    examples = materialise(
        examples.withColumn(
            "sketches", map_texts("text", lambda: compute_sketches, "array<long>")
        )
    )
    buckets = examples.select("doc_id", group_col, posexplode("sketches")).groupBy(
        group_col, "pos", "col"
    )
    deduplicated_ids = (
        buckets.agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", group_col)
        .count()
        .filter(col("count") == SKETCHES)
    )
    return examples.join(broadcast(deduplicated_ids), ["doc_id", group_col]).select(
        "doc_id", group_col, "text"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with learning rate decay to zero over ``steps``. Updates weights in place."""

    def __init__(self, weights: Mapping[str, np.ndarray], rate: float, steps: int):
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimisation step using the given gradients."""
        learning_rate = self.rate * min(1.0, 2 * (1 - self.taken / self.steps))
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.taken)) + 1e-8
            self.weights[name] -= (
                learning_rate * self.means[name] / (1 - 0.9**self.taken) / rms
            )
