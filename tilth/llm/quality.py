"""A byte-level quality classifier that needs no tokeniser or language list.

Each text is split into overlapping chunks. A convolution over each chunk's byte embeddings is
max-pooled and passed through a hidden layer to produce a logit. The document's probability is the
sigmoid of the mean logit over all its chunks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tilth.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tilth.llm.learning import Adam, clean_binary_labels, sample_ids, sigmoid

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 5
EMBEDDING_DIM = 8
NUM_FILTERS = 32
HIDDEN_DIM = 32
# This byte never occurs in valid UTF-8, so it can safely pad texts shorter than a chunk.
PAD_BYTE = 0xFF
INFERENCE_BATCH_CHUNKS = 64
BATCH_DOCUMENTS = 96
BATCH_CHUNKS = 2


@dataclass(frozen=True)
class QualityModel:
    """A convolutional quality classifier whose weights (about 18 kB) are serialised with each task."""

    weights: dict[str, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using the full text as the only input. Null is scored as empty text."""
        return map_texts(text, lambda: self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for an Arrow array of texts."""
        data, starts, ends, offsets = _compute_chunk_spans(texts)
        logits = np.empty(len(starts))
        for batch_start in range(0, len(starts), INFERENCE_BATCH_CHUNKS):
            batch = slice(batch_start, batch_start + INFERENCE_BATCH_CHUNKS)
            logits[batch] = self._judge(
                self._convolve(
                    _extract_padded_chunks(data, starts[batch], ends[batch])
                ).max(axis=0)
            )[1]
        return pa.array(
            sigmoid(np.add.reduceat(logits, offsets[:-1]) / np.diff(offsets))
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss for a batch of shape (document, chunk, byte)."""
        weights = self.weights
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        activations = self._convolve(flat_chunks)
        pooled = activations.max(axis=0)
        hidden, logits = self._judge(pooled)
        errors = sigmoid(logits.reshape(chunks.shape[:2]).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, chunks.shape[1]) / len(flat_chunks)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_pooled = (grad_hidden @ weights["hidden"].T)[:, :, None]
        # Max pooling propagates the gradient only to each filter's argmax window.
        max_positions = (activations == pooled).argmax(axis=0)
        max_windows = flat_chunks[
            np.arange(len(flat_chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(FILTER_BYTES),
        ]
        grad_embedded = (grad_pooled * weights["filters"].T).reshape(-1, EMBEDDING_DIM)
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(max_windows.ravel(), column, 256)
                    for column in grad_embedded.T
                ]
            ),
            "filters": (
                grad_pooled
                * weights["embedding"]
                .take(max_windows, 0)
                .reshape(len(flat_chunks), NUM_FILTERS, -1)
            )
            .sum(axis=0)
            .T,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Compute activations of shape (position, chunk, filter) with a single matrix multiplication."""
        embedded = self.weights["embedding"].take(chunks, 0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_DIM, axis=1)[
            :, ::EMBEDDING_DIM
        ].transpose(1, 0, 2)
        activations = (
            windows.reshape(-1, FILTER_BYTES * EMBEDDING_DIM) @ self.weights["filters"]
        )
        return activations.reshape(-1, len(chunks), NUM_FILTERS)

    def _judge(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            pooled.astype(np.float64) @ self.weights["hidden"]
            + self.weights["hidden_bias"],
            0,
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 16_384,
    chunks_per_example: int = 8,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train on up to ``max_examples`` labelled documents, using ``chunks_per_example`` evenly spaced chunks of each.

    These two parameters cap the training set size (16 MB by default). Null and conflicting labels are ignored.
    With fewer than two classes, the model predicts the smoothed positive rate for every text, which is
    0.5 when there are no labels or the input is empty. Duplicate rows count once; other columns are ignored.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        data, starts, ends, offsets = _compute_chunk_spans(texts)
        relative_positions = (np.arange(chunks_per_example) + 0.5) / chunks_per_example
        indices = (
            offsets[:-1, None]
            + (np.diff(offsets)[:, None] * relative_positions).astype(np.int64)
        ).ravel()
        return to_binary_array(
            _extract_padded_chunks(data, starts[indices], ends[indices]),
            np.arange(len(offsets)) * chunks_per_example,
        )

    sampled_labels = sample_ids(
        clean_binary_labels(labels, label_col), max_examples, seed
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = sampled_docs.select(
        "doc_id",
        "label",
        map_texts("text", lambda: sample_chunks, "binary").alias("chunks"),
    )
    examples = (
        examples.groupBy("doc_id", "label")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = flatten_bytes(examples["chunks"])[0].reshape(
        -1, chunks_per_example, CHUNK_BYTES
    )
    return train_network(chunks, examples["label"].to_numpy(), steps, seed)


def train_network(
    chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> QualityModel:
    """Fit the network to an array of shape (document, chunk, byte), sampling documents and chunks at each step."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        "filters": rng.normal(
            0,
            (FILTER_BYTES * EMBEDDING_DIM) ** -0.5,
            (FILTER_BYTES * EMBEDDING_DIM, NUM_FILTERS),
        ),
        "hidden": rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_DIM)),
        "hidden_bias": np.zeros(HIDDEN_DIM),
        "output": np.zeros(HIDDEN_DIM),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }
    model = QualityModel(
        {name: values.astype(np.float32) for name, values in weights.items()}
    )
    optimiser = Adam(model.weights, 0.01, steps)
    for _ in range(steps if 0 < labels.sum() < len(labels) else 0):
        doc_indices = rng.integers(len(labels), size=BATCH_DOCUMENTS)
        chunk_indices = rng.integers(
            chunks.shape[1], size=(BATCH_DOCUMENTS, BATCH_CHUNKS)
        )
        optimiser.step(
            model.gradients(
                chunks[doc_indices[:, None], chunk_indices], labels[doc_indices]
            )
        )
    return model


def _compute_chunk_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded byte buffer, chunk starts, the end of each chunk's text, and per-text chunk offsets."""
    data, text_offsets = flatten_bytes(texts)
    max_starts = np.maximum(np.diff(text_offsets) - CHUNK_BYTES, 0)
    offsets = counts_to_offsets(1 + (max_starts + CHUNK_STRIDE - 1) // CHUNK_STRIDE)
    text_idx = offsets_to_row_indices(offsets)
    starts = text_offsets[text_idx] + np.minimum(
        concat_ranges(0, np.diff(offsets)) * CHUNK_STRIDE, max_starts[text_idx]
    )
    return (
        np.append(data, np.full(CHUNK_BYTES, PAD_BYTE, np.uint8)),
        starts,
        text_offsets[text_idx + 1],
        offsets,
    )


def _extract_padded_chunks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    in_bounds = np.arange(CHUNK_BYTES) < (ends - starts)[:, None]
    return np.where(
        in_bounds, sliding_window_view(data, CHUNK_BYTES)[starts], np.uint8(PAD_BYTE)
    )
