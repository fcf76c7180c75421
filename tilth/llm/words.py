"""Vectorised word splitting and shingling for a column of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tilth.llm.arrays import (
    to_binary_array,
    distinct_by_row,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation
SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Word ``i`` spans ``lengths[i]`` bytes from ``data[starts[i]]``; ``offsets`` gives each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, separators: str = WHITE_SPACE
    ) -> "Words":
        """Lowercase ASCII letters and split the texts on the given ASCII separators."""
        data, text_offsets = flatten_bytes(texts)
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != SPACE
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        sums = splitmix64(
            uint64_view[self.starts] & masks[np.minimum(self.lengths, 8)]
        ) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            chunk_counts = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, chunk_counts)
            byte_offsets = 8 * concat_ranges(1, chunk_counts)
            chunks = (
                uint64_view[self.starts[word_idx] + byte_offsets]
                & masks[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
            )
            sums[long_words] += np.add.reduceat(
                splitmix64(chunks ^ splitmix64(byte_offsets)),
                counts_to_offsets(chunk_counts)[:-1],
            )
        return splitmix64(sums)

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        padded, shingle_starts, offsets = self._padded(self.hashes(), width)
        sums = np.zeros(len(padded) - width + 1, np.uint64)
        for position, multiplier in enumerate(
            splitmix64(np.arange(width)) | np.uint64(1)
        ):
            sums += padded[position : position + len(sums)] * multiplier
        return distinct_by_row(splitmix64(sums[shingle_starts]), offsets)

    def shingle_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``shingle_hashes``, but return collision-free ids that are valid only within this batch of texts."""
        words = to_binary_array(
            self.data[self.data != SPACE], counts_to_offsets(self.lengths)
        )
        padded, shingle_starts, offsets = self._padded(
            words.dictionary_encode().indices.to_numpy() + 1, width
        )
        shingles = to_binary_array(
            padded[shingle_starts[:, None] + np.arange(width)],
            np.arange(len(shingle_starts) + 1),
        )
        return distinct_by_row(shingles.dictionary_encode().indices.to_numpy(), offsets)

    def _padded(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad each text's values so that a non-empty text with fewer than ``width`` words yields one shingle."""
        word_counts = np.diff(self.offsets)
        padded_offsets = counts_to_offsets(word_counts + width)
        padded = np.zeros(padded_offsets[-1] + width, values.dtype)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = values
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        return (
            padded,
            concat_ranges(padded_offsets[:-1], shingle_counts),
            counts_to_offsets(shingle_counts),
        )
