"""Tokenise text with a ``tokenizers`` vocabulary file, encoding each distinct word only once per task."""

import itertools
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tilth.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    iter_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 2**22
MAX_REMEMBERED_BYTES = 2**23
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


class Vocabulary:
    """A tokenizer definition and end-of-document id, serialised with each task so executors do not need the file.

    Special tokens are not added. One that appears literally in a text gets its special id, unless ``specials_as_text``.
    """

    def __init__(self, path: str, end_id: int = 0, specials_as_text: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.specials_as_text = specials_as_text
        tokenizer = self.load()
        self.size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.spelling = _infer_translation_table(tokenizer)

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the vocabulary file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))

    def load(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer

    def ids(self, text: Column | str) -> Column:
        """Return the token ids plus the end id, packed as little-endian 32-bit integers. Null is treated as empty."""

        def make_encode_fn():
            encoder = WordEncoder(self)
            return lambda texts: to_binary_array(*encoder.encode(texts))

        return map_texts(text, make_encode_fn, "binary", SLICE_BYTES)


class WordEncoder:
    """Splits texts at boundaries that no token can span, and calls the tokenizer only for uncached words.

    Falls back to encoding whole texts if the tokenizer splits differently, which is slower but gives the same ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = vocabulary.load()
        self.end_id = vocabulary.end_id
        self.spelling = vocabulary.spelling
        self.model = self.tokenizer.model
        self.specials = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id appended to each text, and the per-text offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            find_word_boundaries(data)
            if self.spelling
            else np.zeros(len(data) + 1, bool)
        )
        for special in self.specials:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, rf"\Q{special}\E")
            ).to_pylist():
                boundaries[offsets[row] : offsets[row + 1]] = False
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = to_binary_array(data, boundaries)
        encoded = [(self.ids[:0], self.counts[:0])]
        encoded += [
            self._encode_words(words.slice(start, count))
            for start, count in iter_slices(boundaries, SLICE_BYTES)
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        token_offsets = counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
        return np.insert(
            ids, token_offsets[1:], self.end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        self.words, self.ids, self.counts = (
            pa.array([], pa.binary()),
            np.empty(0, TOKEN_ID_DTYPE),
            np.empty(0, np.int32),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Add new words to the cache, then return the flattened token ids and the token count of each word."""
        if self.words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = dict_encoded.dictionary
        ids, offsets = [], [0]
        for word in self.words.slice(num_cached).to_numpy(zero_copy_only=False):
            ids += self._encode_word(word.decode(errors="replace"))
            offsets.append(len(ids))
        self.ids = np.concatenate([self.ids, np.array(ids, TOKEN_ID_DTYPE)])
        self.counts = np.concatenate([self.counts, np.diff(offsets).astype(np.int32)])
        indices = dict_encoded.indices.to_numpy()[num_cached:]
        return (
            self.ids[
                concat_ranges(
                    counts_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )

    def _encode_word(self, word: str) -> list[int]:
        letters = word.removeprefix(" ")
        if self.spelling and letters.isalpha() and not letters.strip(LATIN_LETTERS):
            return [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that are guaranteed to be word boundaries.

    A boundary falls between a Latin letter and a non-letter ASCII character, between a visible character and
    a space or newline, and after an isolated newline.
    """
    boundaries = np.zeros(len(data) + 1, bool)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_other_ascii = (data < 0x80) & ~is_letter
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] | np.uint8(0x20) != 0xB7)
    )
    is_visible = data - np.uint8(0x21) < 0x5E
    # U+00C0 to U+07FF contains no whitespace characters.
    is_visible[1:] |= (data[:-1] - np.uint8(0xC3) < 0x1D) & (data[1:] >= 0x80)
    is_newline = data == ord("\n")
    boundaries[1:-1] = is_letter[:-1] & is_other_ascii[1:] | is_visible[:-1] & (
        is_newline[1:] | (data[1:] == ord(" "))
    )
    boundaries[2:-1] |= (
        is_visible[:-2] & is_newline[1:-1] & (is_visible[2:] | (data[2:] == 0xC3))
    )
    return boundaries


def _infer_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Infer a ``str.translate`` table that maps letters and a leading space to the tokenizer model's alphabet.

    Returns None unless splitting with ``find_word_boundaries`` and applying the table reproduces the
    tokenizer's own pre-tokenisation on every 4-gram of the probed character classes.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.normalized or token.content.strip().isalpha() for token in added_tokens
    ):
        return None

    def pre_tokenise(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    translation_table = {
        ord(letter): "".join(pre_tokenise(letter)) for letter in LATIN_LETTERS
    }
    translation_table[ord(" ")] = "".join(pre_tokenise(" a")).removesuffix(
        translation_table[ord("a")]
    )
    probe = (
        "".join(map("".join, itertools.product("sAé1.' \n", repeat=4))) + LATIN_LETTERS
    ).encode()
    boundaries = [
        0,
        *np.flatnonzero(find_word_boundaries(np.frombuffer(probe, np.uint8))),
        len(probe),
    ]
    pre_tokens = []
    for word in (
        probe[start:end].decode() for start, end in itertools.pairwise(boundaries)
    ):
        pre_tokens += (
            [word.translate(translation_table)]
            if word.removeprefix(" ").isalpha()
            else pre_tokenise(word)
        )
    return translation_table if pre_tokens == pre_tokenise(probe.decode()) else None
