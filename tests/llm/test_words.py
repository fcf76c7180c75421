"""Tests that word splitting, shingling and tokenisation match their reference implementations."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS
from tilth.llm import tokenising
from tilth.llm.arrays import iter_slices
from tilth.llm.tokenising import Vocabulary, WordEncoder
from tilth.llm.words import Words

TEXT_FRAGMENTS = [
    *"aAsStré×ßİΣя文1.,'<|> \t\n\r\x00\x1c\x85\xa0\u0301\u2003🙂",
    "'ll",
    "<|endoftext|>",
    "abcdefghijklmnop",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_shingle_counts_and_overlaps_match_reference(texts, width):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [reference_shingles(text, width) for text in texts]
    for values, offsets in (words.shingle_hashes(width), words.shingle_numbers(width)):
        actual = [set(part) for part in np.split(values, offsets[1:-1])]
        assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
        for i, j in itertools.combinations(range(len(texts)), 2):
            assert len(actual[i] & actual[j]) == len(expected[i] & expected[j])


def assert_matches_reference_tokenizer(encoder: WordEncoder, texts: list) -> None:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> WordEncoder:
    return WordEncoder(Vocabulary.named(request.param))


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.spelling
    assert_matches_reference_tokenizer(encoder, texts)


def test_word_cache_resets_when_full(encoder, monkeypatch):
    monkeypatch.setattr(tokenising, "MAX_REMEMBERED_BYTES", 10)
    assert_matches_reference_tokenizer(encoder, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(encoder, ["one two"])
    assert len(encoder.words) == 2


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Vocabulary.named("byte_bpe_50k.json").load()
    line_splitter = pre_tokenizers.Split(Regex(r"[^\n]*\n"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [line_splitter, pre_tokenizers.ByteLevel(use_regex=False)]
    )
    tokenizer.save(str(tmp_path / "lines.json"))
    encoder = WordEncoder(Vocabulary.named("lines.json", str(tmp_path)))
    assert not encoder.spelling
    assert_matches_reference_tokenizer(encoder, EDGE_CASE_TEXTS)


def test_slices_respect_size_limit_except_for_oversized_rows():
    assert list(iter_slices(np.array([0, 4, 8, 30, 30, 33]), 10)) == [
        (0, 2),
        (2, 1),
        (3, 2),
    ]
