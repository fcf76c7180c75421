"""Tests for the pigeonhole Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_words import reference_shingles
from tilth.llm import jaccard_join
from tilth.llm.arrays import counts_to_offsets, splitmix64
from tilth.llm.jaccard_join import (
    TaskSizes,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tilth.llm.jobs import near_copies, read_corpus_table
from tilth.llm.pigeonhole import Similarity, allocate_probes, generate_signatures

SMALL_TASKS = TaskSizes(block_bytes=20_000, tile_bytes=4_000)


def reference_similar_pairs(
    sets: list[set], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    pairs = itertools.combinations(range(len(sets)), 2)
    candidates = ((a, b) for a, b in pairs if not sets[a].isdisjoint(sets[b]))
    return [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def reference_components(texts: list) -> list[tuple]:
    sets, roots = [reference_shingles(text) for text in texts], list(range(len(texts)))
    for a, b in reference_similar_pairs(sets):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = [min_root if root == max_root else root for root in roots]
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def tangled() -> list:
    """Build clusters at and near the threshold, a chain of successive edits, and texts dominated by boilerplate."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
        "É",
        "é",
    ]
    for num_words in (20, 60, 150, 700):
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 30))
            for _ in range(25)
        ]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    boilerplate = generate_text(rng, 80)
    boundary_words = generate_text(rng, 104).split()
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 40))}" for _ in range(40)
    ]
    texts += [
        *edit_chain,
        " ".join(boundary_words),
        " ".join(boundary_words[:79]),
        " ".join(boundary_words[26:]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng, sets = random.Random(percent), []
    for group_id in range(40):
        universe = range(
            1000 * group_id, 1000 * group_id + rng.choice([2, 5, 9, 20, 60, 200])
        )
        keep_prob = rng.uniform(percent / 100, 1)
        sets += [
            {*(x for x in universe if rng.random() < keep_prob), universe[0]}
            for _ in range(8)
        ]
    counts = Counter(x for members in sets for x in members)
    shared_elements = [[x for x in members if counts[x] > 1] for members in sets]
    flat_elements = np.array([x for members in shared_elements for x in members])
    sizes = np.array(list(map(len, sets)))
    frequencies = np.array([counts[x] for x in flat_elements])
    keys, set_ids, is_probe = generate_signatures(
        Similarity(percent),
        sizes,
        splitmix64(flat_elements),
        frequencies,
        counts_to_offsets(list(map(len, shared_elements))),
    )
    similar_pairs = reference_similar_pairs(sets, percent)
    assert len(similar_pairs) > 100
    for pair in similar_pairs:
        smaller, larger = sorted(pair, key=sizes.__getitem__)
        assert set(keys[(set_ids == larger) & is_probe]) & set(
            keys[(set_ids == smaller) & ~is_probe]
        )


def test_probe_allocation_avoids_empty_and_frequent_segments():
    segment_ids = np.array([1, 1, 2, 2, 3])
    frequencies = np.array([900, 900, 2, 3, 2])
    assert allocate_probes(
        segment_ids, frequencies, np.array([0, 4]), np.array([3])
    ).tolist() == [0, 0, 2, 1]


def test_clusters_match_brute_force_with_small_tasks(spark, tangled):
    rows = [*enumerate(tangled), (5, tangled[5]), (None, tangled[6])]
    expected = reference_components(tangled)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), sizes=SMALL_TASKS),
        [*expected, expected[5]],
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, tangled):
    sets = [reference_shingles(text) for text in tangled]
    first_index = [tangled.index(text) for text in tangled]
    pairs = [
        (a, b)
        for a, b in reference_similar_pairs(sets)
        if first_index[a] == a and first_index[b] in (a, b)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    assert_same_rows(
        find_similar_pairs(documents(spark, tangled), sizes=SMALL_TASKS), expected
    )


def test_verification_cost_is_linear_for_large_cluster_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_verify = jaccard_join._verify
    group_sizes = []
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)] + [
        f"{boilerplate} {generate_text(rng, 20)}" for _ in range(1500)
    ]

    def spy_verify(candidates_df, *args):
        group_sizes.extend(
            count for _, count in candidates_df.groupBy("meeting").count().collect()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), sizes=TaskSizes(block_bytes=300_000, tile_bytes=30_000)
    )
    assert (
        clusters_df.filter("component_id = IF(doc_id < 1500, 0, doc_id)").count()
        == 3000
    )
    assert sum(group_sizes) < 2 * len(texts) and max(group_sizes) < 150


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = [
        text
        for (text,) in collect_tuples(
            read_corpus_table(spark, sample_dir).orderBy("doc_id").select("text")
        )
    ]
    assert_same_rows(near_copies(spark, sample_dir), reference_components(texts))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_near_duplicates(spark, texts):
    assert_same_rows(
        cluster_near_duplicates(documents(spark, texts)), reference_components(texts)
    )
