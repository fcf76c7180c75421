"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate byte-identical texts.
2. Count shingle frequencies across all texts. The frequencies are the cost model for signature
   allocation, and a shingle that occurs only once cannot match any other text.
3. Index and probe the ``pigeonhole`` signatures. The texts on one posting list form a candidate group
   (``circle``), identified by its leader, the most representative indexed text. This collapses the many
   posting lists of a near-duplicate cluster into a few groups. Any two similar texts share a group.
4. Partition the texts into tiles of bounded size. Tiles that share a candidate group form a comparison
   batch (``meeting``), which is verified on the actual words rather than their hashes.

Candidate pairs are never materialised as rows. For clustering, each tile is first compared only with
the leader of its primary group, and tiles connected by that pass are not compared with each other.
The cost is therefore linear in the size of a near-duplicate cluster, but quadratic for a set of texts
that all fall just below the similarity threshold.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from tilth.llm.arrays import (
    to_binary_array,
    distinct_by_row,
    flatten_numbers,
    to_list_array,
    counts_to_offsets,
)
from tilth.llm.packed_totals import PackedAggregator
from tilth.llm.pigeonhole import (
    Similarity,
    compute_intersection_sizes,
    generate_signatures,
)
from tilth.llm.words import Words
from tilth.operators.components import connected_components
from tilth.operators.lookups import join_salted
from tilth.workspace import Scratch, materialise

SENTINEL_ID = np.iinfo(np.int64).max
TEXTS_PER_TILE = 512
MIN_ROW_BYTES = 64


@dataclass(frozen=True)
class TaskSizes:
    """Target bytes of text per shingling block and per comparison tile. Neither affects the results."""

    block_bytes: int = 2**22
    tile_bytes: int = 2**20


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return each row's doc_id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle
    width has one shingle. A null or empty text has none and matches nothing. Duplicate rows are
    preserved; different texts with the same id may merge their clusters. Rows with a null id and all
    other columns are dropped. Empty input returns an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints, shingle_sets, candidates = _find_candidate_groups(
            docs, similarity, sizes, scratch
        )

        def find_edges(meetings: DataFrame) -> DataFrame:
            return scratch.store(
                _verify(meetings, similarity, _spanning_edges, "node long, root long")
            )

        components = connected_components(
            find_edges(_build_leader_comparisons(candidates, sizes, scratch)),
            "node",
            "root",
        )
        cross_edges = find_edges(
            _build_cross_component_comparisons(candidates, components, sizes, scratch)
        )
        if not cross_edges.isEmpty():
            components = connected_components(
                components.unionByName(cross_edges), "node", "root"
            )
        clustered = _with_component(shingle_sets, components).select(
            "fingerprint", "n_shingles", "component"
        )
        component = when(col("n_shingles") > 0, col("component")).otherwise(
            col("doc_id")
        )
        joined = join_salted(fingerprints, clustered, ["fingerprint"], "doc_id")
        return materialise(
            joined.select("doc_id", "n_shingles", component.alias("component_id"))
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return all similar pairs as ``doc_id`` < ``other_id``, with their ``jaccard`` similarity.

    Texts are handled as in ``cluster_near_duplicates``. Exact duplicates are represented by their
    smallest id, and the remaining duplicates are paired only with that id.
    """
    with Scratch(docs.sparkSession) as scratch:
        fingerprints, shingle_sets, candidates = _find_candidate_groups(
            docs, similarity, sizes, scratch
        )
        empty_components = docs.sparkSession.createDataFrame([], "node long, root long")
        comparisons = _build_cross_component_comparisons(
            candidates, empty_components, sizes, scratch
        )
        edges = _verify(
            comparisons,
            similarity,
            _all_edges,
            "doc_id long, other_id long, jaccard double",
        )
        canonical = shingle_sets.filter("n_shingles > 0").select(
            "fingerprint", "doc_id"
        )
        duplicates = join_salted(
            fingerprints.withColumnRenamed("doc_id", "other_id"),
            canonical,
            ["fingerprint"],
            "other_id",
        )
        return materialise(
            edges.union(
                duplicates.filter("doc_id < other_id").select(
                    "doc_id", "other_id", lit(1.0)
                )
            ).distinct()
        )


def _find_candidate_groups(
    docs: DataFrame, similarity: Similarity, sizes: TaskSizes, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, shingle counts per distinct text, and candidate groups for texts that may match."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    texts = texts.withColumn("fingerprint", unhex(sha2("text", 256)))
    fingerprints = scratch.store(
        texts.withColumn("bytes", octet_length("text") + MIN_ROW_BYTES).drop("text")
    )
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.max("bytes").alias("bytes")
    canonical = scratch.store(fingerprints.groupBy("fingerprint").agg(*dedup_aggs))
    shingle_sets = scratch.store(
        _count_shingles(
            texts, canonical, similarity, _count_blocks(fingerprints, sizes.block_bytes)
        )
    )
    eligible = shingle_sets.filter(
        similarity.may_link(col("n_shingles"), col("n_shared"))
    )
    candidates = _join_signatures(
        eligible, similarity, _count_blocks(eligible, sizes.block_bytes // 2)
    )
    effective_bytes = greatest("bytes", lit(sizes.tile_bytes // TEXTS_PER_TILE))
    return (
        fingerprints.drop("bytes"),
        shingle_sets,
        scratch.store(candidates.withColumn("bytes", effective_bytes)),
    )


def _count_blocks(df: DataFrame, block_bytes: int) -> int:
    return math.ceil((df.agg(F.sum("bytes")).first()[0] or 1) / block_bytes)


def _doc_bucket(n_buckets: Column | str) -> Column:
    """Hash ``doc_id`` into one of ``n_buckets`` blocks or tiles."""
    return pmod(xxhash64("doc_id"), n_buckets)


def _count_shingles(
    texts: DataFrame, canonical: DataFrame, similarity: Similarity, n_blocks: int
) -> DataFrame:
    """Return shingle counts per distinct text, plus the text and its shingle frequencies if it may have a match."""

    def emit_shingles(block: pa.Table):
        # The canonical rows are unioned into the same blocks as the texts, which avoids a join and its shuffle.
        canonical_rows = block.filter(pc.field("text").is_null())
        text_rows = block.filter(pc.field("text").is_valid())
        text = text_rows["text"].take(
            pc.index_in(
                canonical_rows["fingerprint"], text_rows["fingerprint"].combine_chunks()
            )
        )
        hashes, offsets = Words.of(text).shingle_hashes(similarity.width)
        return hashes, np.ones(len(hashes), np.float32), (canonical_rows, text, offsets)

    def attach_frequencies(state, frequencies: np.ndarray) -> pa.Table:
        canonical_rows, text, offsets = state
        n_shingles = np.diff(offsets)
        n_shared = np.diff(counts_to_offsets(frequencies > 1)[offsets])
        is_eligible = similarity.may_link(n_shingles, n_shared)
        return pa.table(
            {name: canonical_rows[name] for name in ("doc_id", "fingerprint", "bytes")}
            | {
                "n_shingles": n_shingles,
                "n_shared": n_shared,
                "text": pc.if_else(is_eligible, text, None),
            }
            | {
                "frequencies": pc.if_else(
                    is_eligible, to_binary_array(frequencies, offsets), None
                )
            }
        )

    blocks = texts.unionByName(canonical, allowMissingColumns=True).withColumn(
        "block", _doc_bucket(lit(n_blocks))
    )
    size_fields = "bytes int, n_shingles long, n_shared long"
    schema = f"doc_id long, fingerprint binary, {size_fields}, text string, frequencies binary"
    # Hash collisions can only overestimate a frequency, so they cause no false negatives.
    aggregator = PackedAggregator(
        np.add, np.dtype("<u4"), np.dtype("<f4"), math.ceil(n_blocks / 2)
    )
    return aggregator.apply(blocks, emit_shingles, attach_frequencies, schema)


def _join_signatures(
    shingle_sets: DataFrame, similarity: Similarity, n_blocks: int
) -> DataFrame:
    """Assign each text its candidate groups (``circles``), based on the probed posting lists it appears on.

    A group's id is the minimum ``badge`` among the list's indexed texts. ``badge`` is a sort key that
    identifies a text and ranks the most representative first. A text's smallest group id is its
    primary group (``home``).
    """

    def emit_signatures(block: pa.Table):
        hashes, offsets = Words.of(block["text"]).shingle_hashes(similarity.width)
        frequencies = flatten_numbers(block["frequencies"], "<f4")[0]
        is_shared = frequencies > 1
        keys, row_indices, is_probe = generate_signatures(
            similarity,
            np.diff(offsets),
            hashes[is_shared],
            frequencies[is_shared],
            counts_to_offsets(is_shared)[offsets],
        )
        sort_keys = np.where(
            is_probe, SENTINEL_ID, block["badge"].to_numpy()[row_indices]
        )
        return (
            keys,
            np.column_stack([sort_keys, np.where(is_probe, 0, SENTINEL_ID)]),
            (block, row_indices),
        )

    def attach_groups(state, aggregates: np.ndarray) -> pa.Table:
        block, row_indices = state
        matches = np.flatnonzero((aggregates != SENTINEL_ID).all(axis=1))
        matches = matches[np.argsort(row_indices[matches], kind="stable")]
        groups = distinct_by_row(
            aggregates[matches, 0],
            counts_to_offsets(
                np.bincount(row_indices[matches], minlength=block.num_rows)
            ),
        )
        return block.drop_columns(["frequencies", "block"]).append_column(
            "circles", to_list_array(*groups)
        )

    # The text with the lowest fraction of unique shingles is the most likely to match the rest of its group.
    uniqueness = floor(127 * sqrt(1 - col("n_shared") / col("n_shingles")))
    blocks = shingle_sets.select(
        "doc_id",
        (
            shiftleft(uniqueness, 55) + shiftrightunsigned(xxhash64("fingerprint"), 9)
        ).alias("badge"),
        similarity.may_link_upwards(col("n_shingles"), col("n_shared")).alias(
            "indexed"
        ),
        "bytes",
        "text",
        "frequencies",
        _doc_bucket(lit(n_blocks)).alias("block"),
    )
    schema = "doc_id long, badge long, indexed boolean, bytes int, text string, circles array<long>"
    aggregator = PackedAggregator(
        np.minimum, np.dtype("<u8"), np.dtype(("<i8", 2)), n_blocks
    )
    candidates = aggregator.apply(
        blocks, emit_signatures, attach_groups, schema
    ).filter("size(circles) > 0")
    return candidates.withColumn("home", array_min("circles"))


def _tile_count(sizes: TaskSizes) -> Column:
    return least(ceil(F.sum("bytes") / sizes.tile_bytes), count("*")).alias("tiles")


def _explode_tile_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _build_leader_comparisons(
    candidates: DataFrame, sizes: TaskSizes, scratch: Scratch
) -> DataFrame:
    """Partition each primary group into tiles and replicate the group's leader to every tile."""
    members = candidates.filter("home != badge")
    tile_counts = scratch.store(members.groupBy("home").agg(_tile_count(sizes)))
    tiled = join_salted(members, tile_counts, ["home"], "doc_id").withColumn(
        "tile", _doc_bucket("tiles")
    )
    leaders = (
        candidates.withColumn("home", col("badge"))
        .join(tile_counts, "home")
        .withColumn("tile", _explode_tile_ids("tiles"))
    )
    return tiled.unionByName(leaders).select(
        xxhash64("home", "tile").alias("meeting"), "doc_id", "text"
    )


def _build_cross_component_comparisons(
    candidates: DataFrame, components: DataFrame, sizes: TaskSizes, scratch: Scratch
) -> DataFrame:
    """Build a comparison batch for every pair of tiles that could contain an edge between components.

    Within a primary group, each large component gets its own subgroup (``party``) and the small ones
    share one. Two subgroups are compared tile by tile if they have different components in the same
    candidate group and at least one of the two is indexed.
    """
    assigned = scratch.store(_with_component(candidates.drop("text"), components))
    component_sizes = assigned.groupBy("home", "component").agg(
        F.sum("bytes").alias("together")
    )
    assigned = join_salted(assigned, component_sizes, ["home", "component"], "doc_id")
    large_component = when(col("together") >= sizes.tile_bytes // 2, col("component"))
    assigned = scratch.store(
        assigned.withColumn("party", xxhash64("home", "indexed", large_component))
    )
    memberships = assigned.withColumn("circle", explode("circles")).groupBy(
        "circle", "party", "indexed"
    )
    memberships = scratch.store(
        memberships.agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        )
    )
    mixed_groups = (
        memberships.groupBy("circle")
        .agg((F.min("low") < F.max("high")).alias("divided"))
        .filter("divided")
    )
    index_side = join_salted(
        memberships.filter("indexed"), mixed_groups, ["circle"], "party"
    )
    index_side = index_side.select(
        "circle", struct("party", "low", "high").alias("host")
    )
    cross_component = join_salted(memberships, index_side, ["circle"], "party").filter(
        "least(low, host.low) < greatest(high, host.high)"
    )
    subgroup_pairs = cross_component.selectExpr(
        "stack(2, party, host.party, host.party, party) AS (party, other)"
    ).distinct()
    tile_counts = assigned.groupBy("party").agg(_tile_count(sizes))
    subgroup_pairs = scratch.store(
        subgroup_pairs.join(tile_counts, "party").join(
            tile_counts.toDF("other", "other_tiles"), "other"
        )
    )
    replicated = join_salted(assigned, subgroup_pairs, ["party"], "doc_id").withColumn(
        "other_tile", _explode_tile_ids("other_tiles")
    )
    tile_keys = xxhash64("party", _doc_bucket("tiles")), xxhash64("other", "other_tile")
    replicated = replicated.select(
        xxhash64(least(*tile_keys), greatest(*tile_keys)).alias("meeting"), "doc_id"
    )
    return replicated.join(candidates.select("doc_id", "text"), "doc_id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _verify(
    meetings: DataFrame,
    similarity: Similarity,
    report: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Compute exact pairwise Jaccard similarities within each comparison batch.

    ``report`` builds the output rows from the batch's ids, adjacency matrix and similarity matrix.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        shingle_ids, offsets = Words.of(batch["text"]).shingle_numbers(similarity.width)
        intersection = compute_intersection_sizes(shingle_ids, offsets)
        union = np.add.outer(np.diff(offsets), np.diff(offsets)) - intersection
        linked = 100 * intersection >= similarity.percent * union
        return pa.table(
            report(batch["doc_id"].to_numpy(), linked, intersection / union)
        )

    return meetings.groupBy("meeting").applyInArrow(verify_batch, schema)


def _all_edges(ids: np.ndarray, linked: np.ndarray, jaccard: np.ndarray) -> dict:
    left, right = np.nonzero(linked & (ids[:, None] < ids))
    return {
        "doc_id": ids[left],
        "other_id": ids[right],
        "jaccard": jaccard[left, right],
    }


def _spanning_edges(ids: np.ndarray, linked: np.ndarray, _: np.ndarray) -> dict:
    """Map each text to the smallest id reachable within its batch, emitting one row per non-root text, not per pair."""
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    return {"node": ids[roots != ids], "root": roots[roots != ids]}
