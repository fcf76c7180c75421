"""Exact top-k inner product search, pruned with the bounds of LEMP and FEXIPRO (Teflioudi 2015; Li 2017).

Candidates are scanned in descending norm order. A query terminates early once its norm times
theirs cannot reach its k-th best score. Until then, vectors are compared in the singular vector basis,
where the leading coordinates account for most of an inner product: a pair is scored only if that partial
sum, plus the Cauchy-Schwarz bound on the residual, can reach the k-th best. Scores are exact integers;
floating point is used only for pruning, with a safety margin.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    create_map,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tilth.llm.arrays import to_list_array, concat_ranges
from tilth.workspace import materialise

BLOCK_VALUES = 2**22
CHUNK_ROWS = 512
QUERY_BATCH_SIZE = 1024
BANDS_PER_DOUBLING = 4
RETAINED_ENERGY_RATIO = 0.8
MARGIN = 1e-9
NO_SCORE = np.iinfo(np.int64).min + 1


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    values = transform(vector, lambda x: x.cast("double"))
    is_valid = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_valid, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates: query_id, rank (1-based), vec_id and score. Ties go to the smaller id.

    Both inputs need ``vec_id`` and an integer ``vector``. Rows with a null id, vector or component
    are dropped, shorter vectors are zero-padded, and rows are deduplicated by id, keeping the
    lexicographically greatest vector. ``skip_own`` excludes the candidate with the query's id.
    Other columns are ignored, and an empty input gives an empty result. Raises if a score could overflow 64 bits.

    Neither input has to be small. Both are partitioned into blocks of about ``block_values`` components,
    with candidates first banded by norm. A query searches only the bands that can reach its k-th best score
    among a sample of high-norm candidates. A vector is shuffled once for each block it is paired with.
    """
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    stats_exprs = (
        F.count("*").alias("rows"),
        F.max("norm").alias("longest"),
        F.max(size("vector")).alias("width"),
    )
    band_stats = candidates.groupBy("band").agg(*stats_exprs).collect()
    query_stats = queries.agg(*stats_exprs).first()
    if not band_stats or not query_stats.rows:
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if query_stats.longest * max(row.longest for row in band_stats) >= 2**62:
        raise ValueError(
            "these vectors are too long for 64-bit scores; quantise them with a smaller scale"
        )
    dim = max(1, query_stats.width, *(row.width for row in band_stats))
    search = BlockSearch(_compute_top_singular_vectors(candidates, dim), k, skip_own)
    block_rows = max(1, block_values // dim)
    num_query_blocks = math.ceil(query_stats.rows / block_rows)
    # Reduce the block size if there would otherwise be fewer blocks than cores.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    block_rows = min(
        block_rows,
        math.ceil(sum(row.rows for row in band_stats) * num_query_blocks / parallelism),
    )

    blocks_per_band = create_map(
        *(
            lit(value).cast("long")
            for row in band_stats
            for value in (row.band, math.ceil(row.rows / block_rows))
        )
    )
    replicated_candidates = candidates.select(
        explode(sequence(lit(0), lit(num_query_blocks - 1).cast("long"))).alias(
            "query_block"
        ),
        "band",
        pmod(xxhash64("vec_id"), blocks_per_band[col("band")]).alias("part"),
        "vec_id",
        "vector",
    )
    band_max_norms = array(
        *(
            struct(
                lit(row.band).cast("long").alias("band"),
                lit(row.longest).alias("longest"),
            )
            for row in band_stats
        )
    )
    probes = _with_score_lower_bounds(
        queries,
        _sample_high_norm_candidates(candidates, band_stats, CHUNK_ROWS + k),
        search,
    )
    can_reach_lower_bound = col("norm") * col("longest") * (1 + MARGIN) >= col("floor")
    probes = probes.select("*", inline(band_max_norms)).filter(can_reach_lower_bound)
    probes = probes.select(
        pmod(xxhash64("vec_id"), lit(num_query_blocks)).alias("query_block"),
        "band",
        explode(sequence(lit(0), blocks_per_band[col("band")] - 1)).alias("part"),
        "vec_id",
        "vector",
        "floor",
    )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        scores, ids = search.best(
            query_block, candidate_block, query_block["floor"].to_numpy()
        )
        rows, ranks = np.nonzero(scores != NO_SCORE)
        return pa.table(
            {
                "query_id": query_block["vec_id"].take(rows),
                "vec_id": ids[rows, ranks],
                "score": scores[rows, ranks],
            }
        )

    block_keys = ["query_block", "band", "part"]
    blocks = probes.groupBy(block_keys).cogroup(
        replicated_candidates.groupBy(block_keys)
    )
    block_top_k = blocks.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class BlockSearch:
    """Top-k search within one block of candidates. ``directions`` holds the leading singular vectors as columns."""

    directions: np.ndarray
    k: int
    skip_own: bool

    def best(
        self, queries: pa.Table, candidates: pa.Table, lower_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top-k candidates that reach its lower bound, best first."""
        query_ids = queries["vec_id"].to_numpy()
        ids = candidates["vec_id"].to_numpy()
        query_vectors, vectors = (
            _to_matrix(table["vector"], len(self.directions))
            for table in (queries, candidates)
        )
        (query_norms, query_bounds), (norms, bounds) = self._bounding(
            query_vectors
        ), self._bounding(vectors)
        best_scores = np.full((len(query_vectors), self.k), NO_SCORE)
        best_ids = np.zeros((len(query_vectors), self.k), np.int64)
        order = np.lexsort((ids, -norms))
        for start in range(0, len(order), CHUNK_ROWS):
            chunk = order[start : start + CHUNK_ROWS]
            thresholds = np.maximum(lower_bounds, best_scores[:, -1])
            active = np.flatnonzero(
                query_norms * norms[chunk[0]] * (1 + MARGIN) >= thresholds
            )
            if not len(active):
                break
            for batch in np.array_split(
                active, math.ceil(len(active) / QUERY_BATCH_SIZE)
            ):
                unpruned = np.flatnonzero(
                    query_bounds[batch] @ bounds[chunk].T
                    >= thresholds[batch, None].astype(float)
                )
                rows = batch[unpruned // len(chunk)]
                columns = chunk[unpruned % len(chunk)]
                scores = _products(query_vectors, rows, vectors, columns)
                is_eligible = (scores >= thresholds[rows]) & ~(
                    self.skip_own & (query_ids[rows] == ids[columns])
                )
                self._merge(
                    best_scores,
                    best_ids,
                    rows[is_eligible],
                    scores[is_eligible],
                    ids[columns[is_eligible]],
                )
        return best_scores, best_ids

    def _bounding(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms, and reduced vectors whose inner products equal partial sum + residual bound + margin."""
        projected = vectors @ self.directions
        norms, residual_norms = (
            np.linalg.norm(x, axis=1)
            for x in (vectors, vectors - projected @ self.directions.T)
        )
        return norms, np.column_stack(
            [projected, residual_norms, norms * math.sqrt(MARGIN)]
        )

    def _merge(
        self,
        best_scores: np.ndarray,
        best_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        updated_rows = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(updated_rows, self.k)])
        scores = np.append(scores, best_scores[updated_rows])
        ids = np.append(ids, best_ids[updated_rows])
        order = np.lexsort((ids, -scores, rows))
        top_k_indices = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        best_scores[updated_rows], best_ids[updated_rows] = (
            scores[top_k_indices],
            ids[top_k_indices],
        )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    band = floor(log2(col("norm") + 1) * BANDS_PER_DOUBLING)
    return materialise(deduplicated.withColumn("norm", sqrt(squared_norm))).withColumn(
        "band", band
    )


def _compute_top_singular_vectors(candidates: DataFrame, dim: int) -> np.ndarray:
    """Compute the right singular vectors that capture ``RETAINED_ENERGY_RATIO`` of the energy, via the Gram matrix."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(np.float64)
            gram += vectors.T @ vectors
        yield pa.record_batch(
            {"gram": to_list_array(gram.ravel(), np.array([0, gram.size]))}
        )

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "gram array<double>"
    )
    gram_entries = (
        partial_grams.select(posexplode("gram"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    singular_vectors, energies, _ = np.linalg.svd(
        gram_entries.sort_by("pos")["total"].to_numpy().reshape(dim, dim)
    )
    return singular_vectors[
        :,
        : np.searchsorted(np.cumsum(energies), RETAINED_ENERGY_RATIO * energies.sum())
        + 1,
    ]


def _sample_high_norm_candidates(
    candidates: DataFrame, band_stats: Sequence[Row], count: int
) -> pa.Table:
    """Collect about ``count`` candidates from the highest norm bands, downsampling the cutoff band before sorting."""
    cumulative_rows = 0
    for cutoff in sorted(band_stats, reverse=True):
        cumulative_rows += cutoff.rows
        if cumulative_rows >= count:
            break
    is_sampled = (col("band") == cutoff.band) & (
        pmod(xxhash64("vec_id"), lit(cutoff.rows)) < 2 * count
    )
    return (
        candidates.filter((col("band") > cutoff.band) | is_sampled)
        .orderBy(desc("norm"))
        .limit(count)
        .toArrow()
    )


def _with_score_lower_bounds(
    queries: DataFrame, candidate_sample: pa.Table, search: BlockSearch
) -> DataFrame:
    """Add ``floor``, each query's k-th best score in ``candidate_sample``, as a lower bound on its top-k scores."""

    def add_lower_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                scores, _ = search.best(
                    chunk, candidate_sample, np.full(chunk.num_rows, NO_SCORE)
                )
                yield chunk.append_column("floor", pa.array(scores[:, -1]))

    return queries.drop("band").mapInArrow(
        add_lower_bounds, "vec_id long, vector array<long>, norm double, floor long"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros(len(vectors) * dim, np.int64)
    if len(vectors):
        indices = concat_ranges(
            np.arange(len(vectors)) * dim, pc.list_value_length(vectors).to_numpy()
        )
        matrix[indices] = pc.list_flatten(vectors).to_numpy()
    return matrix.reshape(-1, dim)


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the exact inner products of the given index pairs, in batches to bound memory use."""
    scores = np.empty(len(rows), np.int64)
    batch_size = max(1, 2**16 // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
    return scores
