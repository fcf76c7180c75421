"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024).

Pieces are processed from longest to shortest, and each is assigned to the open sequence with the smallest
remaining capacity that fits it; a segment tree over the remaining capacities finds that sequence in logarithmic
time. Pieces of equal length are interchangeable, so the packing plan depends only on the histogram of
piece lengths. A single plan therefore covers the whole corpus, and the result is independent of how
the data is partitioned. Spark then ranks the pieces and joins them to the plan.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tilth.llm.arrays import split_bytes
from tilth.llm.tokenising import TOKEN_ID_DTYPE, Vocabulary
from tilth.workspace import materialise

SEQUENCE_TOKENS = 2048


class Placement(NamedTuple):
    """One step of the packing plan for a given piece length.

    Starting at ``first_rank``, assign ``each`` pieces per sequence to consecutive sequences that
    begin at ``first_sequence`` and already contain ``filled`` tokens.
    """

    first_rank: int
    first_sequence: int
    each: int
    filled: int


class OpenSequences:
    """Ranges of sequence ids keyed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, remaining: int, sequences: range) -> None:
        """Register a range of sequences with the given remaining capacity."""
        if remaining and sequences:
            self.by_room[remaining].append(sequences)
            self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as (remaining capacity, sequence ids), or return None if nothing fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        remaining = node - self.leaves
        sequences = self.by_room[remaining].pop()
        self._update(remaining)
        return remaining, sequences

    def _update(self, remaining: int) -> None:
        node = self.leaves + remaining
        self.largest[node] = remaining if self.by_room[remaining] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def tokenise_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents and split those longer than ``capacity``. Return doc_id, piece, start, length and packed ids.

    Null or empty text yields one piece containing only the end token. Duplicate rows yield duplicate pieces.
    Rows with a null id and extra columns are dropped, and empty input returns an empty result.
    """
    token_bytes = TOKEN_ID_DTYPE.itemsize
    tokens = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", vocabulary.ids("text").alias("whole")
    )
    chunks = split_bytes("whole", capacity * token_bytes)
    return tokens.select("doc_id", posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / token_bytes).cast("long").alias("length"),
        "ids",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns based on each row's ``doc_id``, ``piece`` and ``length``.

    Other columns are preserved. Pieces of equal length are ordered deterministically by their ids.
    Raises ValueError if a length is null or not between 1 and ``capacity``.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    rows = materialise(
        unassigned.select(col("length").cast("long"), struct("*").alias("row"))
    )
    histogram = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    step_fields = ", ".join(f"{name}: long" for name in Placement._fields)
    plan = [
        (size, math.isqrt(histogram[size]), steps)
        for size, steps in plan_best_fit(histogram, capacity).items()
    ]
    plan = pieces.sparkSession.createDataFrame(
        plan, f"length long, shares long, steps array<struct<{step_fields}>>"
    )

    # Avoid skew, as a third of all pieces can have one length: rank its n pieces in sqrt(n) buckets, then add offsets.
    bucket = pmod(xxhash64("row.doc_id", "row.piece"), "shares")
    rows = rows.join(broadcast(plan.drop("steps")), "length").select(
        "length", bucket.alias("share"), "row"
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    counts = rows.groupBy("length", "share").count().withColumn("before", bucket_offset)
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "share").orderBy("row.doc_id", "row.piece")
    )
    ranked = rows.withColumn("within", rank_in_bucket - 1).join(
        counts.hint("merge"), ["length", "share"]
    )
    ranked = ranked.withColumn("rank", col("before") + col("within")).join(
        broadcast(plan), "length"
    )
    matching_step = element_at(
        F.filter("steps", lambda step: step["first_rank"] <= col("rank")), -1
    )
    return ranked.withColumn("step", matching_step).selectExpr(
        "row.*",
        "step.first_sequence + (rank - step.first_rank) DIV step.each AS sequence_id",
        "step.filled + (rank - step.first_rank) % step.each * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``doc_ids``, ``pieces``, ``lengths`` and packed ``ids``."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.piece").alias("pieces"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def plan_best_fit(
    histogram: Mapping[int, int], capacity: int
) -> dict[int, list[Placement]]:
    """Compute the best-fit decreasing placements for each piece length from a histogram of lengths.

    A sequence that has just received a piece remains the best fit, so it receives as many as fit, and
    sequences with equal remaining capacity are filled in one step. Each step at least halves that capacity,
    and each length adds at most three ranges, so the plan has ``O(capacity * log(capacity))`` steps
    regardless of the number of pieces.
    """
    plan = defaultdict(list)
    open_sequences = OpenSequences(capacity)
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            n_needed = -((rank - count) // (capacity // length))
            remaining, sequences = open_sequences.take_tightest(length) or (
                capacity,
                range(next_id, next_id + n_needed),
            )
            next_id = max(next_id, sequences.stop)
            pieces_per_sequence = remaining // length
            n_assigned = min(count - rank, pieces_per_sequence * len(sequences))
            plan[length].append(
                Placement(
                    rank, sequences.start, pieces_per_sequence, capacity - remaining
                )
            )
            n_filled, leftover_pieces = divmod(n_assigned, pieces_per_sequence)
            first_unused = n_filled + bool(leftover_pieces)
            open_sequences.add(
                remaining - pieces_per_sequence * length, sequences[:n_filled]
            )
            open_sequences.add(
                remaining - leftover_pieces * length, sequences[n_filled:first_unused]
            )
            open_sequences.add(remaining, sequences[first_unused:])
            rank += n_assigned
    return dict(plan)
