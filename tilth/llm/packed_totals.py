"""Aggregate by key and join the results back to the input, when there are too many keys to shuffle one row per key."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilth.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_numbers,
    run_start_mask,
)


@dataclass(frozen=True)
class PackedAggregator:
    """Aggregates values by 64-bit hash key across all blocks of a table.

    Each block is pre-aggregated map-side, so even a hot key is shuffled only once per block. A block
    sends one packed row to each key bucket and receives one back. A 32-bit ``key_type`` halves the
    shuffle size, but about one key in a thousand then collides with another in its bucket.
    """

    combine: np.ufunc
    key_type: np.dtype
    value_type: np.dtype
    buckets: int

    def apply(
        self,
        df: DataFrame,
        map_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, Any]],
        finalise_fn: Callable[[Any, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Aggregate across all blocks and return the output of ``finalise_fn`` for each ``block`` group.

        ``map_fn`` returns a block's keys, values and arbitrary state. It runs twice and must return the
        same keys for the same rows regardless of row order. ``finalise_fn`` receives the state and the
        global aggregate for each key.
        """

        def pre_aggregate(block_key: tuple, table: pa.Table) -> pa.Table:
            keys, aggregates, _ = self._reduce(*map_fn(table)[:2])
            buckets = (
                (keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
            ).astype(np.int64)
            offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(keys))
            return pa.table(
                {
                    "block": np.full(len(offsets) - 1, block_key[0].as_py()),
                    "bucket": buckets[offsets[:-1]],
                    "keys": to_binary_array(keys.astype(self.key_type), offsets),
                    "values": to_binary_array(aggregates, offsets),
                }
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            keys, offsets = flatten_numbers(partials["keys"], self.key_type)
            _, aggregates, inverse = self._reduce(keys, self._values(partials))
            return partials.select(["block", "bucket"]).append_column(
                "values", to_binary_array(aggregates[inverse], offsets)
            )

        def finalise_block(table: pa.Table, merged: pa.Table) -> pa.Table:
            keys, _, state = map_fn(table)
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            aggregates = self._values(merged.sort_by("bucket"))
            if len(aggregates) != len(unique_keys):
                raise ValueError(
                    "the input changed between two reads; write it to a table first"
                )
            return finalise_fn(state, aggregates[inverse])

        blocks = df.repartition("block")
        partials = blocks.groupBy("block").applyInArrow(
            pre_aggregate, "block long, bucket long, keys binary, values binary"
        )
        merged = partials.groupBy("bucket").applyInArrow(
            merge_partials, "block long, bucket long, values binary"
        )
        return (
            blocks.groupBy("block")
            .cogroup(merged.groupBy("block"))
            .applyInArrow(finalise_block, schema)
        )

    def _reduce(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted unique keys, their aggregates, and each input key's index into the unique keys."""
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        return (
            keys[order[is_run_start]],
            self.combine.reduceat(values[order], np.flatnonzero(is_run_start)),
            inverse,
        )

    def _values(self, table: pa.Table) -> np.ndarray:
        return np.frombuffer(flatten_bytes(table["values"])[0], self.value_type)
