"""Vectorised recurrences over series in which each step depends on the previous result."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

ROWS_AT_ONCE = 2**19


@dataclass(frozen=True)
class SeriesBatch:
    """A batch of complete, concatenated series: series ``i`` has ``lengths[i]`` rows at offset ``starts[i]``."""

    starts: np.ndarray
    lengths: np.ndarray

    def scan(
        self,
        step_fn: Callable[..., tuple],
        initial_state: Sequence,
        *inputs: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Compute ``state = step_fn(previous_state, *inputs)`` for each row; return one array per state component.

        Each step is vectorised across all series, so Python is called once per position rather than per row.
        """
        states = np.empty((len(initial_state), self.lengths.sum()))
        start_indices, stride = (
            (self.starts + self.lengths - 1, -1) if backwards else (self.starts, 1)
        )
        start_states = [
            np.broadcast_to(component, states.shape[1])[start_indices]
            for component in initial_state
        ]
        for offset in range(self.lengths.max()):
            row_indices = start_indices[self.lengths > offset] + stride * offset
            previous_states = (
                states[:, row_indices - stride] if offset else start_states
            )
            states[:, row_indices] = step_fn(
                previous_states, *(values[row_indices] for values in inputs)
            )
        return states

    def quantile(self, values: np.ndarray, probability: float) -> np.ndarray:
        """Return the interpolated quantile of each series, repeated for each of its rows."""
        sorted_values = values[
            np.lexsort((values, np.repeat(self.starts, self.lengths)))
        ]
        positions = self.starts + probability * (self.lengths - 1)
        return np.repeat(
            np.interp(positions, np.arange(len(values)), sorted_values), self.lengths
        )


def map_series(
    df: DataFrame,
    key_col: str,
    order_col: str,
    compute_fn: Callable[..., Iterable],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the double columns ``output_cols = compute_fn(series, *input_cols)``, in batches of complete series.

    A series is the rows sharing an integer ``key_col``, sorted by ``order_col``. Its size must be bounded
    (e.g. one row per calendar day), as each task buffers ``ROWS_AT_ONCE`` rows plus the rest of the last series.
    """

    def append_output_columns(table: pa.Table) -> list[pa.RecordBatch]:
        _, starts, lengths = np.unique(
            table[key_col].to_numpy(), return_index=True, return_counts=True
        )
        results = compute_fn(
            SeriesBatch(starts, lengths),
            *(table[name].to_numpy() for name in input_cols),
        )
        for name, values in zip(output_cols, results, strict=True):
            table = table.append_column(name, pa.array(values, pa.float64()))
        return table.to_batches()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_AT_ONCE:
                table = pa.Table.from_batches(buffer)
                if last_series_start := int(
                    np.searchsorted(
                        table[key_col].to_numpy(), table[key_col][-1].as_py()
                    )
                ):
                    yield from append_output_columns(table[:last_series_start])
                    buffer = table[last_series_start:].to_batches()
        if buffer:
            yield from append_output_columns(pa.Table.from_batches(buffer))

    schema = StructType(
        [*df.schema.fields, *[StructField(name, DoubleType()) for name in output_cols]]
    )
    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(process_partition, schema)
    )
