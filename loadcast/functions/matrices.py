"""Conversions between fixed-length ``array<double>`` Spark columns and NumPy matrices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list. Nulls become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row. NaN becomes null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def iter_column_chunks(
    batches: Iterable[pa.RecordBatch], cells: int
) -> Iterator[np.ndarray]:
    """Yield a partition's first column as transposed matrices of about ``cells`` values each.

    All chunks share one buffer, so each is valid only until the iterator advances.
    """
    buffer, n_buffered = None, 0
    for batch in filter(len, batches):
        remaining = to_matrix(batch.column(0))
        if buffer is None:
            buffer = np.empty((remaining.shape[1], max(1, cells // remaining.shape[1])))
        while len(remaining):
            head, remaining = np.split(remaining, [buffer.shape[1] - n_buffered])
            buffer[:, n_buffered : n_buffered + len(head)] = head.T
            n_buffered = (n_buffered + len(head)) % buffer.shape[1]
            if not n_buffered:
                yield buffer
    if n_buffered:
        yield buffer[:, :n_buffered]


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], column: Column | str
) -> Column:
    """Apply a matrix function to an array column. ``func`` must return one row per input row."""

    def apply(list_array: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(list_array)))

    # Marked non-deterministic only to stop the optimizer from evaluating the UDF once per use.
    return F.arrow_udf(apply, "array<double>").asNondeterministic()(column)
