import tracemalloc

import numpy as np
import pyarrow as pa

from loadcast.functions.matrices import iter_column_chunks, to_list_array


def as_batches(matrices):
    return [pa.record_batch([to_list_array(matrix)], ["vector"]) for matrix in matrices]


def test_chunks_contain_each_row_once_regardless_of_batch_size():
    rows = np.arange(300.0).reshape(-1, 3)
    batches = as_batches(np.split(rows, [0, 3, 8, 61]))
    chunks = [chunk.copy() for chunk in iter_column_chunks(batches, cells=24)]
    assert max(chunk.size for chunk in chunks) == 24
    np.testing.assert_array_equal(np.hstack(chunks), rows.T)


def test_peak_memory_is_bounded_by_chunk_size():
    batches = as_batches([np.ones((1000, 100))] * 50)
    max_cells = 1_000_000
    tracemalloc.start()
    try:
        total = sum(chunk.sum() for chunk in iter_column_chunks(batches, max_cells))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total == 5_000_000 and peak_bytes < 1.2 * 8 * max_cells
