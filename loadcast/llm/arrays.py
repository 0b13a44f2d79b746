"""NumPy and Arrow helpers for tasks that store many texts as one flat array with offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fibonacci hashing multiplier (2**64 / golden ratio): an odd constant that disperses nearby values.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element, given the item lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_into_chunks(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items by ``max_length``; return each chunk's item index, relative offset and length."""
    n_chunks = -(-lengths // max_length)
    item_idx = parent_indices(n_chunks)
    start = concat_ranges(0, n_chunks) * max_length
    return item_idx, start, np.minimum(lengths[item_idx] - start, max_length)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably ``argsort`` non-negative integers; much faster if key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1


def iter_slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items, each exceeding ``target_size`` by at most its last item."""
    bounds = find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, stop) for start, stop in pairwise(bounds))


def byte_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, and their offsets."""
    offsets = lengths_to_offsets(byte_lengths(values))
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    start = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, values.offset + 1
    )[-1]
    return np.frombuffer(data, np.uint8, offsets[-1], start), offsets


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty batches with up to roughly ``target_bytes`` in ``column``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_slices_by_size(byte_lengths(batch[column]), target_bytes)
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    target_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`rebatch_by_size` to rows sorted by integer ``keys``, never splitting a group."""
    pending = []
    for batch in rebatch_by_size(batches, column, target_bytes):
        last_group_start = int(
            find_run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        )
        is_same_group = pending and all(
            pending[-1][key][-1] == batch[key][-1] for key in keys
        )
        if not is_same_group and (pending or last_group_start):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
