"""Build the tree training set: one row per example, with each feature discretised into bins."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.matrices import to_matrix
from loadcast.layout import HOURS, METER_DAY_KEYS, hourly_columns
from loadcast.runtime import new_scratch_path

# As in MLlib, each feature has up to 32 bins, with edges computed from a sample of about 10,000 rows.
N_BINS = 32
_BIN_EDGE_SAMPLE_ROWS = 10_000

LABEL_COLUMNS = hourly_columns("tload")
_BLOCK_FIELDS = {
    **dict.fromkeys(["key", "bins", *LABEL_COLUMNS], "binary"),
    **dict.fromkeys(["lowest", "highest"], "array<double>"),
}

# Rows are packed into blocks that load into NumPy with no per-row overhead. Small files let later
# scans distribute the data evenly across tasks.
_BLOCK_ROWS = 2_500
_BLOCKS_PER_FILE = 8
_CHUNK_ROWS = 160_000

# Every tree level transfers all blocks to the Python workers. The transfer costs several times more
# per byte than decompression, so blocks stay compressed until they reach Python.
_COMPRESSION_CODEC = "zstd"
_SIZE_PREFIX_BYTES = 4


@dataclass(frozen=True)
class TreeTrainingSet:
    """Binned rows (``blocks``), per-feature bin edges (``borders``) and each label's min and max.

    A block holds its rows' ``key`` (a hash of the meter-day), ``bins`` and ``LABEL_COLUMNS``.
    These columns are compressed; read them with :func:`decompress_blocks`.
    """

    blocks: DataFrame
    n_rows: int
    borders: list[np.ndarray]
    lowest: list[float]
    highest: list[float]


def build_tree_training_set(train_df: DataFrame) -> TreeTrainingSet:
    """Bin ``features`` and write the rows to a scratch table shared by all hours and families.

    The result is independent of the input's row order and partitioning. The input must not be empty.
    """
    spark = train_df.sparkSession
    n_rows = train_df.count()
    keyed_df = train_df.select(
        F.xxhash64(*METER_DAY_KEYS).alias("key"), "features", "tload_curve"
    )
    sample = (
        keyed_df.filter(F.pmod("key", F.lit(n_rows)) < _BIN_EDGE_SAMPLE_ROWS)
        .select("features")
        .toArrow()
    )
    bin_edges = [
        _compute_bin_edges(values)
        for values in to_matrix(sample["features"].combine_chunks()).T
    ]

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = bin_features(to_matrix(batch["features"]), bin_edges)
            labels = to_matrix(batch["tload_curve"])
            columns = [batch["key"].to_numpy(), bins, *labels.T]
            for start in range(0, len(batch), _BLOCK_ROWS):
                rows = slice(start, start + _BLOCK_ROWS)
                block = [_compress(column[rows].tobytes()) for column in columns]
                block += [labels[rows].min(axis=0), labels[rows].max(axis=0)]
                yield pa.record_batch([[value] for value in block], list(_BLOCK_FIELDS))

    schema = ", ".join(map(" ".join, _BLOCK_FIELDS.items()))
    path = new_scratch_path(spark, "binned")
    writer = keyed_df.mapInArrow(encode_blocks, schema).write.option(
        "maxRecordsPerFile", _BLOCKS_PER_FILE
    )
    writer.parquet(path, compression="none")
    blocks_df = spark.read.schema(schema).parquet(path)
    label_min, label_max = blocks_df.agg(
        F.array(*(F.min(F.get("lowest", hour)) for hour in HOURS)),
        F.array(*(F.max(F.get("highest", hour)) for hour in HOURS)),
    ).first()
    return TreeTrainingSet(blocks_df, n_rows, bin_edges, label_min, label_max)


def bin_features(features: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Return each value's bin index, which is the number of bin edges below it.

    With so few edges, comparing against all of them is faster than a binary search.
    """
    bins = np.empty(features.shape, np.uint8)
    for feature, edges in enumerate(bin_edges):
        is_above_edge = np.ascontiguousarray(features[:, feature]) > edges[:, None]
        bins[:, feature] = is_above_edge.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return bins


def decompress_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress stored blocks of keys, bins and selected labels, one block at a time."""
    for batch in batches:
        for block in zip(*batch.columns):
            columns = [
                pa.array([_decompress(value.as_buffer())], pa.binary())
                for value in block
            ]
            yield pa.record_batch(columns, batch.column_names)


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield decompressed blocks as ``(keys, bins, *labels)`` arrays in chunks of bounded size."""

    def concat_blocks(blocks: list[list[pa.Buffer]]) -> tuple[np.ndarray, ...]:
        keys, bins, *labels = map(b"".join, zip(*blocks))
        keys = np.frombuffer(keys, np.uint64)
        bins = np.frombuffer(bins, np.uint8).reshape(len(keys), -1)
        return keys, bins, *map(np.frombuffer, labels)

    buffered_blocks, n_rows = [], 0
    for block in (block for batch in batches for block in zip(*batch.columns)):
        buffered_blocks.append([value.as_buffer() for value in block])
        n_rows += len(np.frombuffer(buffered_blocks[-1][0], np.uint64))
        if n_rows >= _CHUNK_ROWS:
            yield concat_blocks(buffered_blocks)
            buffered_blocks, n_rows = [], 0
    if buffered_blocks:
        yield concat_blocks(buffered_blocks)


def _compress(payload: bytes) -> bytes:
    return len(payload).to_bytes(_SIZE_PREFIX_BYTES) + pa.compress(
        payload, _COMPRESSION_CODEC, asbytes=True
    )


def _decompress(payload: pa.Buffer) -> bytes:
    size = int.from_bytes(payload[:_SIZE_PREFIX_BYTES].to_pybytes())
    return pa.decompress(
        payload[_SIZE_PREFIX_BYTES:], size, _COMPRESSION_CODEC, asbytes=True
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute approximately equal-frequency bin edges at midpoints between adjacent distinct values."""
    distinct_values, counts = np.unique(values, return_counts=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < N_BINS:
        return midpoints
    cum_counts, edges = counts.cumsum().tolist(), []
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        target_count = len(values) / N_BINS * (len(edges) + 1)
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            edges.append(midpoint)
    return np.array(edges)
