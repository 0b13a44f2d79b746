"""Compute quantiles for many columns at once.

Spark's exact ``percentile`` collects a column's distinct values in a single task. This module uses
iterative histogram refinement instead. Bins are narrow near the previous estimate and widen
geometrically away from it, and each records its count, minimum and maximum. The value at a given
rank is known exactly once it is the first, last or only value in its bin, which takes two to four
passes. Only bins are shuffled, and only those containing the target ranks are collected.

The input is read and sorted into blocks only once, so each pass only needs to count values.

All exact quantiles interpolate linearly at the zero-based position ``(n - 1) * p``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loadcast.functions.matrices import iter_column_chunks
from loadcast.functions.values import to_double_array, double_literal_sql
from loadcast.runtime import new_scratch_path
from loadcast.sources.files import staging_folder

QUARTILES = (0.25, 0.75)

# Takes a column position and a block's sorted values with their counts. Returns the bounds that a
# row must fall within to be counted in subsequent columns.
BoundsFunction = Callable[[int, np.ndarray, np.ndarray], tuple[float, float]]

_CHUNK_CELLS = 4_000_000
# Indices into a block's distinct values must fit in a uint16.
_BLOCK_ROWS = 2**16
_BLOCK_FIELDS = ["sizes", "distinct_values", "places"]
_FIRST_BINS_PER_OCTAVE = 1024
_LATER_BINS_PER_OCTAVE = 16
_BIN_FIELDS = {
    "position": "long",
    "bin": "long",
    "n": "long",
    "n_screened": "long",
    "low": "double",
    "high": "double",
}


@dataclass(frozen=True)
class Quantiles:
    """Quantiles of one column's finite values; ``values`` is None if there are none.

    ``uncertain_ranks`` is an upper bound on the absolute rank error, so 0 means exact.
    """

    n_values: int = 0
    values: tuple[float, ...] | None = None
    uncertain_ranks: int = 0
    n_screened: int = 0


@contextmanager
def ranked_blocks(
    rows: DataFrame, columns: Sequence[str], cells: int
) -> Iterator[DataFrame]:
    """Yield a temporary table of dictionary-encoded blocks, with one row and one file per block.

    A block holds up to ``cells`` values. For each column, it stores the ascending
    ``distinct_values``, their count (``sizes``) and each row's index into them (``places``). All
    non-finite values are encoded as infinity.
    """
    spark, cells = rows.sparkSession, min(cells, _BLOCK_ROWS * len(columns))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_block, iter_column_chunks(batches, cells))

    schema = ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
    blocks_df = rows.select(to_double_array(columns).alias("vector")).mapInArrow(
        encode_batches, schema
    )
    with staging_folder(spark, new_scratch_path(spark, "ranked")) as folder:
        blocks_df.write.option("maxRecordsPerFile", 1).parquet(
            f"{folder}/blocks", compression="none"
        )
        yield spark.read.schema(schema).parquet(f"{folder}/blocks")


def compute_column_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.0,
) -> list[Quantiles]:
    """Compute each column's quantiles at ascending ``probabilities``; exact by default.

    ``rank_error`` is the allowed rank error as a fraction of the column's value count. Each pass
    processes only the columns that have not converged yet.
    """
    if not columns:
        return []
    quantiles, pending = [Quantiles()] * len(columns), range(len(columns))
    with ranked_blocks(rows, columns, _CHUNK_CELLS) as blocks_df:
        while pending:
            refined = refine_quantiles(
                blocks_df, quantiles, probabilities, positions=pending
            )
            quantiles = [
                refined[i] if i in pending else previous
                for i, previous in enumerate(quantiles)
            ]
            needs_refinement = [
                q.uncertain_ranks > rank_error * q.n_values for q in quantiles
            ]
            pending = np.flatnonzero(needs_refinement).tolist()
    return quantiles


def contains_quantile_rank(probabilities: Sequence[float]) -> Column:
    """Check if ``n`` sorted values at offset ``before`` of ``total`` contain a quantile's rank."""
    positions = [f"(total - 1) * {double_literal_sql(p)}" for p in probabilities]
    return F.expr(
        " OR ".join(f"{pos} > before - 1 AND {pos} < before + n" for pos in positions)
    )


def refine_quantiles(
    blocks_df: DataFrame,
    previous: Sequence[Quantiles],
    probabilities: Sequence[float],
    bounds_fn: BoundsFunction | None = None,
    positions: Sequence[int] | None = None,
) -> list[Quantiles]:
    """Refine the estimates for all columns of :func:`ranked_blocks`, or those at ``positions``.

    If ``bounds_fn`` is given, rows outside a column's bounds are excluded from all subsequent
    columns and counted in ``n_screened``.
    """
    centres = {i: previous[i].values for i in positions or range(len(previous))}

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in zip(*batch.columns)):
            if histograms := list(
                _compute_block_bins(
                    [field.as_buffer() for field in block], centres, bounds_fn
                )
            ):
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*histograms))), list(_BIN_FIELDS)
                )

    running_window = Window.partitionBy("position").orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_bins_df = (
        blocks_df.mapInArrow(
            compute_histograms, ", ".join(map(" ".join, _BIN_FIELDS.items()))
        )
        .groupBy("position", "bin")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_screened").alias("n_screened"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .withColumns(
            {
                "before": F.sum("n").over(running_window) - F.col("n"),
                "total": F.sum("n").over(full_window),
                "total_screened": F.sum("n_screened").over(full_window),
            }
        )
        .filter(contains_quantile_rank(probabilities))
    )
    bins_by_column = [[] for _ in previous]
    for row in target_bins_df.collect():
        bins_by_column[row.position].append(row)
    return [_quantiles_from_bins(bins, probabilities) for bins in bins_by_column]


def _encode_block(chunk: np.ndarray) -> pa.RecordBatch:
    """Dictionary-encode a transposed chunk of rows as one block."""
    dictionaries = []
    indices = np.empty(chunk.shape, np.uint16)
    for position, column_values in enumerate(chunk):
        encoded = pa.array(
            np.where(np.isfinite(column_values), column_values, np.inf)
        ).dictionary_encode()
        values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        indices[position] = ranks.take(encoded.indices.to_numpy())
        dictionaries.append(values)
    fields = (
        np.array(list(map(len, dictionaries)), np.int64),
        np.concatenate(dictionaries),
        indices,
    )
    return pa.record_batch([[field.tobytes()] for field in fields], _BLOCK_FIELDS)


def _compute_block_bins(
    block: list[pa.Buffer], centres: dict, bounds_fn: BoundsFunction | None
) -> Iterator[tuple]:
    """Yield a block's non-empty bins for each column in ``centres``, as one array per field."""
    sizes, dictionaries, indices = map(
        np.frombuffer, block, (np.int64, np.float64, np.uint16)
    )
    dictionaries = np.split(dictionaries, sizes.cumsum()[:-1])
    indices = indices.reshape(len(sizes), -1)
    row_mask = np.ones(indices.shape[1], dtype=bool)
    for position, estimates in centres.items():
        counts = np.bincount(indices[position][row_mask], minlength=sizes[position])
        valid_indices = np.flatnonzero(
            (counts > 0) & np.isfinite(dictionaries[position])
        )
        if not len(valid_indices):
            continue
        values = dictionaries[position][valid_indices]
        counts = counts[valid_indices]
        lower, upper = (
            bounds_fn(position, values, counts) if bounds_fn else (-np.inf, np.inf)
        )
        out_of_bounds = (values < lower) | (values > upper)
        if out_of_bounds.any():
            value_mask = np.ones(sizes[position], dtype=bool)
            value_mask[valid_indices[out_of_bounds]] = False
            row_mask &= value_mask.take(indices[position])

        bin_ids = _assign_bins(values, estimates)
        starts = _find_run_starts(bin_ids)
        yield (
            np.full(len(starts), position),
            bin_ids[starts],
            np.add.reduceat(counts, starts),
            np.add.reduceat(counts * out_of_bounds, starts),
            values[starts],
            values[np.append(starts[1:], len(values)) - 1],
        )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _assign_bins(values: np.ndarray, estimates: Sequence[float] | None) -> np.ndarray:
    """Bin values by their nearest estimate and the most significant bits of the distance to it."""
    bins_per_octave = _LATER_BINS_PER_OCTAVE if estimates else _FIRST_BINS_PER_OCTAVE
    centres = np.array(estimates or [0.0])
    nearest = np.searchsorted(centres[:-1] / 2 + centres[1:] / 2, values)
    with np.errstate(over="ignore"):
        mantissa, exponent = np.frexp(np.nan_to_num(values - centres[nearest]))
    leading_bits = (mantissa * 2 * bins_per_octave).astype(np.int64)
    return (exponent * 4 * bins_per_octave + leading_bits) * len(centres) + nearest


def _quantiles_from_bins(
    bins: Sequence[Row], probabilities: Sequence[float]
) -> Quantiles:
    if not bins:
        return Quantiles()
    values, rank_errors = [], []
    for probability in probabilities:
        position = (bins[0].total - 1) * probability
        low, low_error = _estimate_value_at_rank(bins, math.floor(position))
        high, high_error = _estimate_value_at_rank(bins, math.ceil(position))
        values.append(_interpolate(low, high, position % 1))
        rank_errors += [low_error, high_error]
    return Quantiles(
        bins[0].total, tuple(values), max(rank_errors), bins[0].total_screened
    )


def _estimate_value_at_rank(bins: Sequence[Row], rank: int) -> tuple[float, int]:
    """Return the estimated value at a zero-based rank and its maximum rank error."""
    target_bin = next(row for row in bins if row.before <= rank < row.before + row.n)
    fraction = (rank - target_bin.before) / max(target_bin.n - 1, 1)
    is_exact = target_bin.low == target_bin.high or fraction in (0, 1)
    return _interpolate(target_bin.low, target_bin.high, fraction), (
        0 if is_exact else target_bin.n
    )


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if low == high else low * (1 - fraction) + high * fraction
