"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Every n-gram of ``gram`` tokens gets a rolling hash. From every ``window`` consecutive hashes, the
minimum is selected with its position, the rightmost on ties. Two texts that share
``window + gram - 1`` consecutive tokens are therefore guaranteed to share a selected hash, and its
positions locate the match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.frames import bind_once

# Token separator for each unit. Character tokens suit scripts that are written without spaces.
_SEPARATORS = {"word": r"\s+", "character": ""}

# Appending copies the array, so the rolling hash restarts after this many positions.
_ROLL = 16


def winnow(text: Column, gram: int = 5, window: int = 4, unit: str = "word") -> Column:
    """Compute a text's fingerprint: ascending zero-based token ``positions`` and their ``hashes``.

    A text shorter than one n-gram or window is treated as a single one. A null or empty text has no
    tokens and an empty fingerprint. Time and memory are linear in the text length.
    """
    if min(gram, window) < 1 or unit not in _SEPARATORS:
        raise ValueError(
            f"gram and window must be positive, and unit one of {list(_SEPARATORS)}"
        )
    tokens = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS[unit]), "")
    codes = F.transform(tokens, lambda token: F.xxhash64(token))
    hashes = bind_once(codes, lambda bound_codes: rolling_hashes(bound_codes, gram))
    return bind_once(hashes, lambda bound_hashes: window_minima(bound_hashes, window))


def rolling_hashes(codes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial hash of every ``gram`` consecutive 64-bit codes."""
    last_start = F.greatest(F.size(codes) - gram, F.lit(0))

    def hash_ngram(start: Column) -> Column:
        terms = [
            F.coalesce(F.get(codes, start + offset), F.lit(0)) for offset in range(gram)
        ]
        return reduce(
            Column.bitwiseXOR, map(_rotate_left, terms, reversed(range(gram)))
        )

    def append_next_hash(hashes: Column, outgoing: Column) -> Column:
        partial_hash = _rotate_left(F.element_at(hashes, -1), 1).bitwiseXOR(
            _rotate_left(codes[outgoing], gram)
        )
        return F.array_append(hashes, partial_hash.bitwiseXOR(codes[outgoing + gram]))

    def hash_chunk(start: Column) -> Column:
        outgoing_indices = _range(start, F.least(start + _ROLL - 1, last_start))
        return F.aggregate(
            outgoing_indices,
            F.array(hash_ngram(start)).cast("array<long>"),
            append_next_hash,
        )

    chunk_starts = _range(F.lit(0), F.least(last_start + 1, F.size(codes)), _ROLL)
    return F.flatten(F.transform(chunk_starts, hash_chunk))


def window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct ``positions`` of each window's rightmost minimum, and their ``hashes``."""
    offsets = _range(F.lit(1), F.lit(window))

    def find_rightmost_minimum(start: Column) -> Column:
        def update_argmin(argmin: Column, offset: Column) -> Column:
            return F.when(
                F.get(hashes, start + offset) <= hashes[argmin], start + offset
            ).otherwise(argmin)

        return F.aggregate(offsets, start, update_argmin)

    def with_hashes(positions: Column) -> Column:
        selected_hashes = F.transform(positions, lambda position: hashes[position])
        return F.struct(positions.alias("positions"), selected_hashes.alias("hashes"))

    n_windows = F.least(
        F.size(hashes), F.greatest(F.size(hashes) - window + 1, F.lit(1))
    )
    min_positions = F.transform(_range(F.lit(0), n_windows), find_rightmost_minimum)
    return bind_once(F.array_distinct(min_positions), with_hashes)


def jaccard_similarity(left_hashes: Column, right_hashes: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_checksum(fingerprint: Column) -> Column:
    """Hash a fingerprint to 16 hexadecimal digits. Identical texts have the same checksum."""
    return F.lpad(F.lower(F.hex(F.xxhash64(fingerprint))), 16, "0")


def build_fingerprint_index(docs: DataFrame, **winnow_kwargs) -> DataFrame:
    """Build a passage index with one row of ``doc_id``, ``position`` and ``hash`` per selected hash.

    Rows are processed independently, so null or duplicate IDs pass through unchanged.
    ``winnow_kwargs`` are forwarded to :func:`winnow`.
    """
    fingerprints = docs.select(
        "doc_id", winnow(F.col("text"), **winnow_kwargs).alias("print")
    )
    entries = F.inline(F.arrays_zip("print.positions", "print.hashes"))
    return fingerprints.select("doc_id", entries.alias("position", "hash"))


def _rotate_left(code: Column, bits: int) -> Column:
    return F.shiftleft(code, bits % 64).bitwiseOR(
        F.shiftrightunsigned(code, -bits % 64)
    )


def _range(start: Column, stop: Column, step: int = 1) -> Column:
    """Like Python's ``range``; ``sequence`` alone would count downwards instead of being empty."""
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))).otherwise(
        F.array()
    )
