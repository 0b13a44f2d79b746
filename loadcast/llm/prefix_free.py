"""Suffix array of one shard of repetitive text, built by prefix-free parsing (Boucher et al., 2019).

Wherever the rolling hash of eight bytes hits a trigger value, one phrase ends with those bytes and
the next begins with them. Repeated text parses into repeated phrases, so the dictionary of distinct
phrases and the parse, a sequence of phrase ids, are both much shorter than the text. No phrase
suffix longer than a trigger is a prefix of another. Suffixes of the text are therefore sorted by
the dictionary suffix they start with, and ties are broken by the parse suffix that follows.
"""

import numpy as np
import pyarrow.compute as pc

from loadcast.llm.arrays import (
    build_binary_array,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)

_TRIGGER_BYTES = 8
# On average, one position in 2**_TRIGGER_BITS is a trigger.
_TRIGGER_BITS = 5


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the start positions of all suffixes of at least ``min_length`` bytes, sorted by suffix.

    ``offsets`` delimit non-empty texts in ``data``, and each suffix stops at the end of its text.
    """
    remaining = _suffix_lengths(np.diff(offsets))
    is_phrase_start = mix64(sliding_uint64(data)) >> np.uint64(64 - _TRIGGER_BITS) == 1
    is_phrase_start &= remaining >= _TRIGGER_BYTES
    is_phrase_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_phrase_start)
    strides = np.diff(starts, append=len(data))
    remaining = remaining[starts]
    lengths = np.minimum(strides + _TRIGGER_BYTES, remaining)

    phrases = build_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    parse = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
    remaining_phrases = _suffix_lengths(np.diff(np.searchsorted(starts, offsets)))
    parse_ranks = compute_suffix_ranks(parse, remaining_phrases)
    next_ranks = np.where(remaining_phrases > 1, np.roll(parse_ranks, -1) + 1, 0)

    eligible = np.flatnonzero(remaining >= min_length)
    _, first_indices, entry_ids = np.unique(
        parse[eligible], return_index=True, return_inverse=True
    )
    entry_lengths = lengths[eligible[first_indices]]
    dictionary = data[concat_ranges(starts[eligible[first_indices]], entry_lengths)]
    dictionary_ranks = compute_suffix_ranks(
        dictionary.astype(np.int64) + 1, _suffix_lengths(entry_lengths), 4
    )

    n_suffixes = np.minimum(strides, remaining - min_length + 1)[eligible]
    keys = dictionary_ranks[
        concat_ranges(lengths_to_offsets(entry_lengths)[entry_ids], n_suffixes)
    ] * (len(parse) + 1)
    keys += np.repeat(next_ranks[eligible], n_suffixes)
    return concat_ranges(starts[eligible], n_suffixes)[stable_argsort(keys)]


def compute_suffix_ranks(
    symbols: np.ndarray, remaining: np.ndarray, depth: int = 1
) -> np.ndarray:
    """Rank the suffixes of strings of positive symbols by prefix doubling.

    A suffix's rank is the number of smaller suffixes. ``remaining`` counts the symbols from each
    position to the end of its string. The first round compares ``depth`` symbols, and each later
    round sorts only the suffixes that are still tied.
    """
    keys = symbols
    base = int(symbols.max(initial=0)) + 1
    for shift in range(1, depth):
        keys = keys * base + np.roll(symbols, -shift) * (remaining > shift)
    ranks = np.zeros(len(symbols), np.int64)
    tied = positions = np.arange(len(symbols))
    while len(tied):
        order = stable_argsort(keys)
        tied = tied[order]
        run_offsets = find_run_offsets(keys[order])
        run_lengths = np.diff(run_offsets)
        ranks[tied] = np.repeat(positions[run_offsets[:-1]], run_lengths)
        unresolved = np.flatnonzero(
            np.repeat(run_lengths > 1, run_lengths) & (remaining[tied] >= depth)
        )
        tied = tied[unresolved]
        positions = positions[unresolved]
        next_ranks = (ranks.take(tied + depth, mode="clip") + 1) * (
            remaining[tied] > depth
        )
        keys = ranks[tied] * (len(symbols) + 1) + next_ranks
        depth = 2 * depth
    return ranks


def find_prefix_group_offsets(
    data: np.ndarray, suffix_array: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of the runs in a suffix array that share their first ``length`` bytes."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_boundary = np.ones(len(suffix_array) + 1, bool)
    block_size = 2048
    for start in range(0, len(suffix_array) - 1, block_size):
        block = prefixes[suffix_array[start : start + block_size + 1]]
        is_boundary[start + 1 : start + len(block)] = block[1:] != block[:-1]
    return np.flatnonzero(is_boundary)


def _suffix_lengths(lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.repeat(ends, lengths) - np.arange(lengths.sum())
