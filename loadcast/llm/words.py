"""Vectorised word tokenisation for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.arrays import (
    build_binary_array,
    split_into_chunks,
    sliding_uint64,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and length in bytes, and the text offsets measured in words."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    windows = sliding_uint64(data)

    def read_prefix(positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        return windows[positions] & np.uint64(2**64 - 1) >> (64 - 8 * n_bytes).view(
            np.uint64
        )

    hashes = mix64(read_prefix(starts, np.minimum(lengths, 8)))
    long_words = np.flatnonzero(lengths > 8)
    word_indices, chunk_offsets, n_bytes = split_into_chunks(lengths[long_words] - 8, 8)
    chunk_hashes = mix64(
        read_prefix(starts[long_words][word_indices] + 8 + chunk_offsets, n_bytes)
    )
    np.add.at(
        hashes,
        long_words[word_indices],
        mix64(chunk_hashes + chunk_offsets.view(np.uint64)),
    )
    return hashes


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words as a binary array, and the text offsets measured in words."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    _, lengths, word_offsets = find_word_spans(data, offsets)
    return (
        build_binary_array(data[~is_space(data)], lengths_to_offsets(lengths)),
        word_offsets,
    )
