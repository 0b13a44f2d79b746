"""Text shingles, hashed for MinHash signatures or integer-encoded for exact comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.arrays import (
    byte_lengths,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_size,
)
from loadcast.llm.words import tokenize_lowercase, hash_words, find_word_spans

# 2**32 divided by the golden ratio, the 32-bit counterpart of the multiplier in ``arrays``.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class Shingling:
    """Splits texts into n-grams of ``size`` tokens: raw characters or ASCII-lowercased words.

    A shorter or empty text has a single shingle, which only matches the same token sequence.
    """

    by_words: bool
    size: int = 5

    def signatures(self, texts: pa.Array, n_hashes: int) -> np.ndarray:
        """Return one MinHash signature row per text, using ``n_hashes`` fixed permutations."""
        seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.empty((n_hashes, len(texts)), np.uint32)
        for block in iter_slices_by_size(
            byte_lengths(texts), 512 << 10 if self.by_words else 96 << 10
        ):
            hashes, starts = self._hashes(texts[block])
            permuted = np.empty_like(hashes)
            for row, multiplier in zip(min_hashes[:, block], multipliers):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts, out=row
                )
        return min_hashes.T

    def numbers(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an id per shingle, equal if and only if both the shingle and its text's group match.

        Also returns each text's shingle count. The ids are not hashes, so they cannot collide.
        """
        if self.by_words:
            words, offsets = tokenize_lowercase(texts)
            tokens = words.dictionary_encode().indices.to_numpy() + 1
        else:
            code_points, offsets = _code_points(texts)
            tokens = np.cumsum(np.bincount(code_points) > 0)[code_points]
        tokens, lengths, is_shingle_start = self._padded(tokens, offsets)
        base = int(tokens.max()) + 1
        shingle_ids = np.repeat(group_ids, lengths)[: len(is_shingle_start)]
        for shift in range(self.size):
            if (int(shingle_ids.max()) + 1) * base >= 1 << 63:
                shingle_ids = _dictionary_encode(shingle_ids)
            shingle_ids = (
                shingle_ids * base + tokens[shift : shift + len(is_shingle_start)]
            )
        shingle_ids = shingle_ids[is_shingle_start]
        return (
            _dictionary_encode(shingle_ids) if self.by_words else shingle_ids
        ), lengths - self.size + 1

    def _hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit hash per shingle, and the offset of each text's first shingle."""
        if self.by_words:
            data, byte_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
            starts, lengths, offsets = find_word_spans(data, byte_offsets)
            tokens = (hash_words(data, starts, lengths) >> np.uint64(32)).astype(
                np.uint32
            )
        else:
            tokens, offsets = _code_points(texts)
        tokens, lengths, is_shingle_start = self._padded(tokens, offsets)
        hashes = np.ones(len(is_shingle_start), np.uint32)
        for shift in range(self.size):
            hashes += tokens[shift : shift + len(is_shingle_start)]
            hashes *= _GOLDEN_RATIO_32
            hashes ^= hashes >> np.uint32(15)
        return (
            hashes[is_shingle_start],
            lengths_to_offsets(lengths - self.size + 1)[:-1],
        )

    def _padded(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple:
        """Zero-pad short texts; return the tokens, new lengths and a mask of valid shingle starts."""
        pad_lengths = np.maximum(self.size - np.diff(offsets), 0)
        lengths = np.diff(offsets) + pad_lengths
        if pad_lengths.any():
            tokens = np.insert(tokens, np.repeat(offsets[1:], pad_lengths), 0)
        tail_length = self.size - 1
        is_shingle_start = np.ones(len(tokens), bool)
        is_shingle_start[
            concat_ranges(
                np.cumsum(lengths) - tail_length, np.full(len(lengths), tail_length)
            )
        ] = False
        return tokens, lengths, is_shingle_start[: len(tokens) - tail_length]


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    decoded = [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in decoded])


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
