"""Vectorised byte-pair encoding (BPE) merges over a flat array holding many words' symbols."""

from collections.abc import Sequence

import numpy as np

from loadcast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_slices_by_size,
)


class MergeTable:
    """BPE merge rules indexed by sorted pair keys. Symbols are token ids below ``n_ids``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_ids: int):
        """Build the table from (left id, right id, merged id) tuples in rank order."""
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        rank_by_token = np.full(n_ids, -1)
        rank_by_token[merged_ids] = ranks = np.arange(len(merged_ids))
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError("a merge uses a token that is made by a later merge")
        self._separator = n_ids
        self._unranked = len(merged_ids)
        self._results = merged_ids.astype(np.int32)
        keys = self._pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._unranked).astype(np.int32)

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to concatenated words and return the new symbols and word lengths."""
        offsets = lengths_to_offsets(lengths)
        merged_chunks = [
            self._merge(
                symbols[offsets[chunk.start] : offsets[chunk.stop]], lengths[chunk]
            )
            for chunk in iter_slices_by_size(lengths, 1 << 17)
        ]
        return (
            tuple(map(np.concatenate, zip(*merged_chunks)))
            if merged_chunks
            else (symbols, lengths)
        )

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each word's lowest-ranked pair until no mergeable pair remains."""
        symbols = np.insert(symbols, np.cumsum(lengths), self._separator)
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        word_ids, finished = np.arange(len(lengths)), []
        while len(word_ids):
            ends = np.flatnonzero(symbols == self._separator) + 1
            sizes = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)
            done = min_ranks == self._unranked
            drop_mask = np.repeat(done, sizes)
            finished.append((word_ids[done], sizes[done], symbols[drop_mask]))

            pair_idx = np.flatnonzero(
                (ranks == np.repeat(min_ranks, sizes)) & ~drop_mask
            )
            # Pairs overlap in a run of identical symbols, so merge every other pair from the left.
            pair_idx = pair_idx[
                concat_ranges(
                    0, np.diff(find_run_offsets(pair_idx - np.arange(len(pair_idx))))
                )
                & 1
                == 0
            ]
            symbols[pair_idx], ranks[pair_idx], drop_mask[pair_idx + 1] = (
                self._results[ranks[pair_idx]],
                -1,
                True,
            )
            keep_idx = np.flatnonzero(~drop_mask)
            word_ids = word_ids[~done]
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[changed_idx] = self._rank_of(
                symbols[changed_idx], symbols[changed_idx + 1]
            )

        word_ids, sizes, symbols = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        lengths = sizes[order] - 1
        return (
            symbols[concat_ranges(lengths_to_offsets(sizes)[order], lengths)],
            lengths,
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left, right)
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], self._unranked
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._separator + 1) + right
