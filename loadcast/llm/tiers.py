"""Bin-pack one pool's documents into context windows of several sizes, and group those into steps."""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple


class DocumentChunk(NamedTuple):
    """Consecutive tokens of one document. Chunks sort by length."""

    length: int
    document: int
    start: int


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list]]:
    """Yield each size in ``tiers``, largest first, with its windows as lists of chunks.

    A document is assigned to the smallest tier it fits in. One that exceeds every tier fills whole
    windows, and its remainder is assigned the same way. At most one window overall is not full.
    """
    pending = sorted(
        DocumentChunk(length, doc_index, 0)
        for doc_index, length in enumerate(lengths)
        if length
    )
    sizes = sorted(tiers, reverse=True)
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        windows = []
        while tier_chunks := list(_take_tier_chunks(pending, size, next_size)):
            windows += _fill_gaps(
                _pack_best_fit_decreasing(tier_chunks, size), pending, size
            )
        yield size, windows


def assign_training_steps(
    windows: list, n_ranks: int, windows_per_rank: int
) -> Iterator[list[tuple[int, list]]]:
    """Group one tier's windows into training steps of ``(rank, window)``; the last may be partial.

    Attention cost is quadratic in each chunk's length, and a step waits for its slowest rank.
    Windows of similar cost therefore share a step, and are assigned to ranks in zigzag order.
    """
    windows_by_cost = sorted(
        windows, key=lambda window: -sum(chunk.length**2 for chunk in window)
    )
    rank_order = [*range(n_ranks), *reversed(range(n_ranks))] * windows_per_rank
    return (
        list(zip(rank_order, step))
        for step in batched(windows_by_cost, n_ranks * windows_per_rank)
    )


def _take_tier_chunks(
    pending: list[DocumentChunk], size: int, next_size: int
) -> Iterator[DocumentChunk]:
    """Pop and yield the pending chunks that are too long for the next tier."""
    while pending and pending[-1].length > next_size:
        yield _split_longest_chunk(pending, size)


def _pack_best_fit_decreasing(
    chunks: list[DocumentChunk], size: int
) -> list[list[DocumentChunk]]:
    """Put each chunk, longest first, in the tightest-fitting window. Return windows fullest first."""
    windows, gaps = [], []
    for chunk in sorted(chunks, reverse=True):
        gap_index = bisect_left(gaps, (chunk.length,))
        if gap_index == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(gap_index)
        windows[window_index].append(chunk)
        insort(gaps, (gap - chunk.length, window_index))
    return [windows[window_index] for _, window_index in gaps]


def _fill_gaps(
    windows: list[list[DocumentChunk]], pending: list[DocumentChunk], size: int
) -> list[list[DocumentChunk]]:
    """Fill gaps with the longest chunk from a shorter tier that fits, splitting one if none does.

    When no chunks are pending, the emptiest window is unpacked and its chunks are requeued.
    """
    unfilled, filled = deque(windows), []
    while unfilled:
        window = unfilled.popleft()
        gap = size - sum(chunk.length for chunk in window)
        while gap and (pending or unfilled):
            if not pending:
                pending += sorted(unfilled.pop())
            n_fitting = bisect_right(pending, gap, key=lambda chunk: chunk.length)
            window.append(
                pending.pop(n_fitting - 1)
                if n_fitting
                else _split_longest_chunk(pending, gap)
            )
            gap -= window[-1].length
        filled.append(window)
    return filled


def _split_longest_chunk(
    pending: list[DocumentChunk], max_length: int
) -> DocumentChunk:
    """Take up to ``max_length`` tokens from the longest pending chunk, and requeue the remainder."""
    chunk = pending.pop()
    if chunk.length > max_length:
        insort(
            pending,
            DocumentChunk(
                chunk.length - max_length, chunk.document, chunk.start + max_length
            ),
        )
    return chunk._replace(length=min(chunk.length, max_length))
