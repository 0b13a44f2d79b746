"""Anchors (minimizers) for finding duplicate substrings without enumerating every substring.

A window is a fixed-length substring of a text. Its anchor is the minimum hash of its n-grams of
``gram`` bytes, so identical windows have the same anchor. Adjacent windows usually share an anchor
and are grouped into one segment.
"""

import numpy as np

from loadcast.llm.arrays import (
    GOLDEN_RATIO_64,
    split_into_chunks,
    sliding_uint64,
    mix64,
    find_run_offsets,
)

_MAX_SEGMENT_WINDOWS = 512


def find_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> dict:
    """Group all ``length``-byte windows into segments. Every text must be at least that long.

    Returns each segment's ``text`` index, ``start`` offset in that text, number of ``windows``,
    ``anchor``, and whether the anchor ``recurs`` in these texts, possibly within the same segment.
    """
    ngrams_per_window = length - gram + 1
    hashes = _hash_ngrams(data, gram)
    anchors = _sliding_extreme(np.minimum, hashes, ngrams_per_window)

    bounds = np.sort(np.concatenate([find_run_offsets(anchors), offsets[:-1]]))
    starts = bounds[:-1]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    n_windows = np.minimum(bounds[1:], offsets[text_idx + 1] - length + 1) - starts
    run_idx, offset_in_run, n_windows = split_into_chunks(
        n_windows.clip(0), _MAX_SEGMENT_WINDOWS
    )

    padding = np.zeros(ngrams_per_window - 1, np.uint64)
    is_anchor = hashes == _sliding_extreme(
        np.maximum, np.r_[padding, anchors, padding], ngrams_per_window
    )
    sorted_anchors = np.sort(hashes[is_anchor])
    anchor = anchors[starts[run_idx]]
    return {
        "text": text_idx[run_idx],
        "start": (starts[run_idx] + offset_in_run - offsets[text_idx[run_idx]]).astype(
            np.int32
        ),
        "windows": n_windows.astype(np.int32),
        "anchor": anchor.view(np.int64),
        "recurs": np.searchsorted(sorted_anchors, anchor, "right")
        - np.searchsorted(sorted_anchors, anchor)
        > 1,
    }


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every n-gram of ``gram`` bytes by repeatedly combining hashes of two shorter spans."""
    span = min(gram, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - span + 1] << np.uint64(64 - 8 * span)
    )
    while span < gram:
        shift = min(span, gram - span)
        combined = hashes[:-shift] * (GOLDEN_RATIO_64 + np.uint64(2 * span))
        combined += hashes[shift:]
        hashes, span = combined, span + shift
    return hashes


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        values = ufunc(values[:-shift], values[shift:])
        span = span + shift
    return values
