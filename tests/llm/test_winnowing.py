from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql import functions as F

from loadcast.llm.winnowing import (
    build_fingerprint_index,
    jaccard_similarity,
    window_minima,
    winnow,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
)


def rightmost_minima(hashes, window):
    starts = range(max(len(hashes) - window + 1, 1) if hashes else 0)
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    return sorted(
        {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
    )


def brute_force_fingerprints(tokens, gram, window):
    """Return (position, hash) fingerprints, hashing every n-gram from scratch."""
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), seed=42) for token in tokens]
    hashes = []
    for start in range(max(len(token_hashes) - gram + 1, 1) if token_hashes else 0):
        shifted = [
            token_hash << gram - 1 - i
            for i, token_hash in enumerate(token_hashes[start : start + gram])
        ]
        unsigned = reduce(xor, (value % 2**64 | value >> 64 for value in shifted))
        hashes.append(unsigned - (unsigned >> 63 << 64))
    return [
        (position, hashes[position]) for position in rightmost_minima(hashes, window)
    ]


@pytest.mark.parametrize(
    "unit, gram, window", [("word", 5, 4), ("character", 7, 9), ("word", 1, 1)]
)
def test_rolling_hashes_and_positions_match_brute_force(spark, unit, gram, window):
    tokenize = str.split if unit == "word" else list
    expected = [
        (doc_id, *fingerprint)
        for doc_id, text in make_edge_case_rows()
        for fingerprint in brute_force_fingerprints(tokenize(text or ""), gram, window)
    ]
    index = build_fingerprint_index(
        documents(spark, make_edge_case_rows()), gram=gram, window=window, unit=unit
    )
    assert to_multiset(index) == to_multiset(expected)


def test_breaks_ties_by_rightmost_position(spark):
    minima = (
        spark.range(1).select(window_minima(F.lit([7, 3, 3, 9, 9, 9, 3]), 3)).first()[0]
    )
    assert minima.positions == [2, 5, 6]


def test_shared_text_at_guarantee_threshold_is_always_detected(spark):
    shared_text = make_random_text(0, 4 + 5 - 1)
    rows = [
        (n, f"{make_random_text(n, n)} {shared_text} {make_random_text(-n, 30)}")
        for n in range(1, 40)
    ]
    [(position, expected_hash)] = brute_force_fingerprints(shared_text.split(), 5, 4)
    matches = build_fingerprint_index(documents(spark, rows)).filter(
        F.col("hash") == expected_hash
    )
    assert to_multiset(matches, "doc_id", "position") == to_multiset(
        (n, n + position) for n, _ in rows
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    shared_text = make_random_text(1, 400)
    pairs = [
        (None, ""),
        ("", "word"),
        (shared_text, shared_text),
        (shared_text, f"{shared_text} {make_random_text(2, 400)}"),
    ]
    hashes = [winnow(F.col(col_name)).hashes for col_name in "ab"]
    actual = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(jaccard_similarity(*hashes))
        .collect()
    )
    assert [row[0] for row in actual] == [1, 0, 1, pytest.approx(0.5, abs=0.05)]


def test_empty_input_has_no_fingerprints(spark):
    assert build_fingerprint_index(documents(spark, [])).isEmpty()
