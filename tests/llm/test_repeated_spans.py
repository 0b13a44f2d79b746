import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm.anchors import find_anchored_segments
from loadcast.llm.arrays import get_bytes_and_offsets
from loadcast.llm.prefix_free import build_suffix_array
from loadcast.llm.queries import suffix_array_dedup
from loadcast.llm.repeated_spans import remove_repeated_spans, find_repeated_spans
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    run_sql,
)

TEXT_FRAGMENTS = [
    b"\0",
    b"a",
    b"ab" * 9,
    *(make_random_text(seed, 12).encode() for seed in range(4)),
]
repetitive_texts_strategy = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map(b"".join), min_size=1
)


def brute_force_repeated_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[pos : pos + length] for pos in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        mask = bytearray(len(text))
        for pos, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_repeated in zip(text, mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = find_repeated_spans(documents(spark, rows), length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ]
    assert to_multiset(actual) == to_multiset(brute_force_repeated_spans(rows, length))


@given(repetitive_texts_strategy, st.sampled_from([1, 30]))
@settings(deadline=None, max_examples=60, database=None)
def test_suffix_array_matches_sorted_suffixes(texts, min_length):
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    suffix_array = build_suffix_array(
        *get_bytes_and_offsets(pa.array(texts)), min_length
    )
    assert len(set(suffix_array)) == len(suffix_array)
    assert [suffixes[pos] for pos in suffix_array] == sorted(
        s for s in suffixes if len(s) >= min_length
    )


@given(repetitive_texts_strategy, st.sampled_from([3, 9, 20]))
@settings(deadline=None, max_examples=60, database=None)
def test_every_window_is_in_one_segment_and_equal_windows_share_a_repeated_anchor(
    texts, ngram_size
):
    texts = [text.ljust(20) for text in texts]
    segments = find_anchored_segments(
        *get_bytes_and_offsets(pa.array(texts)), 20, ngram_size
    )
    positions, anchors = [], {}
    for text_index, start, n_windows, anchor, is_repeated in zip(*segments.values()):
        for pos in range(start, start + n_windows):
            positions.append((text_index, pos))
            window = texts[text_index][pos : pos + 20]
            assert window not in anchors or (anchors[window] == anchor and is_repeated)
            anchors[window] = anchor
    assert positions == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 19)
    ]


def test_edge_case_rows_and_boundary_lengths_match_brute_force(spark):
    boundary_texts = [
        make_random_text(100 + n, 90).encode("ascii", "ignore").decode()[:n]
        for n in (199, 200, 201)
    ]
    texts = [
        f"{delimiter}{text}{delimiter}" for text in boundary_texts for delimiter in "<>"
    ]
    halves = [boundary_texts[1][:100], boundary_texts[1][100:]]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + list(enumerate(texts + halves, 100)), 200
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    columns = (
        run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_repeated_spans(
            list(zip(*columns)), 200
        )
    ]
    assert to_multiset(suffix_array_dedup(spark, sample_dir)) == to_multiset(expected)


def test_sharding_frequent_anchors_finds_all_repeated_spans(spark):
    shared_text = make_random_text(0, 5)
    rows = [
        (
            n,
            f"{make_random_text(n % 23, 3)} {n % 7}{shared_text}{n % 5} {make_random_text(-n, 6)}",
        )
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark, rows, len(shared_text.encode()) + 2, shard_stretches=6
    )


def test_span_removal_preserves_schema_and_utf8_boundaries(spark):
    first = make_random_text(0, 60)
    second = make_random_text(1, 60)
    # In UTF-8, é and ĩ share their last byte, and the two emoji share their first three bytes.
    texts = [
        f"aé{first}😀b",
        f"cĩ{first}😁d",
        f"é{second}é",
        f"ñ{second}漢",
        None,
        "ok",
    ]
    docs = documents(spark, list(enumerate(texts)))
    deduplicated = remove_repeated_spans(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(
        enumerate(["ab", "cd", "éé", "ñ漢", None, "ok"])
    )


def test_empty_input_has_no_repeated_spans(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()
