from collections import defaultdict
from hashlib import sha256

import pytest

from loadcast.llm import content_sort
from loadcast.llm.content_sort import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    to_multiset,
    documents,
    folded,
    make_edge_case_rows,
    make_random_text,
)


def make_skewed_rows():
    """Build skewed rows, about half of which share one text in two case variants."""
    duplicates = [(1000 + n, "Hot text" if n % 2 else "hot TEXT") for n in range(300)]
    return (
        make_edge_case_rows()
        + duplicates
        + [(2000 + n, make_random_text(n, 3)) for n in range(300)]
    )


def brute_force_dedup(rows, select_id, normalise):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise(text)].append(doc_id)
    for content, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            is_kept = index == ids.index(keep_id)
            yield doc_id, keep_id, len(ids), is_kept, sha256(content).hexdigest()


@pytest.mark.parametrize(
    "keep, best, fold_case", [("largest", max, True), ("smallest", min, False)]
)
def test_duplicate_groups_match_brute_force(spark, keep, best, fold_case):
    normalise = folded if fold_case else lambda text: (text or "").encode()
    actual = find_exact_duplicates(
        documents(spark, make_skewed_rows()), keep, fold_case
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_dedup(make_skewed_rows(), best, normalise)
    )


def test_dedup_keeps_one_full_row_per_group(spark):
    docs = documents(spark, make_skewed_rows())
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated) <= to_multiset(docs)
    expected = [
        row[:1] for row in brute_force_dedup(make_skewed_rows(), min, folded) if row[3]
    ]
    assert to_multiset(deduplicated, "doc_id") == to_multiset(expected)


def test_large_group_is_split_across_sort_partitions(spark):
    docs = documents(spark, [(n, "the same") for n in range(2000)])
    partition_sizes = to_multiset(
        content_sort._sort_and_mark_runs(docs, "smallest", True), "range"
    )
    assert max(partition_sizes.values()) < 500


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
