import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm.fuzzy_lines import LshBanding, drop_similar_lines
from loadcast.llm.lsh_forest import LshForest, drop_near_duplicates, similar_documents
from loadcast.llm.shingles import Shingling
from loadcast.llm.union_find import find_connected_components
from tests.llm.corpora import (
    to_multiset,
    components,
    documents,
    replace_random_words,
    folded,
    make_edge_case_rows,
    make_random_text,
    shingles,
    find_similar_pairs,
)


def with_small_blocks(lsh):
    """Shrink the verifier's block size so any bucket with more than a few texts is oversized."""
    return replace(lsh, verifier=replace(lsh.verifier, block_bytes=16_000))


def make_near_duplicate_rows():
    """Build rows with a loose cluster, a tight cluster, an edit chain and a pair exactly at the threshold."""
    cluster_texts = [
        replace_random_words(make_random_text(20, 150), seed, seed % 4)
        for seed in range(70)
    ]
    cluster_texts += [
        replace_random_words(make_random_text(22, 400), seed, 1 if seed % 8 else 7)
        for seed in range(50)
    ]
    edit_chain = accumulate(
        range(8),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=make_random_text(21, 120),
    )
    words = [f"w{n}" for n in range(14)]
    return make_edge_case_rows() + list(
        enumerate(
            [*cluster_texts, *edit_chain, " ".join(words), " ".join(words[2:])], 100
        )
    )


def brute_force_clusters(rows):
    pairs = find_similar_pairs([shingles(folded(text).split()) for _, text in rows])
    labels = components(len(rows), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    for index, (doc_id, _) in enumerate(rows):
        ids = {row[0] for row, label in zip(rows, labels) if label == labels[index]} - {
            None
        }
        yield doc_id, min(ids, default=None), degrees[index]


@pytest.mark.parametrize("by_words", [True, False])
def test_signature_agreement_approximates_jaccard_similarity(by_words):
    texts = [
        make_random_text(0, 200),
        replace_random_words(make_random_text(0, 200), 0, 12),
    ]
    a, b = (shingles(text.split() if by_words else text) for text in texts)
    agreement = np.equal(*Shingling(by_words).signatures(pa.array(texts), 4000)).mean()
    assert agreement == pytest.approx(len(a & b) / len(a | b), abs=0.03)


def test_union_find_handles_long_paths_and_star_graphs(spark):
    shuffled = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(40, 50)),
        *((99, n) for n in range(50, 99)),
    ]
    roots = find_connected_components(
        spark.createDataFrame([*edges, (100, 100)], "a long, b long")
    )
    assert to_multiset(roots) == to_multiset(
        p for p in enumerate(components(100, edges)) if p[0] != p[1]
    )


def test_clusters_and_degrees_match_brute_force_across_tiles(spark):
    actual = similar_documents(
        documents(spark, make_near_duplicate_rows()), with_small_blocks(LshForest())
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_clusters(make_near_duplicate_rows())
    )


def test_dedup_keeps_one_full_row_per_cluster(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated) <= to_multiset(docs)
    representatives = {
        row for row in brute_force_clusters(make_edge_case_rows()) if row[0] == row[1]
    }
    assert to_multiset(deduplicated, "doc_id") == to_multiset(
        row[:1] for row in representatives
    )


def test_lsh_forest_shortens_prefixes_only_for_low_similarity_pairs(spark):
    def get_search_depth(n_edits):
        texts = [
            replace_random_words(make_random_text(seed, 250), 0, n)
            for seed in range(60)
            for n in (0, n_edits)
        ]
        docs = documents(spark, list(enumerate(texts)))
        return LshForest(target_recall=0.9999).search(docs.select("text"))[1]

    assert get_search_depth(n_edits=1) == LshForest.depth > get_search_depth(n_edits=5)


def test_similar_lines_match_brute_force(spark):
    boilerplate = make_random_text(30, 25)
    pages = [
        f"{make_random_text(n, 9)}\n\n{replace_random_words(boilerplate, n, n % 2)}\r\n \nHome\n"
        for n in range(100, 140)
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            [f"twice\ntwice\n{replace_random_words(boilerplate, 0, 12)}", *pages], 99
        )
    )
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    line_records = [
        (row, *line)
        for row in sorted_rows
        for line in enumerate((row[1] or "").split("\n"))
    ]
    line_records = [record for record in line_records if record[2].strip()]
    labels = components(
        len(line_records),
        find_similar_pairs([shingles(record[2]) for record in line_records]),
    )
    duplicate_keys = {
        record[:2]
        for index, record in enumerate(line_records)
        if labels[index] != index
    }
    expected = []
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            line
            for index, line in enumerate(lines)
            if (row, index) not in duplicate_keys
        ]
        expected.append(
            (row[0], "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    actual = drop_similar_lines(documents(spark, rows), with_small_blocks(LshBanding()))
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("operator", [similar_documents, drop_similar_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()
