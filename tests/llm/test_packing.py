from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadcast.llm.bpe import ID_TYPE, BytePairCodec
from loadcast.llm.packing import SequencePacker
from loadcast.llm.queries import tiered_packing
from loadcast.llm.tiers import pack_tiers
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    vocabulary_path,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(vocabulary_path("byte_bpe_50k"))


def assert_gapless(chunks):
    for _, sequence in chunks.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *accumulate(sequence.length)][:-1]
        assert sequence.length.sum() <= sequence.tier.min()


@given(st.lists(st.integers(1, 150) | st.integers(1, 12)))
@example([3, 3, 3])
@settings(deadline=None, database=None)
def test_every_token_is_packed_once_and_at_most_one_window_is_underfilled(lengths):
    windows = [
        (size, w) for size, tier in pack_tiers(lengths, (4, 16, 64)) for w in tier
    ]
    tokens = [
        (c.document, c.start + n)
        for _, w in windows
        for c in w
        for n in range(c.length)
    ]
    assert sorted(tokens) == [
        (doc, pos) for doc, n in enumerate(lengths) for pos in range(n)
    ]
    padding = [size - sum(chunk.length for chunk in window) for size, window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_short_documents_fill_long_windows_before_their_own_tier():
    packed = dict(pack_tiers([50, 14, 9, 7, 4], (4, 16, 64)))
    lengths = {
        size: [[c.length for c in window] for window in packed[size]] for size in packed
    }
    assert lengths == {64: [[50, 14]], 16: [[9, 7]], 4: [[4]]}


def test_packed_edge_case_rows_match_reference_token_ids(spark, codec):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k"))
    rows = make_edge_case_rows() + [(50, make_random_text(8, 40))] * 600
    encoded = [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in rows
    ]
    packer = SequencePacker(end_id=1, pool_bytes=50_000)
    packed = packer.pack(documents(spark, rows), codec)
    chunks = packed.collect()
    actual = [
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(
            np.frombuffer(chunk.ids, ID_TYPE).tolist(), chunk.start
        )
    ]
    assert to_multiset(actual) == to_multiset(
        (i, len(ids), *p) for i, ids in encoded for p in enumerate(ids)
    )
    assert_gapless(packed.toPandas())
    assert to_multiset(
        packer.pack(documents(spark, rows[::-1]).repartition(3), codec)
    ) == to_multiset(chunks)


def test_sample_packing_has_little_padding_and_balanced_steps(spark, sample_dir):
    chunks = tiered_packing(spark, sample_dir).toPandas()
    assert_gapless(chunks)
    assert chunks.groupby("sequence_id").tier.first().sum() - chunks.length.sum() < 2048
    assert (chunks.groupby("step_id").tier.nunique() == 1).all()
    costs = (
        (chunks.length**2)
        .groupby([chunks.step_id, chunks["rank"]])
        .sum()
        .groupby("step_id")
    )
    assert costs.max().sum() < 1.05 * costs.mean().sum()


def test_empty_input_returns_no_rows(spark, codec):
    assert SequencePacker(end_id=1).pack(documents(spark, []), codec).isEmpty()
