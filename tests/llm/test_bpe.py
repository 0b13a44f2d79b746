import json
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadcast.llm.bpe import (
    ID_TYPE,
    BytePairCodec,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from loadcast.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    run_sql,
    vocabulary_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,!|'sAaé1Σİß́<",
    "<|endoftext|>",
    "<|startoftext|>",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def pair(request):
    path = vocabulary_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(path)


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, ID_TYPE).tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@given(batch=st.lists(text_strategy, max_size=12))
@settings(deadline=None, max_examples=150, database=None)
def test_encode_and_decode_match_reference_tokenizer(pair, batch):
    codec, tokenizer = pair
    ids = codec.encode(pa.array(batch, pa.string()))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(tokenizer, text) for text in batch]


def test_trailing_whitespace_is_encoded_independently_of_next_text(pair):
    codec, tokenizer = pair
    batch = ["\n\n", ".", "end\n\n", "", "word", ""]
    actual = codec.encode(pa.array(batch)).to_pylist()
    assert actual == [reference_round_trip(tokenizer, text)[0] for text in batch]


def test_decoding_random_ids_matches_reference_tokenizer(pair):
    codec, tokenizer = pair
    random_ids = np.random.default_rng(0).integers(0, 400, (50, 12)).astype(ID_TYPE)
    actual = codec.decode(pa.array([ids.tobytes() for ids in random_ids])).to_pylist()
    assert actual == [
        tokenizer.decode(ids.tolist(), skip_special_tokens=False) for ids in random_ids
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_edge_case_rows_round_trip(spark, pair, rows):
    codec, tokenizer = pair
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    ]
    docs = documents(spark, rows)
    assert to_multiset(round_trip_documents(docs, codec)) == to_multiset(expected)
    decoded = decode_documents(encode_documents(docs, codec), codec)
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text) for doc_id, _, text in expected
    )


def test_sample_document_checksums_match_reference_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k"))
    expected = []
    for row in run_sql(tiny_dir, "FROM documents").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        checksums = [sha256(value).hexdigest() for value in (ids, decoded.encode())]
        expected.append((row["doc_id"], len(ids) // 4, *checksums))
    assert to_multiset(bpe_round_trip(spark, tiny_dir)) == to_multiset(expected)


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(Path(vocabulary_path("byte_bpe_50k")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(f"{tmp_path}/other.json")
