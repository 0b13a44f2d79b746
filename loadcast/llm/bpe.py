"""Encoding and decoding with byte-level BPE vocabularies in the ``tokenizers`` JSON format.

A batch of texts is split into chunks at boundaries no token can span, and each distinct chunk is
encoded once. Chunks of Latin letters are treated as single words; the rest go through the
tokenizer's normalizer and pre-tokenizer. BPE merges are then applied to all words at once in NumPy.

Token ids are stored as binary (little-endian uint32), the format that training jobs read.
"""

import json
import re
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadcast.llm.arrays import (
    build_binary_array,
    byte_lengths,
    get_bytes_and_offsets,
    build_list_array,
    lengths_to_offsets,
    iter_slices_by_size,
)
from loadcast.llm.bpe_merges import MergeTable
from loadcast.llm.frames import select_id_and_text, map_column_in_batches
from loadcast.llm.words import is_space

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 12 << 20
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Bytes that byte-level vocabularies map to the same code point. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Sample text covering every kind of chunk boundary.
_PROBE_TEXT = (
    "It's Émile, camelCase.\nNew  line \n\n\tafter 12345 a.b,c... (d)-e!?\r\nend. "
)


class BytePairCodec:
    """A BPE codec whose vocabulary is loaded on the driver and sent to tasks as a few arrays."""

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_unicode = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            zip(non_printable, range(256, 512))
        )
        self._unspell = {
            code_point: byte for byte, code_point in byte_to_unicode.items()
        }
        self._byte_ids, self._last_byte_ids = (
            np.array(
                [vocab[chr(byte_to_unicode[byte]) + suffix] for byte in range(256)],
                np.int32,
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(id_to_token) + 1
        )

        # Without a decoder, decoding joins the raw vocabulary tokens with spaces.
        self._joint = b"" if config["decoder"] else b" "
        to_bytes = self._bytes_of if config["decoder"] else str.encode
        self._pieces = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )

        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        [example] = self._split(" Ab")
        self._keeps_space = example.startswith(b" ")
        self._lowers = example.endswith(b"ab")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        expected = np.array(
            tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids, ID_TYPE
        )
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != expected.tobytes():
            raise ValueError(
                "this vocabulary splits words in a way that isn't supported"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids. Special tokens are recognized but never added."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        chunks = build_binary_array(data, boundaries).dictionary_encode()
        ids, chunk_offsets = get_bytes_and_offsets(
            self._encode_chunks(chunks.dictionary).take(chunks.indices)
        )
        return build_binary_array(
            ids, chunk_offsets[np.searchsorted(boundaries, offsets)]
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode non-null token ids, keeping special tokens. Invalid UTF-8 becomes U+FFFD."""
        texts = []
        for row_slice in iter_slices_by_size(byte_lengths(encoded), 1 << 20):
            data, offsets = get_bytes_and_offsets(encoded[row_slice])
            tokens = build_list_array(
                self._pieces.take(data.view(ID_TYPE)), offsets // ID_TYPE.itemsize
            )
            joined = pc.binary_join(tokens, self._joint)
            try:
                texts.append(joined.cast(pa.string()))
            except pa.ArrowInvalid:
                texts.append(
                    pa.array(
                        [raw.decode(errors="replace") for raw in joined.to_pylist()]
                    )
                )
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find chunk boundaries: the last whitespace before a word, or punctuation after a letter."""
        # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
        can_start_word = (data > 32) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
        for first_byte in {token.encode()[0] for token in self._special}:
            can_start_word &= data != first_byte
        # Don't treat a text's trailing whitespace as preceding the next text's first word.
        can_start_word[offsets[offsets < len(data)]] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space(data[:-1]) & can_start_word[1:]
        # A space can be part of the following word, but other whitespace cannot.
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] != 32)
        punct_chars = set(punctuation) - set("".join(self._special))
        is_punct = data.tobytes().translate(
            bytes(chr(byte) in punct_chars for byte in range(256))
        )
        is_boundary[1:-1] |= np.frombuffer(is_punct, bool)[1:] & (
            (data[:-1] | 32) - np.uint8(97) < 26
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            chunks.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        plain_words = chunks.filter(is_plain).view(pa.string())
        plain_words = (
            plain_words if self._keeps_space else pc.ascii_ltrim(plain_words, " ")
        )
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words

        pretokenized = [
            self._words(chunk)
            for chunk in chunks.filter(pc.invert(is_plain)).to_pylist()
        ]
        words = [word for chunk in pretokenized for word in chunk]
        word_bytes = pa.array(
            [b"?" if isinstance(w, int) else w for w in words], pa.binary()
        )
        data, offsets = get_bytes_and_offsets(
            pa.concat_arrays([plain_words.view(pa.binary()), word_bytes])
        )
        symbols = self._byte_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._last_byte_ids[data[last_byte_idx]]
        for word_idx, word in enumerate(words, len(plain_words)):
            if isinstance(word, int):
                symbols[last_byte_idx[word_idx]] = word

        ids, lengths = self._merges.merge(symbols, np.diff(offsets))
        n_words = np.r_[
            np.ones(len(plain_words)), [len(chunk) for chunk in pretokenized]
        ].astype(np.int64)
        encoded = build_binary_array(
            ids.astype(ID_TYPE),
            lengths_to_offsets(lengths)[lengths_to_offsets(n_words)],
        )
        plain_first_order = np.argsort(
            ~is_plain.to_numpy(zero_copy_only=False), kind="stable"
        )
        return encoded.take(np.argsort(plain_first_order, kind="stable"))

    def _words(self, chunk: bytes) -> list[bytes | int]:
        """Pre-tokenize a chunk, returning words as bytes and special tokens as ids."""
        words = []
        for part in self._around_special.split(chunk.decode(errors="replace")):
            words += (
                [self._special[part]] if part in self._special else self._split(part)
            )
        return words

    def _split(self, text: str) -> list[bytes]:
        text = (
            text if self._normaliser is None else self._normaliser.normalize_str(text)
        )
        return [
            self._bytes_of(word) for word, _ in self._splitter.pre_tokenize_str(text)
        ]

    def _bytes_of(self, token: str) -> bytes:
        if token in self._special:
            return token.encode()
        return token.translate(self._unspell).encode("latin-1")


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each full text, returning ``doc_id`` and ``ids`` (empty for null or empty text).

    Rows are encoded independently, so null or duplicate ``doc_id`` values pass through unchanged.
    """
    encode_fn = partial(_encode_batch, codec=codec, decode=False)
    return map_column_in_batches(
        select_id_and_text(docs), "text", encode_fn, "ids binary", _BATCH_BYTES
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text`` (empty for null ``ids``)."""
    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_column_in_batches(
        ids_df,
        "ids",
        lambda ids: {"text": codec.decode(ids)},
        "text string",
        _BATCH_BYTES,
    )


def round_trip_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode like :func:`encode_documents`, adding ``decoded`` text to reveal lossy tokenization."""
    encode_fn = partial(_encode_batch, codec=codec, decode=True)
    schema = "ids binary, decoded string"
    return map_column_in_batches(
        select_id_and_text(docs), "text", encode_fn, schema, _BATCH_BYTES
    )


def _encode_batch(texts: pa.Array, codec: BytePairCodec, decode: bool) -> dict:
    ids = codec.encode(texts)
    return {"ids": ids, "decoded": codec.decode(ids)} if decode else {"ids": ids}


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    model_options = [
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "byte_fallback",
    ]
    token_options = ["single_word", "lstrip", "rstrip", "normalized"]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(re.search(r"\s", token["content"]) for token in config["added_tokens"])
    ):
        raise ValueError(
            "only byte-level BPE with plainly matched special tokens is supported"
        )
