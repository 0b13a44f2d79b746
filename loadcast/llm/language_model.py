"""Document scoring with a hidden Markov language model trained on the corpus itself.

Tokens are words, with A-Z lower-cased, plus one end-of-text token per document. States emit
symbols: each frequent word has a dedicated symbol, and the rest are grouped into spelling classes,
within which their probabilities follow their counts. This bounds the matrix sizes while giving
every observed word its own probability. All unseen words map to one out-of-vocabulary token.

Word counts remain in a DataFrame. A bounded number of the most frequent words are broadcast and the
rest are joined, which also keeps the hot keys out of that join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    build_binary_array,
    split_into_chunks,
    get_bytes_and_offsets,
    build_list_array,
    mix64,
    parent_indices,
    rebatch_by_size,
    iter_slices_by_size,
)
from loadcast.llm.frames import staged, text_or_empty
from loadcast.llm.hmm import HiddenMarkovModel
from loadcast.llm.words import tokenize_lowercase

# Pseudocount added to every token, including the out-of-vocabulary token.
SMOOTHING = 0.1

# Symbol ids are 16-bit: these two special symbols, then spelling classes, then frequent words.
_END, _UNSEEN = 0, 1
_CLASS_BITS = 12
_FIRST_WORD_SYMBOL = 2 + (1 << _CLASS_BITS)
_MAX_FREQUENT_WORDS = 1 << 14
_MIN_FREQUENT_WORD_COUNT = 20

_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, symbols binary, log_counts double, "
    "rare array<struct<position: int, word: binary>>"
)


@dataclass(frozen=True)
class HmmTrainingSettings:
    """Training settings for the HMM language model.

    Baum-Welch reads every training token in each iteration, but splits sequences into segments of
    ``segment_tokens`` to bound memory use. Scoring always uses whole sequences. ``broadcast_words``
    limits the size of the vocabulary that is collected and broadcast.
    """

    n_states: int = 8
    iterations: int = 5
    segment_tokens: int = 1024
    broadcast_words: int = 1 << 19
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: HmmTrainingSettings = HmmTrainingSettings(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under a smoothed unigram model
    (``base_score``) and under the HMM (``score``). With one state the two scores are equal.

    A null or empty text has only the end-of-text token. Rows are counted and scored individually,
    so ids may be null or duplicated. Without training rows, all tokens are unseen and both scores
    are 0.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(
        F.col("doc_id").cast("long"), is_held_out, text_or_empty().alias("text")
    )
    train_texts = texts.filter("NOT held_out").select("text")
    n_ends = train_texts.count()
    word_counts = train_texts.mapInArrow(
        _count_words, "word binary, class int, count long"
    )
    agg_exprs = [F.max("class").alias("class"), F.sum("count").alias("count")]
    word_counts = staged(word_counts.groupBy("word").agg(*agg_exprs), "word-counts")

    frequent = _select_frequent_words(word_counts, settings.broadcast_words)
    token_counts, vocab_sizes = _symbol_totals(word_counts, frequent, n_ends)
    # Give unused symbols a negligible weight to avoid division by zero.
    prior = np.maximum(SMOOTHING * vocab_sizes, 1e-20)
    weights = token_counts + prior

    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(frequent)
    encoded = texts.mapInArrow(
        partial(_encode_batches, frequent=broadcast_vocab, n_ends=n_ends),
        _ENCODED_SCHEMA,
    )
    encoded = staged(
        encoded.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )
    broadcast_vocab.unpersist()

    model = HiddenMarkovModel.initial(weights, settings.n_states, settings.seed)
    sequences = encoded.filter("NOT held_out").select("symbols")
    for _ in range(settings.iterations):
        expected_counts = _compute_expected_counts(
            sequences, model, settings.segment_tokens
        )
        model = HiddenMarkovModel.from_counts(expected_counts, prior)

    # P(word | symbol) is the word's smoothed count divided by the symbol's weight.
    scoring_model = replace(model, emission=model.emission / weights)
    log_likelihood = _make_likelihood_udf(scoring_model)(
        "symbols", F.coalesce("unseen", F.array())
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    n_tokens = F.col("n_tokens")
    n_unseen = F.coalesce(F.array_size("unseen"), F.lit(0)) + int(n_ends == 0)
    return encoded.join(
        _aggregate_rare_words(encoded, word_counts), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        n_tokens,
        (n_tokens - n_unseen).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * float(np.log10(weights.sum()))).alias("base_score"),
        (log_counts + log_likelihood).alias("score"),
    )


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", 16 << 20):
        words, counts = pc.value_counts(tokenize_lowercase(batch["text"])[0]).flatten()
        yield pa.record_batch(
            {"word": words, "class": _spelling_classes(words), "count": counts}
        )


def _spelling_classes(words: pa.Array) -> np.ndarray:
    """Return each word's fallback symbol, a hash of its first two bytes and its last byte."""
    data, offsets = get_bytes_and_offsets(words)
    first, last = offsets[:-1], offsets[1:] - 1
    affix_bytes = data[[first, np.minimum(first + 1, last), last]].astype(np.uint64)
    spelling_keys = (
        affix_bytes[0] << np.uint64(16)
        | affix_bytes[1] << np.uint64(8)
        | affix_bytes[2]
    )
    return (mix64(spelling_keys) >> np.uint64(64 - _CLASS_BITS)).astype(np.int32) + 2


def _select_frequent_words(word_counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect up to ``limit`` top words with their ``symbol``, dropping ties that span the cutoff."""
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct counts.
    histogram = word_counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    words = word_counts.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    rank = np.arange(len(words))
    has_own_symbol = (rank < _MAX_FREQUENT_WORDS) & (
        words["count"].to_numpy() >= _MIN_FREQUENT_WORD_COUNT
    )
    symbols = np.where(
        has_own_symbol, _FIRST_WORD_SYMBOL + rank, words["class"].to_numpy()
    ).astype(np.uint16)
    columns = {name: words[name].combine_chunks() for name in words.column_names}
    return pa.record_batch(columns | {"symbol": symbols})


def _symbol_totals(
    word_counts: DataFrame, frequent: pa.RecordBatch, n_ends: int
) -> np.ndarray:
    """Return each symbol's training token count and the number of distinct tokens mapped to it."""
    word_symbols = frequent.filter(
        pc.greater_equal(frequent["symbol"], _FIRST_WORD_SYMBOL)
    )
    totals = np.zeros((_FIRST_WORD_SYMBOL + len(word_symbols), 2), np.int64)
    totals[_END], totals[_UNSEEN] = (n_ends, n_ends > 0), (0, 1)
    for symbol, *class_totals in (
        word_counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[symbol] = class_totals
    totals[_FIRST_WORD_SYMBOL:, 0], totals[_FIRST_WORD_SYMBOL:, 1] = (
        word_symbols["count"].to_numpy(),
        1,
    )
    np.subtract.at(
        totals, word_symbols["class"].to_numpy(), totals[_FIRST_WORD_SYMBOL:].copy()
    )
    return totals.T


def _encode_batches(
    batches, frequent: Broadcast, n_ends: int
) -> Iterator[pa.RecordBatch]:
    """Encode texts as symbols, sum frequent words' log counts and list ``rare`` words to join."""
    vocab = frequent.value
    symbol_lookup = np.append(vocab["symbol"].to_numpy(), np.uint16(0))
    log_count_lookup = np.append(np.log10(vocab["count"].to_numpy() + SMOOTHING), 0)
    for batch in rebatch_by_size(batches, "text", 8 << 20):
        words, offsets = tokenize_lowercase(batch["text"])
        vocab_idx = pc.index_in(words, vocab["word"]).fill_null(len(vocab)).to_numpy()
        doc_idx = parent_indices(np.diff(offsets))
        rare_idx = np.flatnonzero(vocab_idx == len(vocab))
        symbols = symbol_lookup[vocab_idx]
        rare_words = words.take(rare_idx)
        symbols[rare_idx] = _spelling_classes(rare_words)
        symbols = np.insert(symbols, offsets[1:], _END if n_ends else _UNSEEN)
        log_counts = np.bincount(doc_idx, log_count_lookup[vocab_idx], len(batch))
        positions = pa.array(rare_idx - offsets[doc_idx[rare_idx]], pa.int32())
        rare_entries = pa.StructArray.from_arrays(
            [positions, rare_words], ["position", "word"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(offsets) + 1,
                "symbols": build_binary_array(
                    symbols, offsets + np.arange(len(offsets))
                ),
                "log_counts": log_counts + np.log10(n_ends + SMOOTHING),
                "rare": build_list_array(
                    rare_entries, np.searchsorted(rare_idx, offsets)
                ),
            }
        )


def _aggregate_rare_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Sum the log counts of each row's rare words and collect the positions of ``unseen`` words."""
    count = F.col("count")
    return (
        encoded.select("row", F.inline("rare"))
        .join(word_counts.select("word", "count"), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.coalesce(count, F.lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
            F.collect_list(F.when(count.isNull(), F.col("position"))).alias("unseen"),
        )
    )


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, segment_tokens: int
) -> np.ndarray:
    """Run one E-step: compute expected counts per partition, then sum them in a shuffle."""
    n_states, n_symbols = model.emission.shape
    shape = (n_states, 1 + n_states + n_symbols)
    state_columns = [f"state{i}" for i in range(n_states)]
    float32_model = HiddenMarkovModel(
        *map(np.float32, (model.start, model.transition, model.emission))
    )

    def compute_partition_counts(batches):
        totals = np.zeros(shape)
        for batch in rebatch_by_size(batches, "symbols", 16 << 20):
            data, offsets = get_bytes_and_offsets(batch["symbols"])
            doc_idx, segment_offsets, lengths = split_into_chunks(
                np.diff(offsets) // 2, segment_tokens
            )
            order = np.argsort(lengths, kind="stable")
            starts = (offsets[doc_idx] // 2 + segment_offsets)[order]
            lengths = lengths[order]
            for chunk in iter_slices_by_size(lengths, 1 << 19):
                totals += float32_model.expected_counts(
                    data.view(np.uint16), starts[chunk], lengths[chunk]
                )
        events = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [events, *totals.take(events, axis=1)], names=["event", *state_columns]
        )

    schema = ", ".join(["event long", *(f"{name} double" for name in state_columns)])
    summed = (
        sequences.mapInArrow(compute_partition_counts, schema)
        .groupBy("event")
        .sum(*state_columns)
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[:, summed["event"].to_numpy()] = [
        column.to_numpy() for column in summed.columns[1:]
    ]
    return totals


def _make_likelihood_udf(model: HiddenMarkovModel):
    @F.arrow_udf("double")
    def likelihood(encoded: pa.Array, unseen_positions: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(encoded)
        symbols = data.view(np.uint16).copy()
        starts = offsets[:-1] // 2
        n_unseen = unseen_positions.value_lengths().to_numpy()
        symbols[np.repeat(starts, n_unseen) + unseen_positions.flatten().to_numpy()] = (
            _UNSEEN
        )
        return pa.array(model.log10_likelihoods(symbols, starts, np.diff(offsets) // 2))

    return likelihood
