"""A k-nearest-neighbours classifier for document quality.

Each word contributes three terms: the word itself (hashed), its shape (length and the classes of
its first and last characters), and the distance to the previous occurrence of its bigram. Weighted
term frequencies are reduced to latent semantic vectors by a truncated singular value decomposition
of the labelled examples. Those examples are broadcast, and every document is compared with all of
them.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    build_binary_array,
    byte_lengths,
    get_bytes_and_offsets,
    mix64,
    parent_indices,
    iter_slices_by_size,
    stable_argsort,
)
from loadcast.llm.frames import select_id_and_text, text_or_empty
from loadcast.llm.words import hash_words, find_word_spans

# ASCII character classes used in word shapes. Two more classes cover other ASCII and non-ASCII.
_CHAR_CLASSES = [ascii_lowercase, ascii_uppercase, digits, ".,;:", "!?"]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_WORD_BITS = 9
_LENGTH_STEPS = 3
_DISTANCE_STEPS = 12
_SHAPE_TERM_OFFSET = 1 << _WORD_BITS
_DISTANCE_TERM_OFFSET = _SHAPE_TERM_OFFSET + _N_CHAR_CLASSES**2 * _LENGTH_STEPS
N_TERMS = _DISTANCE_TERM_OFFSET + _DISTANCE_STEPS

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted kNN model: the term-to-latent ``projection`` and the labelled unit ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> Self:
        """Fit on the documents that ``labels`` (``doc_id``, ``quality``) marks as 0 or 1.

        At most ``max_examples`` are sampled by a hash of the id, which bounds the data that is
        collected and broadcast. Null ids and labels are ignored, and multiple labels for the same
        document are averaged.
        """
        texts_df = select_id_and_text(docs)
        sample_order = [F.xxhash64("doc_id"), "doc_id"]
        sampled_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .join(texts_df, "doc_id", "semi")
            .orderBy(sample_order)
            .limit(max_examples)
        )

        @F.arrow_udf("binary")
        def term_weights_udf(texts: pa.Array) -> pa.Array:
            return build_binary_array(
                compute_term_weights(texts), np.arange(len(texts) + 1) * N_TERMS
            )

        examples = (
            texts_df.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min(term_weights_udf("text")).alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        weights = get_bytes_and_offsets(examples["terms"].combine_chunks())[0].view(
            np.float32
        )
        weights = weights.reshape(-1, N_TERMS)
        projection = _fit_lsa_projection(weights, dimensions)
        vectors = _l2_normalise_rows(weights @ projection)
        return cls(projection, vectors, examples["label"].to_numpy(), neighbours)

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Score a non-null text as the similarity-weighted mean label of its nearest neighbours.

        Examples tied with the k-th neighbour are included. A text similar to no example, such as
        an empty one, gets the mean label of all examples, or 1 if there are none.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.projection, self.vectors, self.labels)
        )
        neighbours = self.neighbours

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            projection, vectors, labels = broadcast_model.value
            scores = np.ones(len(texts))
            for start in range(0, len(texts) if len(labels) else 0, _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                similarities = (
                    _l2_normalise_rows(compute_term_weights(texts[block]) @ projection)
                    @ vectors.T
                )
                scores[block] = _weighted_votes(similarities, labels, neighbours)
            return pa.array(scores)

        return score_udf(text)


def score_quality(
    docs: DataFrame, classifier: KnnClassifier, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) per row.

    Scores depend only on the text, so ids may be null or duplicated. Null text is treated as empty.
    """
    scored = docs.select(
        "doc_id", classifier.score(docs.sparkSession, text_or_empty()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, classifier: KnnClassifier, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1, with all columns unchanged."""
    return docs.filter(
        classifier.score(docs.sparkSession, text_or_empty()) >= threshold
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of term weights per text, each ``sqrt(term count / word count)``."""
    char_classes = np.where(
        np.arange(256) < 128, _N_CHAR_CLASSES - 2, _N_CHAR_CLASSES - 1
    ).astype(np.int16)
    for class_id, characters in enumerate(_CHAR_CLASSES):
        char_classes[list(characters.encode())] = class_id

    weights = np.zeros((len(texts), N_TERMS), np.float32)
    for block in iter_slices_by_size(byte_lengths(texts) + N_TERMS, 512 << 10):
        data, byte_offsets = get_bytes_and_offsets(texts[block])
        starts, lengths, offsets = find_word_spans(data, byte_offsets)
        n_words = np.diff(offsets)
        text_indices, hashes = parent_indices(n_words), hash_words(
            data, starts, lengths
        )
        word_terms = (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
        class_pairs = (
            char_classes[data[starts]] * _N_CHAR_CLASSES
            + char_classes[data[starts + lengths - 1]]
        )
        shape_terms = (
            _SHAPE_TERM_OFFSET
            + class_pairs * _LENGTH_STEPS
            + (lengths > 1)
            + (lengths > 4)
        )
        distance_terms = _DISTANCE_TERM_OFFSET + _bigram_distance_buckets(
            hashes, text_indices
        )
        flat_indices = [
            text_indices * N_TERMS + terms
            for terms in (word_terms, shape_terms, distance_terms)
        ]
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=len(n_words) * N_TERMS
        )
        weights[block] = np.sqrt(
            counts.reshape(-1, N_TERMS) / np.maximum(n_words, 1)[:, None]
        )
    return weights


def _bigram_distance_buckets(
    hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """For the bigram ending at each word, bucket the distance to its previous occurrence.

    The bucket is the distance's capped bit length, or 0 if the text has no earlier occurrence.
    """
    bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
    bigram_hashes = (
        mix64(hashes[bigram_ends - 1]) + hashes[bigram_ends] >> np.uint64(32)
    ).view(np.int64)
    order = stable_argsort(bigram_hashes)
    duplicates = np.flatnonzero(np.diff(bigram_hashes[order]) == 0)
    previous = bigram_ends[order[duplicates]]
    current = bigram_ends[order[duplicates + 1]]
    buckets = np.zeros(len(hashes), np.int64)
    buckets[current] = np.frexp(current - previous)[1] * (
        text_indices[previous] == text_indices[current]
    )
    return np.minimum(buckets, _DISTANCE_STEPS - 1)


def _fit_lsa_projection(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors scaled by inverse document frequency (IDF)."""
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _l2_normalise_rows(weights * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    return idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]


def _weighted_votes(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    kth = max(len(labels) - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE, _TIE_TOLERANCE
    )
    rows, cols = np.divmod(
        np.flatnonzero(similarities >= cutoffs[:, None]), len(labels)
    )
    weights = similarities[rows, cols]
    positive, total = (
        np.bincount(rows, w, len(similarities))
        for w in (weights * labels[cols], weights)
    )
    scores = np.divide(
        positive, total, out=np.full(len(similarities), labels.mean()), where=total > 0
    )
    return scores.round(9)


def _l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)
