from collections import Counter
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm.arrays import lengths_to_offsets
from loadcast.llm.hmm import HiddenMarkovModel
from loadcast.llm.language_model import HmmTrainingSettings, score_documents
from loadcast.llm.queries import hidden_markov_scores
from tests.llm.corpora import documents, folded, make_edge_case_rows

SEQUENCES = [[0], [2, 1, 3, 3, 0], [1, 0], [3, 2, 0]]
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])
FLATTENED_SEQUENCES = (
    np.concatenate(SEQUENCES),
    lengths_to_offsets(LENGTHS)[:-1],
    LENGTHS,
)


@pytest.fixture
def model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )


def compute_path_probabilities(model, symbols):
    """Return the joint probability of the observed symbols and each hidden state path."""
    return {
        path: model.start[path[0]]
        * prod(model.transition[transition] for transition in pairwise(path))
        * prod(model.emission[pair] for pair in zip(path, symbols))
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_sums_over_all_paths(model):
    expected = [
        log10(sum(compute_path_probabilities(model, symbols).values()))
        for symbols in SEQUENCES
    ]
    assert model.log10_likelihoods(*FLATTENED_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration(model):
    expected = np.zeros((3, 1 + 3 + 4))
    for symbols in SEQUENCES:
        joint_probs = compute_path_probabilities(model, symbols)
        for path, probability in joint_probs.items():
            cells = [(path[0], 0), *((a, 1 + b) for a, b in pairwise(path))]
            for cell in cells + [
                (state, 4 + symbol) for state, symbol in zip(path, symbols)
            ]:
                expected[cell] += probability / sum(joint_probs.values())
    np.testing.assert_allclose(model.expected_counts(*FLATTENED_SEQUENCES), expected)


@pytest.mark.parametrize("broadcast_words", [0, 40])
def test_counts_match_brute_force_and_single_state_hmm_matches_unigram_model(
    spark, broadcast_words
):
    rows = [
        (i, i in (5, 10), [*folded(text).split(), None])
        for i, text in make_edge_case_rows()
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, held_out, tokens in rows:
        score = sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, held_out, len(tokens), n_known, counts.total(), score, score)
        )

    settings = HmmTrainingSettings(
        n_states=1, iterations=1, broadcast_words=broadcast_words
    )
    actual = score_documents(
        documents(spark, make_edge_case_rows()), F.col("doc_id").isin(5, 10), settings
    )
    actual = sorted(map(tuple, actual.collect()), key=str)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=str)]


def test_hmm_outperforms_unigram_model_on_held_out_documents(spark, sample_dir):
    scores = hidden_markov_scores(spark, sample_dir).where("held_out").toPandas()
    assert (scores.score > scores.base_score).mean() > 0.95
    assert (scores.score - scores.base_score).sum() / scores.n_tokens.sum() > 0.3


@pytest.mark.parametrize("rows", [[], [(1, "never seen")]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, rows):
    actual = score_documents(
        documents(spark, rows), F.lit(True), HmmTrainingSettings(iterations=1)
    ).collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx((1, True, 3, 0, 0, 0, 0))
    ] * len(rows)
