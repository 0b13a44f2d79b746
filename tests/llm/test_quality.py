import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm.quality import (
    KnnClassifier,
    drop_low_quality,
    score_quality,
    compute_term_weights,
)
from loadcast.llm.queries import knn_quality_scores
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    run_sql,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def classifier(spark):
    # The low-quality texts are synthetic: a few uppercase words repeated many times.
    texts = [
        make_random_text(n, 60) if n % 3 else f"{make_random_text(n, 2).upper()}! " * 30
        for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (999, 0),
    ]
    docs = documents(spark, [*enumerate(texts), (3, None), (None, "no id")])
    return KnnClassifier.fit(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=90
    )


def test_per_class_recall_is_high_on_held_out_documents(spark, sample_dir):
    scores = knn_quality_scores(spark, sample_dir).where("held_out").toPandas()
    scores = scores.merge(run_sql(sample_dir, "FROM labels").to_pandas())
    assert (scores.predicted == scores.quality).groupby(
        scores.quality
    ).mean().min() > 0.9


def test_scores_match_brute_force_knn(spark, classifier):
    def knn_score(text):
        embedding = (
            compute_term_weights(pa.array([text or ""]))[0] @ classifier.projection
        )
        if not embedding.any():
            return classifier.labels.mean()
        similarities = classifier.vectors @ embedding / np.linalg.norm(embedding)
        is_neighbour = (
            similarities >= np.sort(similarities)[-classifier.neighbours] - 1e-9
        )
        return np.average(
            classifier.labels[is_neighbour], weights=similarities[is_neighbour].clip(0)
        )

    assert len(classifier.labels) == 90
    actual = score_quality(
        documents(spark, make_edge_case_rows()), classifier
    ).collect()
    expected = [
        (doc_id, knn_score(text), int(knn_score(text) >= 0.7))
        for doc_id, text in make_edge_case_rows()
    ]
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_filtering_keeps_full_rows(spark, classifier):
    docs = documents(
        spark,
        [
            (1, make_random_text(500, 80)),
            (2, "KA LO! " * 40),
            (None, make_random_text(501, 80)),
        ],
    )
    assert to_multiset(drop_low_quality(docs, classifier)) == to_multiset(
        docs.where("NOT doc_id <=> 2")
    )


def test_accepts_all_documents_without_training_examples(spark):
    empty_classifier = KnnClassifier.fit(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert to_multiset(
        score_quality(documents(spark, [(1, "any")]), empty_classifier)
    ) == to_multiset([(1, 1.0, 1)])
    assert score_quality(documents(spark, []), empty_classifier).isEmpty()
