from itertools import groupby

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm.frames import staged
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    run_sql,
)


def run_stages(spark, docs, data_dir):
    """Run the pipeline stages in order and return their outputs keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = staged(stage(spark, docs, data_dir), name)
    return results


def test_each_stage_removes_its_injected_defect(spark, sample_dir):
    predicate = "quality = 1 AND n_chars > 3000 AND lang = 'en'"
    candidates = run_sql(
        sample_dir, f"FROM documents JOIN labels USING (doc_id) WHERE {predicate}"
    )
    by_size = groupby(
        sorted(candidates["text"].to_pylist(), key=len), lambda text: len(text) // 1000
    )
    a, b, c, d, e = [next(texts) for _, texts in by_size][:5]
    # The spam text, the duplicates and the shared passage are synthetic.
    spam = " ".join(f"{word}!!" for word in a.upper().split()[:30] * 9)
    passage = e[1000:1400]
    texts = [
        spam,
        a,
        a,
        b,
        replace_random_words(b, 0, 2),
        f"{c}\n{passage}",
        f"{d}\n{passage}",
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "n_chars", F.length("text")
    )

    results = run_stages(spark, docs, sample_dir)
    ids_per_stage = [
        sorted(doc_id for (doc_id,) in to_multiset(df, "doc_id"))
        for df in results.values()
    ]
    assert ids_per_stage == [[1, 2, 3, 4, 5, 6], [2, 3, 4, 5, 6], *[[2, 3, 5, 6]] * 3]
    for row in results["suffix_array_dedup"].collect():
        assert passage[100:300] not in row.text and row.n_chars == len(row.text) > 2000


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tiny_dir, rows):
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tiny_dir)
        assert name == "packing" or result.dtypes == docs.dtypes
        assert bool(result.collect()) == bool(rows)


def test_end_to_end_run_packs_most_documents(spark, tiny_dir):
    n_packed = corpus_pipeline.run(spark, tiny_dir).select("doc_id").distinct().count()
    assert 0.6 < n_packed / len(run_sql(tiny_dir, "FROM documents")) < 0.95
