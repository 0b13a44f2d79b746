"""Tests for tree training, using random synthetic data."""

import tracemalloc
from dataclasses import replace
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from loadcast.layout import HOURS
from loadcast.models import binning, growth
from loadcast.models.binning import (
    N_BINS,
    decompress_blocks,
    iter_row_chunks,
    build_tree_training_set,
)
from loadcast.models.families import TrainingSettings, make_family
from loadcast.models.growth import Tree, divide_work, grow_boosted, grow_forests
from loadcast.runtime import create_local_df
from tests.sessions import counting_jobs

FEATURES = np.random.default_rng(0).normal(size=(3000, 6)).round(2) * [1, 1, 1, 1, 1, 0]
SIGNAL = np.sin(FEATURES[:, 0]) + FEATURES[:, 1] * (FEATURES[:, 2] > 0)
LABELS = SIGNAL[:, None] + np.random.default_rng(1).normal(size=(3000, 24)) / 10
SETTINGS = TrainingSettings(
    forest_trees=5, forest_depth=4, boosted_trees=3, boosted_depth=3
)


@pytest.fixture(scope="module")
def examples(spark):
    pairs = enumerate(zip(FEATURES.tolist(), LABELS.tolist()))
    schema = (
        "mp_id long, stat_date date, features array<double>, tload_curve array<double>"
    )
    return create_local_df(
        spark, [(meter, date(2024, 1, 1), *pair) for meter, pair in pairs], schema
    )


@pytest.fixture(scope="module")
def binned(examples):
    return build_tree_training_set(examples)


def fit_first_hour(family_name, binned, folder):
    """Fit and reload the hour 0 model; return its metadata and its forecasts for FEATURES."""
    family = make_family(family_name, SETTINGS)
    metadata_by_hour = {}
    family.fit(binned, [0], str(folder), metadata_by_hour.__setitem__)
    loaded = family.load(binned.blocks.sparkSession, str(folder), [metadata_by_hour[0]])
    return metadata_by_hour[0], loaded.predict(FEATURES)[:, 0]


def test_boosted_trees_match_mllib(examples, binned, tmp_path):
    metadata, forecasts = fit_first_hour("gbt", binned, tmp_path)
    train_df = examples.withColumn("features", array_to_vector("features"))
    train_df = train_df.withColumn("label", train_df.tload_curve[0])
    model = GBTRegressor(maxIter=3, maxDepth=3, stepSize=0.1).fit(train_df)
    expected = (
        model.transform(train_df).orderBy("mp_id").select("prediction").toArrow()[0]
    )
    np.testing.assert_allclose(forecasts, expected, atol=1e-9)
    np.testing.assert_allclose(
        metadata["importances"], model.featureImportances.toArray(), atol=1e-9
    )


def test_spark_job_count_is_independent_of_hour_count(spark, binned):
    def count_training_jobs(hours):
        with counting_jobs(spark) as jobs:
            grow_forests(binned, hours, n_trees=3, depth=2, seed=66, n_parts=2)
            grow_boosted(binned, hours, n_trees=2, depth=1, step=0.1, n_parts=2)
        return len(jobs)

    assert 0 < count_training_jobs(HOURS) == count_training_jobs([0])


def test_trees_are_independent_of_partitioning_and_other_hours(examples, binned):
    def fit_and_serialize_trees(training_set, hours):
        forests = grow_forests(
            training_set, hours, n_trees=2, depth=3, seed=66, n_parts=2
        )
        boosted = grow_boosted(
            training_set, hours, n_trees=2, depth=2, step=0.1, n_parts=2
        )
        return [tree.nodes.tobytes() for tree in forests[5] + boosted[5]]

    expected = fit_and_serialize_trees(binned, HOURS)
    assert len(set(expected)) == 4
    assert (
        fit_and_serialize_trees(build_tree_training_set(examples.repartition(7)), [5])
        == expected
    )


def test_aggregation_task_count_scales_with_row_count(binned):
    large_training_set = replace(
        binned, blocks=binned.blocks.repartition(200), n_rows=100_000_000
    )
    [(hours, blocks)] = divide_work(
        large_training_set, {0: [Tree(unit=1.0)]}, n_parts=2
    )
    assert hours == [0] and blocks.rdd.getNumPartitions() == 50


def test_histograms_aggregate_ten_binary_features_with_one_addition_per_row():
    n_bins = [2] * 20 + [N_BINS, 7, 1]
    labels = np.arange(2003.0)
    bins = np.random.default_rng(2).integers(n_bins, size=(2003, 23)).astype(np.uint8)
    columns = {"key": np.zeros(2003, np.uint64), "bins": bins, "tload0": labels}
    block = pa.RecordBatch.from_pydict(
        {name: [values.tobytes()] for name, values in columns.items()}
    )
    tree = Tree(unit=1.0)
    with patch.object(np, "add", wraps=np.add) as add_spy:
        partial_histograms = list(
            growth._build_partition_histograms(
                SimpleNamespace(value={0: [tree]}), [0], n_bins, [block]
            )
        )
    assert add_spy.at.call_count == 3
    histograms = growth._merge_histograms(tree, len(n_bins), partial_histograms, None)[
        :, 0
    ]
    np.testing.assert_array_equal(
        histograms.real, [np.bincount(b, None, N_BINS) for b in bins.T]
    )
    np.testing.assert_array_equal(
        histograms.imag, [np.bincount(b, labels, N_BINS) for b in bins.T]
    )


def test_blocks_reach_python_losslessly_compressed(binned):
    compressed = binned.blocks.select("key", "bins", "tload3").toArrow()
    assert sum(map(len, compressed["bins"].to_pylist())) < 0.8 * FEATURES.size
    [(keys, bins, labels)] = iter_row_chunks(decompress_blocks(compressed.to_batches()))
    expected = np.column_stack(list(map(np.searchsorted, binned.borders, FEATURES.T)))
    assert len(set(keys)) == len(FEATURES)
    np.testing.assert_array_equal(np.sort(labels), np.sort(LABELS[:, 3]))
    np.testing.assert_array_equal(
        bins[labels.argsort()], expected[LABELS[:, 3].argsort()]
    )


def test_bootstrap_histograms_avoid_full_copy_of_sampled_rows():
    rng = np.random.default_rng(3)
    tree = Tree(unit=1.0, seed=(66, 0, 0))
    bins = rng.integers(N_BINS, size=(20_000, 600), dtype=np.uint8)
    keys = rng.integers(2**64, size=len(bins), dtype=np.uint64)
    labels = np.ones(len(bins))
    features = tree.candidates(600)
    root_node_ids = np.zeros(len(bins), np.uint8)
    histograms = np.zeros((*features.shape, N_BINS), complex)
    tracemalloc.start()
    try:
        growth._accumulate_bootstrap_histograms(
            histograms, tree, root_node_ids, keys, bins, labels, features
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < bins.nbytes / 2


@pytest.mark.parametrize("n_nodes", [1, 7, 8, 63, 64, 128])
@pytest.mark.parametrize("rows_per_node", [3, 1100])
def test_histograms_are_exact_for_any_node_count_and_size(n_nodes, rows_per_node):
    node_ids = np.arange(n_nodes, dtype=np.uint8).repeat(rows_per_node)
    bins = np.random.default_rng(4).integers(
        N_BINS, size=(3, len(node_ids)), dtype=np.uint8
    )
    row_stats = 1 + 1j * np.arange(len(node_ids))
    histograms, expected = np.zeros((2, len(bins), n_nodes, N_BINS), complex)
    growth._accumulate_node_histograms(histograms, node_ids, bins, row_stats)
    for feature_histograms, feature_bins in zip(expected, bins):
        np.add.at(feature_histograms, (node_ids, feature_bins), row_stats)
    np.testing.assert_array_equal(histograms, expected)


@pytest.mark.parametrize("rows_per_node", [1, 600])
def test_large_forests_use_histogram_subtraction_without_changing_trees(
    binned, monkeypatch, rows_per_node
):
    aggregated_node_counts = []

    def divide_work_spy(training_set, ensembles, n_parts):
        aggregated_node_counts.append(ensembles[5][0].summed().sum())
        return divide_work(training_set, ensembles, n_parts)

    def fit_and_serialize_trees():
        forests = grow_forests(binned, [0, 5], n_trees=2, depth=4, seed=66, n_parts=2)
        return [tree.nodes.tobytes() for tree in forests[0] + forests[5]]

    expected = fit_and_serialize_trees()
    monkeypatch.setattr(growth, "_SUBTRACTING_ROWS", rows_per_node)
    monkeypatch.setattr(growth, "divide_work", divide_work_spy)
    assert fit_and_serialize_trees() == expected
    assert aggregated_node_counts == [1, 1, 2, 4 if rows_per_node == 1 else 8]


def test_bin_features_matches_searchsorted():
    bin_edges = [np.arange(-n, n, 2) / 20 for n in (N_BINS - 1, 7, 1, 0, 2, 2)]
    expected = np.column_stack(list(map(np.searchsorted, bin_edges, FEATURES.T)))
    assert np.isin(FEATURES[:, 0], bin_edges[0]).any()
    np.testing.assert_array_equal(binning.bin_features(FEATURES, bin_edges), expected)
