"""Tests for scoring with saved trees, using random synthetic data."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from loadcast.models.trees import load_ensembles
from loadcast.runtime import create_local_df

# The row count exceeds one block and is not byte-aligned (not a multiple of 8).
FEATURES = np.random.default_rng(0).integers(-6, 6, size=(4203, 3)) * 1.0


def fit_and_reload_forest(spark, folder, depth):
    """Fit and save a forest; return the reloaded model, test features and MLlib's predictions.

    Half of the test rows lie exactly on split thresholds.
    """

    def make_labeled_df(features):
        rows = [
            (idx, row, row[0] * row[1] + row[2])
            for idx, row in enumerate(features.tolist())
        ]
        df = create_local_df(
            spark, rows, "at long, features array<double>, label double"
        )
        return df.withColumn("features", array_to_vector("features"))

    forest = RandomForestRegressor(
        numTrees=2, maxDepth=depth, seed=1, featureSubsetStrategy="all"
    )
    model = forest.fit(make_labeled_df(FEATURES))
    assert max(tree.depth for tree in model.trees) == depth
    model.save(f"{folder}/hour_00")
    features = FEATURES + np.arange(len(FEATURES))[:, None] % 2 / 2
    expected = (
        model.transform(make_labeled_df(features))
        .orderBy("at")
        .select("prediction")
        .toArrow()[0]
    )
    loaded = load_ensembles(
        spark, [f"{folder}/hour_00"], [model.treeWeights], depth, averaged=True
    )
    return loaded, features, expected


@pytest.mark.parametrize("depth", [0, 10])
def test_predictions_match_mllib_at_any_depth(spark, tmp_path, depth):
    loaded, features, expected = fit_and_reload_forest(spark, tmp_path, depth)
    np.testing.assert_array_equal(loaded.predict(features)[:, 0], expected)
    np.testing.assert_array_equal(loaded.predict_stages(features)[:, -1], expected)


def test_scoring_does_not_materialize_row_by_tree_matrix(spark, tmp_path):
    small_forest, features, _ = fit_and_reload_forest(spark, tmp_path, 2)
    large_forest = replace(
        small_forest,
        roots=np.tile(small_forest.roots, 10),
        weights=np.tile(small_forest.weights, 10),
    )
    tiled_features = np.tile(features, (25, 1))
    tracemalloc.start()
    try:
        large_forest.predict(tiled_features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(tiled_features) * 20 * 8
