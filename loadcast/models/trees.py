"""Persistence and scoring for the hourly random forests and gradient-boosted trees.

Each hour's ensemble is saved as an MLlib model. Scoring reads the saved node tables and applies all
24 ensembles to batches of rows. This matches MLlib's predictions but is many times faster than
chaining 24 models, which thrashes the CPU cache by traversing hundreds of trees for each row.
"""

import json
import math
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import SparkSession

from loadcast.models.binning import TreeTrainingSet
from loadcast.models.growth import Tree
from loadcast.runtime import create_local_df

# Spark versions whose node table format is known to be compatible with :func:`load_ensembles`.
_SUPPORTED_SPARK_VERSIONS = ("4.1.",)

_SCORING_BLOCK_ROWS = 4096

# A row's left/right decisions for this many levels fit in one byte.
_TOP_LEVELS = 8

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


@dataclass(frozen=True)
class TreeEnsembles:
    """All hourly ensembles, flattened into node arrays. A leaf's children point to itself.

    Many nodes share the same split, so ``split`` indexes into ``feature`` and ``threshold``, which
    hold the distinct splits sorted by feature. ``roots`` and ``weights`` have shape (hours, trees).
    An hour's forecast is the weighted sum of its tree predictions, divided by ``divisor``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    split: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    divisor: float
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the next day's 24 hourly loads for each row of features."""
        sums = np.empty((len(self.roots), len(features)))
        for row_slice, hour, tree_predictions in self._terms(features):
            sums[hour, row_slice] = reduce(np.add, tree_predictions)
        return sums.T / self.divisor

    def predict_stages(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted curve after each successive tree, concatenated column-wise."""
        sums = np.empty((*self.roots.T.shape, len(features)))
        for row_slice, hour, tree_predictions in self._terms(features):
            sums[:, hour, row_slice] = list(accumulate(tree_predictions))
        sums /= self.divisor
        return sums.reshape(self.roots.size, -1).T

    def _terms(self, features: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield weighted predictions of shape (trees, rows) for each row block and hour."""
        thresholds = [
            self.threshold[self.feature == i, None] for i in range(features.shape[1])
        ]
        for start in range(0, len(features), _SCORING_BLOCK_ROWS):
            row_slice = slice(start, start + _SCORING_BLOCK_ROWS)
            columns = np.ascontiguousarray(features[row_slice].T)
            above_threshold = map(np.greater, columns, thresholds)
            split_bits = np.concatenate(
                [np.packbits(mask, axis=1) for mask in above_threshold]
            )
            for hour, (roots, weights) in enumerate(zip(self.roots, self.weights)):
                leaves = self._leaves(
                    columns, self._top_nodes(split_bits, roots, columns.shape[1])
                )
                yield row_slice, hour, self.value.take(leaves) * weights[:, None]

    def _top_nodes(
        self, split_bits: np.ndarray, roots: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return the node each row reaches after traversing the top levels of each tree.

        ``split_bits`` has one bit per split and row, set if the row goes right. The rows at each
        node are also stored as a bitset, so a single instruction routes many rows at once.
        """
        nodes = roots[None]
        paths = np.zeros((len(roots), n_rows), np.uint8)
        node_bitsets = np.empty(
            (2**_TOP_LEVELS, len(roots), split_bits.shape[1]), np.uint8
        )
        node_bitsets[0] = 0xFF
        for level in range(min(self.depth, _TOP_LEVELS)):
            left = node_bitsets[: 2**level]
            right = node_bitsets[2**level : 2 ** (level + 1)]
            np.bitwise_and(
                left, split_bits.take(self.split.take(nodes), axis=0), out=right
            )
            left ^= right
            paths += (
                np.unpackbits(np.bitwise_or.reduce(right), axis=1, count=n_rows)
                * 2**level
            )
            nodes = np.concatenate([self.children[nodes, 0], self.children[nodes, 1]])
        return np.stack(list(map(np.take, nodes.T, paths)))

    def _leaves(self, columns: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Continue the traversal from ``nodes`` and return each row's leaf in each tree."""
        for _ in range(_TOP_LEVELS, self.depth):
            splits = self.split.take(nodes)
            values = np.take_along_axis(columns, self.feature.take(splits), axis=0)
            nodes = self.children.take(
                2 * nodes + (values > self.threshold.take(splits))
            )
        return nodes


def save_ensemble(
    data: TreeTrainingSet,
    hour: int,
    trees: Sequence[Tree],
    path: str,
    model_class: str,
    params: dict,
) -> None:
    """Save one hour's trees and ``params`` in the format that MLlib's ``model_class`` loads.

    Split selection does not compute sums of squares, so node impurities are saved as NaN. Neither
    predictions nor feature importances use them.
    """
    spark = data.blocks.sparkSession

    def build_metadata_json(name: str, param_map: dict, **counts: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": f"{name}_{hour}",
        }
        metadata |= {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        return json.dumps(
            metadata | {"paramMap": param_map, "defaultParamMap": {}} | counts
        )

    def write(
        subdir: str, rows: Sequence[tuple], schema: str, fmt: str = "parquet"
    ) -> None:
        create_local_df(spark, rows, schema).coalesce(1).write.save(
            f"{path}/{subdir}", fmt, "overwrite"
        )

    nodes = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _to_mllib_nodes(data, hour, tree)
    ]
    write("data", nodes, _NODE_SCHEMA)
    tree_json = build_metadata_json(
        "DecisionTreeRegressionModel", {"maxDepth": params["maxDepth"]}
    )
    tree_rows = [(i, tree_json, tree.weight) for i, tree in enumerate(trees)]
    write("treesMetadata", tree_rows, "_1 int, _2 string, _3 double")
    model_json = build_metadata_json(
        model_class, params, numFeatures=len(data.borders), numTrees=len(trees)
    )
    write("metadata", [(model_json,)], "value string", "text")


def importances(trees: Sequence[Tree], n_features: int, averaged: bool) -> list[float]:
    """Return normalised gain-based feature importances. If ``averaged``, weight trees equally."""

    def normalise(gains: np.ndarray) -> np.ndarray:
        return gains / (gains.sum() or 1)

    def compute_feature_gains(tree: Tree) -> np.ndarray:
        splits = tree.nodes[tree.nodes["left"] >= 0]
        gains = np.bincount(
            splits["feature"], splits["gain"] * splits["sum"].real, n_features
        )
        return normalise(gains) if averaged else gains

    return normalise(sum(map(compute_feature_gains, trees))).tolist()


def load_ensembles(
    spark: SparkSession,
    paths: Sequence[str],
    weights: Sequence[Sequence[float]],
    depth: int,
    averaged: bool,
) -> TreeEnsembles:
    """Load the saved MLlib ensembles for all hours. Each path must end in its hour number.

    The hyperparameters bound the collected size: a tree has fewer than ``2 ** (depth + 1)`` nodes.
    """
    _check_versions(spark, paths)
    nodes = (
        spark.read.parquet(*(f"{path}/data" for path in paths))
        .selectExpr(
            "int(regexp_extract(_metadata.file_path, '([0-9]+)/data/[^/]+$', 1)) AS hour",
            "treeID AS tree",
            "nodeData.id",
            "nodeData.prediction",
            "nodeData.leftChild",
            "nodeData.rightChild",
            "greatest(nodeData.split.featureIndex, 0L) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("hour", "tree", "id")])
    )
    arrays = {name: nodes[name].to_numpy() for name in nodes.column_names}
    node_idx = np.arange(len(nodes))
    root_idx = node_idx - arrays["id"]
    children = [
        np.where(arrays[side] < 0, node_idx, root_idx + arrays[side])
        for side in ("leftChild", "rightChild")
    ]
    thresholds, ranks = np.unique(arrays["threshold"], return_inverse=True)
    splits, split_idx = np.unique(
        arrays["feature"] * len(thresholds) + ranks, return_inverse=True
    )
    return TreeEnsembles(
        feature=splits // len(thresholds),
        threshold=thresholds[splits % len(thresholds)],
        split=split_idx,
        children=np.column_stack(children),
        value=arrays["prediction"],
        roots=np.unique(root_idx).reshape(len(paths), -1),
        weights=np.array(weights),
        divisor=len(weights[0]) if averaged else 1,
        depth=depth,
    )


def _to_mllib_nodes(data: TreeTrainingSet, hour: int, tree: Tree) -> Iterator[tuple]:
    min_label = data.lowest[hour]
    max_label = data.highest[hour]
    for node_id, (feature, last_bin, left, gain, total) in enumerate(
        tree.nodes.tolist()
    ):
        # A bootstrap sample of very few rows can be empty.
        prediction = (
            total.imag / total.real if total.real else (min_label + max_label) / 2
        )
        if tree.seed is not None:
            # Clamp so that rounding errors cannot push forest predictions outside the label range.
            prediction = min(max(prediction, min_label), max_label)
        threshold, right = (
            ([data.borders[feature][last_bin]], left + 1) if left >= 0 else ([], -1)
        )
        stats = [total.real, total.imag, math.nan]
        split = (feature, threshold, -1)
        yield node_id, prediction, math.nan, stats, int(
            total.real
        ), gain, left, right, split


def _check_versions(spark: SparkSession, paths: Sequence[str]) -> None:
    metadata_df = spark.read.json(
        [f"{path}/metadata" for path in paths], "sparkVersion string"
    )
    for (version,) in metadata_df.collect():
        if not str(version).startswith(_SUPPORTED_SPARK_VERSIONS):
            raise ValueError(
                f"trees saved by Spark {version} can't be read; train them again"
            )
