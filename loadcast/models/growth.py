"""Train histogram-based regression trees for all hours together, with one Spark job per level.

Each task aggregates its rows into histograms by tree, open node, feature and bin. Spark shuffles
the histograms by tree, each group finds its best splits, and only those are collected. Histogram
entries are complex numbers, so one addition updates both the sum of sample weights (real part) and
the weighted sum of targets (imaginary part).

Bootstrap weights are derived from row keys, and targets are quantised just enough to make all sums
exact. The trees are therefore independent of partitioning and of which hours are trained together.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from loadcast.models.binning import (
    LABEL_COLUMNS,
    N_BINS,
    TreeTrainingSet,
    decompress_blocks,
    iter_row_chunks,
)
from loadcast.runtime import new_scratch_path
from loadcast.sources.files import staging_folder

# Rows whose ``feature`` bin is at most ``bin`` go to node ``left``; the rest go to ``left + 1``.
_NODE = np.dtype(
    [(name, "i4") for name in ("feature", "bin", "left")]
    + [("gain", "f8"), ("sum", "c16")]
)
_LEAF = (-1, -1, -1, -1.0, 0j)

# Poisson(1) CDF and its inverse lookup table, which maps a 16-bit draw to a row's bootstrap count.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
_TIMES_DRAWN = np.searchsorted(_AT_MOST, (np.arange(2**16) + 0.5) / 2**16).astype(
    np.uint8
)

_TASK_ROWS = 2_000_000
_TASK_SUMS = 2**21

# From this many rows per node, persisting a forest's histograms for subtraction is cheaper than
# re-aggregating all rows.
_SUBTRACTING_ROWS = 20_000
_FILE_TREES = 10

_SUMS_SCHEMA = "hour long, tree long, occupied binary, sums binary, of_parents boolean"

# Rows are transposed in tiles that fit in the CPU cache.
_TILE_ROWS = 512


@dataclass
class Tree:
    """A regression tree with ``nodes`` in level order. Nodes from ``first_open`` on may still split.

    Targets are quantised to multiples of ``unit``. A tree with a ``seed`` belongs to a random
    forest: it trains on a bootstrap sample and considers a third of the features at each node.
    While ``subtracts`` enables histogram subtraction, its histograms cover all features, which does
    not affect the chosen splits.
    """

    unit: float
    weight: float = 1.0
    seed: tuple[int, ...] | None = None
    nodes: np.ndarray = field(default_factory=lambda: np.array([_LEAF], _NODE))
    first_open: int = 0
    subtracts: bool = False

    @property
    def sums_all(self) -> bool:
        """Whether open-node histograms cover all features rather than just the split candidates."""
        return self.seed is None or self.subtracts

    @property
    def n_open(self) -> int:
        """The number of nodes that the next level may split."""
        return len(self.nodes) - self.first_open

    def means(self) -> np.ndarray:
        """Return each node's mean target."""
        return self.nodes["sum"].imag / self.nodes["sum"].real

    def candidates(self, n_features: int) -> np.ndarray:
        """Return the candidate split features, with one column per open node."""
        features = np.tile(np.arange(n_features)[:, None], self.n_open)
        if self.seed is None:
            return features
        shuffled = np.random.default_rng([*self.seed, len(self.nodes)]).permuted(
            features, axis=0
        )
        return shuffled[: self.n_candidates(n_features)]

    def n_candidates(self, n_features: int) -> int:
        """Return the number of candidate features per node."""
        return n_features if self.seed is None else math.ceil(n_features / 3)

    def sums_shape(self, n_features: int) -> tuple[int, int, int]:
        """Return the ``(features, nodes, bins)`` shape of the histograms that tasks build."""
        n_histogram_features = (
            n_features if self.sums_all else self.n_candidates(n_features)
        )
        return n_histogram_features, int(self.summed().sum()), N_BINS

    def summed(self) -> np.ndarray:
        """Return a mask of the open nodes whose histograms are aggregated directly from rows.

        When histograms cover all features, the larger sibling's histogram is derived by subtracting
        the smaller sibling's from the parent's.
        """
        if not (self.sums_all and self.first_open):
            return np.ones(self.n_open, bool)
        left_weight, right_weight = (
            self.nodes["sum"].real[self.first_open :].reshape(-1, 2).T
        )
        return np.column_stack(
            [left_weight <= right_weight, left_weight > right_weight]
        ).ravel()

    def leaves(self, split_bitmaps: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
        """Return each row's leaf index, given the bitmaps from :func:`_build_split_bitmaps`.

        Each node's rows are also tracked as a bitmap, so one instruction routes many rows at once.
        """
        node_bitmaps = np.empty((len(self.nodes), math.ceil(n_rows / 8)), np.uint8)
        node_bitmaps[0] = 0xFF
        for bitmap, (feature, split_bin, left, _, _) in zip(
            node_bitmaps, self.nodes.tolist()
        ):
            if left >= 0:
                right_bitmap = np.bitwise_and(
                    bitmap,
                    split_bitmaps[feature][split_bin],
                    out=node_bitmaps[left + 1],
                )
                np.bitwise_xor(bitmap, right_bitmap, out=node_bitmaps[left])
        leaf_ids = np.flatnonzero(self.nodes["left"] < 0)
        dtype = np.min_scalar_type(len(self.nodes))
        leaves = np.zeros(n_rows, dtype)
        for bit in reversed(range(int(leaf_ids[-1]).bit_length())):
            bitmap = np.bitwise_or.reduce(node_bitmaps[leaf_ids[leaf_ids & 2**bit > 0]])
            leaves += leaves
            leaves |= np.unpackbits(bitmap, count=n_rows)
        return leaves


Ensembles = dict[int, list[Tree]]

# Features that share a joint histogram, as a mapping from feature index to bin count.
FeatureBundle = dict[int, int]


@dataclass(frozen=True)
class _ParentHistograms:
    """Histograms of the nodes split at the previous level, by hour and tree.

    Boosted-tree histograms are small and are ``collected`` to the driver. Forest histograms are
    ``stored`` in scratch tables.
    """

    collected: dict[tuple[int, int], dict] = field(default_factory=dict)
    stored: Sequence[DataFrame] = ()


def grow_forests(
    data: TreeTrainingSet,
    hours: Sequence[int],
    n_trees: int,
    depth: int,
    seed: int,
    n_parts: int,
) -> Ensembles:
    """Train a random forest for each hour."""

    def init_tree(hour: int, tree_id: int) -> Tree:
        return Tree(
            _quantisation_unit(data, hour, []), seed=(seed % 2**64, hour, tree_id)
        )

    forests = {
        hour: [init_tree(hour, tree_id) for tree_id in range(n_trees)] for hour in hours
    }
    _grow_trees(data, forests, depth, n_parts)
    return forests


def grow_boosted(
    data: TreeTrainingSet,
    hours: Sequence[int],
    n_trees: int,
    depth: int,
    step: float,
    n_parts: int,
) -> Ensembles:
    """Train gradient-boosted trees for each hour.

    The first tree fits the labels; the rest fit the negative gradient of the squared loss.
    """
    ensembles = {hour: [] for hour in hours}
    for _ in range(n_trees):
        for hour, trees in ensembles.items():
            trees.append(
                Tree(_quantisation_unit(data, hour, trees), step if trees else 1.0)
            )
        _grow_trees(data, ensembles, depth, n_parts)
    return ensembles


def _quantisation_unit(
    data: TreeTrainingSet, hour: int, earlier: Sequence[Tree]
) -> float:
    """Return a power-of-two step that keeps any sum of the next tree's targets exact in float64."""
    target_bound = max(abs(data.lowest[hour]), abs(data.highest[hour]))
    target_bound += sum(tree.weight * np.abs(tree.means()).max() for tree in earlier)
    return math.ulp(target_bound * data.n_rows * int(_TIMES_DRAWN[-1]))


def _grow_trees(
    data: TreeTrainingSet, ensembles: Ensembles, depth: int, n_parts: int
) -> None:
    """Split the open nodes of all trees, level by level, up to the given depth."""
    all_trees = [tree for trees in ensembles.values() for tree in trees]
    last_subtraction_level = (
        min(depth, (data.n_rows // _SUBTRACTING_ROWS).bit_length()) - 1
    )
    spark = data.blocks.sparkSession
    parents = _ParentHistograms()
    with staging_folder(spark, new_scratch_path(spark, "sums")) as staging_dir:
        for level in range(max(depth, 1)):
            for tree in all_trees:
                tree.subtracts = (
                    tree.seed is not None and max(level, 1) <= last_subtraction_level
                )
            if any(tree.n_open for tree in all_trees):
                should_persist = (
                    all_trees[0].subtracts and level < last_subtraction_level
                )
                path = f"{staging_dir}/{level}" if should_persist else None
                parents = _grow_level(
                    data, ensembles, parents, n_parts, depth - level, path
                )
    for tree in all_trees:
        tree.first_open = len(tree.nodes)


def _grow_level(
    data: TreeTrainingSet,
    ensembles: Ensembles,
    parents: _ParentHistograms,
    n_parts: int,
    remaining_depth: int,
    path: str | None,
) -> _ParentHistograms:
    """Grow one level and return the histograms the next one needs, written to ``path`` if given."""
    n_features = len(data.borders)
    sc = data.blocks.sparkSession.sparkContext
    ensembles_bc = sc.broadcast(ensembles)
    parents_bc = sc.broadcast(parents.collected)
    n_bins = [len(edges) + 1 for edges in data.borders]

    def build_histograms(
        hours: list[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _build_partition_histograms(
            ensembles_bc, hours, n_bins, decompress_blocks(batches)
        )

    def find_best_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hour, tree_id = (value.as_py() for value in key)
        tree = ensembles_bc.value[hour][tree_id]
        sums = _merge_histograms(
            tree, n_features, batches, parents_bc.value.get((hour, tree_id))
        )
        features = tree.candidates(n_features)
        candidate_sums = (
            sums[features, np.arange(tree.n_open)] if tree.subtracts else sums
        )
        nodes = _split(tree, candidate_sums, features, may_split=remaining_depth > 0)
        keep_histograms = bool(path) or (tree.seed is None and remaining_depth > 1)
        sparse_histogram = _encode_sparse_histogram(
            sums[:, (nodes["left"][: tree.n_open] >= 0) & keep_histograms]
        )
        yield _single_row_batch(
            hour=hour,
            tree=tree_id,
            **sparse_histogram,
            of_parents=True,
            nodes=nodes.tobytes(),
        )

    histogram_dfs = [
        blocks_df.select(
            "key", "bins", *(LABEL_COLUMNS[hour] for hour in hours)
        ).mapInArrow(partial(build_histograms, hours), _SUMS_SCHEMA)
        for hours, blocks_df in divide_work(data, ensembles, n_parts)
    ]
    by_tree = reduce(DataFrame.union, [*histogram_dfs, *parents.stored]).groupBy(
        "hour", "tree"
    )
    splits_df, stored_dfs = (
        by_tree.applyInArrow(find_best_splits, f"{_SUMS_SCHEMA}, nodes binary"),
        [],
    )
    if path:
        # Limit records per file: rows are large, and a task holds a whole file's rows in memory.
        splits_df.write.option("maxRecordsPerFile", _FILE_TREES).parquet(path)
        staged_df = splits_df.sparkSession.read.schema(splits_df.schema).parquet(path)
        stored_dfs = [staged_df.filter("length(sums) > 0").drop("nodes")]
        splits_df = staged_df.select("hour", "tree", "nodes")
    collected = {(row.hour, row.tree): row.asDict() for row in splits_df.collect()}
    for (hour, tree_id), row in collected.items():
        tree = ensembles[hour][tree_id]
        closed_nodes, tree.first_open = tree.nodes[: tree.first_open], len(tree.nodes)
        tree.nodes = np.concatenate(
            [closed_nodes, np.frombuffer(row.pop("nodes"), _NODE)]
        )
    ensembles_bc.destroy()
    parents_bc.destroy()
    return _ParentHistograms(
        {key: row for key, row in collected.items() if row.get("sums")}, stored_dfs
    )


def divide_work(
    data: TreeTrainingSet, ensembles: Ensembles, n_parts: int
) -> list[tuple[list[int], DataFrame]]:
    """Group hours so each group's histograms fit in one task, and pair each group with all rows.

    With more groups, each needs fewer partitions to keep the cores busy, so fewer histograms are
    shuffled. The data is never coalesced below ``n_parts`` partitions.
    """
    hours = [
        hour for hour, trees in ensembles.items() if any(tree.n_open for tree in trees)
    ]
    trees = (tree for hour in hours for tree in ensembles[hour])
    n_cells = sum(math.prod(tree.sums_shape(len(data.borders))) for tree in trees)
    n_groups = min(len(hours), math.ceil(n_cells / _TASK_SUMS))
    n_tasks = 2 * data.blocks.sparkSession.sparkContext.defaultParallelism
    n_parts = max(
        n_parts, math.ceil(n_tasks / n_groups), math.ceil(data.n_rows / _TASK_ROWS)
    )
    return [
        (hours[group::n_groups], data.blocks.coalesce(n_parts))
        for group in range(n_groups)
    ]


def _build_partition_histograms(
    ensembles_bc: Broadcast,
    hours: Sequence[int],
    n_bins: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one sparse histogram row per active tree of the given hours."""
    active_trees, n_features = {}, len(n_bins)
    for hour in hours:
        for tree_id, tree in enumerate(ensembles_bc.value[hour]):
            if tree.n_open:
                sums = np.zeros(tree.sums_shape(n_features), complex)
                active_trees[hour, tree_id] = tree, tree.candidates(n_features), sums

    def accumulate_chunk(
        keys: np.ndarray, bins: np.ndarray, *labels: np.ndarray
    ) -> None:
        rows = np.arange(len(keys))
        root_ids = np.zeros(len(keys), np.uint8)
        by_feature = _candidate_bins(
            bins, rows, root_ids, np.arange(n_features)[:, None]
        )
        split_bitmaps = list(map(_build_split_bitmaps, by_feature, n_bins))
        encode_bundles = cache(partial(_encode_bundle_bins, by_feature, n_bins))
        for (hour, tree_id), (tree, features, sums) in active_trees.items():
            targets = labels[hours.index(hour)]
            leaves = tree.leaves(split_bitmaps, len(keys))
            if tree.seed is None:
                targets = _compute_pseudo_residuals(
                    ensembles_bc.value[hour][:tree_id], split_bitmaps, targets
                )
            if tree.sums_all:
                _accumulate_bundle_histograms(
                    sums, tree, leaves, keys, encode_bundles, targets
                )
            else:
                _accumulate_bootstrap_histograms(
                    sums, tree, leaves, keys, bins, targets, features
                )

    for chunk in iter_row_chunks(batches):
        accumulate_chunk(*chunk)
    for (hour, tree_id), (_, _, sums) in active_trees.items():
        yield _single_row_batch(
            hour=hour, tree=tree_id, **_encode_sparse_histogram(sums), of_parents=False
        )


def _single_row_batch(**cells: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([cells])


def _encode_sparse_histogram(sums: np.ndarray) -> dict[str, bytes]:
    """Encode a histogram as an ``occupied`` bitmap and the ``sums`` of its non-empty cells."""
    occupied = sums.real > 0
    return {
        "occupied": np.packbits(occupied).tobytes(),
        "sums": sums[occupied].tobytes(),
    }


def _add_sparse_histogram(sums: np.ndarray, sparse_histogram: dict) -> None:
    occupied = np.unpackbits(
        np.frombuffer(sparse_histogram["occupied"], np.uint8)
    ).view(bool)
    sums[occupied.reshape(sums.shape)] += np.frombuffer(
        sparse_histogram["sums"], complex
    )


def bundle_features(n_bins: Sequence[int], most_bins: int) -> list[FeatureBundle]:
    """Group consecutive features into bundles with at most ``most_bins`` joint bins.

    A single addition per row then updates the histograms of all features in a bundle.
    """
    bundles = [{}]
    for feature, size in enumerate(n_bins):
        # Count a constant feature as two bins to limit the number of dimensions in a bundle.
        if math.prod(bundles[-1].values()) * max(size, 2) > most_bins:
            bundles.append({})
        bundles[-1][feature] = max(size, 2)
    return bundles


def _encode_bundle_bins(
    by_feature: np.ndarray, n_bins: Sequence[int], most_bins: int
) -> list[tuple[FeatureBundle, np.ndarray]]:
    """Return each feature bundle with every row's bins encoded as one mixed-radix joint bin index."""
    encoded_bundles = []
    for bundle in bundle_features(n_bins, most_bins):
        first_feature, *other_features = bundle
        joint_bins = by_feature[first_feature].astype(
            np.min_scalar_type(most_bins), copy=False
        )
        for feature in other_features:
            joint_bins = joint_bins * bundle[feature] + by_feature[feature]
        encoded_bundles.append((bundle, joint_bins))
    return encoded_bundles


def _accumulate_bundle_histograms(
    sums: np.ndarray,
    tree: Tree,
    leaves: np.ndarray,
    keys: np.ndarray,
    encode_bundles: Callable[[int], Sequence[tuple[FeatureBundle, np.ndarray]]],
    targets: np.ndarray,
) -> None:
    """Update the histograms of a tree's directly aggregated nodes using each bundle's joint bins.

    ``encode_bundles`` returns the bundles for a maximum joint bin count. Larger bundles need fewer
    additions, which pays off for nodes with many rows.
    """
    n_nodes = sums.shape[1]
    weights = _sample_weights(tree, keys)
    is_aggregated = np.append(np.zeros(tree.first_open, bool), tree.summed())
    rows = np.flatnonzero(_take_unchecked(is_aggregated, leaves) & (weights > 0))
    width = N_BINS**2 if len(rows) > n_nodes * N_BINS**2 // 2 else N_BINS
    node_offsets = (is_aggregated.cumsum() - is_aggregated) * width
    offsets = _take_unchecked(
        node_offsets.astype(np.min_scalar_type(n_nodes * width)),
        _take_unchecked(leaves, rows),
    )
    row_stats = _terms(
        tree, _take_unchecked(weights, rows), _take_unchecked(targets, rows)
    )
    ones = np.ones(width, complex)
    for bundle, joint_bins in encode_bundles(width):
        joint_histogram = np.zeros((n_nodes, width), complex)
        flat_indices = offsets + (
            _take_unchecked(joint_bins, rows) if len(rows) < len(keys) else joint_bins
        )
        np.add.at(joint_histogram.reshape(-1), flat_indices.astype(np.intp), row_stats)
        *leading_features, (last_feature, last_size) = bundle.items()
        joint_histogram = joint_histogram[:, : math.prod(bundle.values())]
        for feature, size in leading_features:
            by_bin = joint_histogram.reshape(n_nodes, size, -1)
            sums[feature, :, :size] += by_bin @ ones[: by_bin.shape[2]]
            joint_histogram = ones[:size] @ by_bin
        sums[last_feature, :, :last_size] += joint_histogram


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds, for which ``wrap`` mode is fastest."""
    return values.take(indices, mode="wrap")


def _sample_weights(tree: Tree, keys: np.ndarray) -> np.ndarray:
    """Return each row's sample weight: 1 for a boosted tree, otherwise its bootstrap count."""
    if tree.seed is None:
        return np.ones(len(keys), np.uint8)
    multiplier = np.random.default_rng(tree.seed).integers(2**64, dtype=np.uint64) | 1
    return _take_unchecked(_TIMES_DRAWN, (keys * multiplier >> 48).view(np.int64))


def _accumulate_bootstrap_histograms(
    sums: np.ndarray,
    tree: Tree,
    leaves: np.ndarray,
    keys: np.ndarray,
    bins: np.ndarray,
    targets: np.ndarray,
    features: np.ndarray,
) -> None:
    """Add a forest tree's bootstrap sample to the histograms of each node's candidate ``features``."""
    weights = _sample_weights(tree, keys)
    rows = np.flatnonzero((weights > 0) & (leaves >= tree.first_open))
    rows = rows.take(leaves.take(rows).argsort(kind="stable"))
    nodes = leaves.take(rows) - tree.first_open
    candidate_bins = _candidate_bins(bins, rows, nodes, features)
    _accumulate_node_histograms(
        sums,
        nodes,
        candidate_bins,
        _terms(tree, weights.take(rows), targets.take(rows)),
    )


def _build_split_bitmaps(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """For each bin of a feature, build a bitmap of the rows that fall in a higher bin.

    Bin indices are compared bit by bit, least significant first, for all rows at once.
    """
    n_bits = (n_bins - 1).bit_length()
    bitmaps = np.zeros((2**n_bits, math.ceil(len(bins) / 8)), np.uint8)
    for bit in range(n_bits):
        has_bit = np.packbits(bins & 2**bit)
        lower_bitmaps = bitmaps[: 2**bit]
        np.bitwise_and(has_bit, lower_bitmaps, out=bitmaps[2**bit : 2 ** (bit + 1)])
        lower_bitmaps |= has_bit
    return bitmaps


def _compute_pseudo_residuals(
    earlier: Sequence[Tree], split_bitmaps: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the next boosted tree's targets.

    The first tree uses the labels. Later trees use the negative gradient of the squared error,
    which is twice the residual.
    """
    predictions = np.zeros(len(labels))
    for tree in earlier:
        predictions += _take_unchecked(
            tree.weight * tree.means(), tree.leaves(split_bitmaps, len(labels))
        )
    return 2 * (labels - predictions) if earlier else labels


def _candidate_bins(
    bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Gather the candidate features' bins, one column per row. ``rows`` must be sorted by node."""
    candidate_bins = np.empty((len(features), len(nodes)), np.uint8)
    offsets = np.searchsorted(
        nodes, np.arange(features.shape[1], dtype=nodes.dtype)
    ).tolist()
    for candidates, start, end in zip(features.T, offsets, [*offsets[1:], len(nodes)]):
        for tile_start in range(start, end, _TILE_ROWS):
            tile = slice(tile_start, min(tile_start + _TILE_ROWS, end))
            candidate_bins[:, tile] = bins.take(rows[tile], axis=0).T[candidates]
    return candidate_bins


def _accumulate_node_histograms(
    sums: np.ndarray, nodes: np.ndarray, bins: np.ndarray, row_stats: np.ndarray
) -> None:
    """Add each row's weight and weighted target to its node's histogram for every candidate feature.

    Large nodes use joint histograms over pairs of candidates, which halves the number of additions.
    """
    n_nodes = sums.shape[1]
    ones = np.ones(N_BINS, complex)
    n_paired = len(bins) // 2 * 2 if len(nodes) > n_nodes * N_BINS**2 else 0
    n_cells = n_nodes * (N_BINS**2 if n_paired else N_BINS)
    offsets = nodes.astype(np.min_scalar_type(n_cells)) * N_BINS
    for pair_start in range(0, n_paired, 2):
        joint_histogram = np.zeros((n_nodes, N_BINS, N_BINS), complex)
        flat_indices = (offsets + bins[pair_start]) * N_BINS + bins[pair_start + 1]
        np.add.at(joint_histogram.reshape(-1), flat_indices.astype(np.intp), row_stats)
        sums[pair_start] += joint_histogram @ ones
        sums[pair_start + 1] += ones @ joint_histogram
    for candidate in range(n_paired, len(bins)):
        np.add.at(
            sums[candidate].reshape(-1),
            (offsets + bins[candidate]).astype(np.intp),
            row_stats,
        )


def _terms(tree: Tree, weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    row_stats = np.empty(len(targets), complex)
    row_stats.real, row_stats.imag = (
        weights,
        np.rint(targets / tree.unit) * tree.unit * weights,
    )
    return row_stats


def _merge_histograms(
    tree: Tree, n_features: int, batches: Iterator[pa.RecordBatch], parents: dict | None
) -> np.ndarray:
    """Merge a tree's per-partition histograms into an array indexed by feature, open node and bin.

    Parent histograms arrive in ``parents`` if collected, or in ``batches`` if stored.
    """
    aggregated_sums, parent_sums = np.zeros((2, *tree.sums_shape(n_features)), complex)
    for row in (row for batch in batches for row in batch.to_pylist()):
        _add_sparse_histogram(
            parent_sums if row["of_parents"] else aggregated_sums, row
        )
    if parents:
        _add_sparse_histogram(parent_sums, parents)
    is_aggregated = tree.summed()
    if is_aggregated.all():
        return aggregated_sums
    sums = np.empty((len(aggregated_sums), tree.n_open, N_BINS), complex)
    sums[:, is_aggregated], sums[:, ~is_aggregated] = (
        aggregated_sums,
        parent_sums - aggregated_sums,
    )
    return sums


def _split(
    tree: Tree, sums: np.ndarray, features: np.ndarray, may_split: bool
) -> np.ndarray:
    """Split open nodes to maximise variance reduction, and return them followed by their children."""
    cum_sums = sums.transpose(1, 0, 2).cumsum(axis=2)
    totals = cum_sums[:, 0, -1:]
    left_sums = cum_sums.reshape(tree.n_open, -1)
    right_sums = totals - left_sums
    mean_diff = left_sums.imag / left_sums.real.clip(
        min=1
    ) - right_sums.imag / right_sums.real.clip(min=1)
    gains = (
        left_sums.real * right_sums.real * (mean_diff / totals.real.clip(min=1)) ** 2
    )
    parents = np.flatnonzero((gains.max(axis=1) > 0) & may_split)
    best_splits = gains[parents].argmax(axis=1)

    nodes = np.array([_LEAF] * (tree.n_open + 2 * len(parents)), _NODE)
    nodes["sum"] = np.append(
        totals,
        np.column_stack(
            [left_sums[parents, best_splits], right_sums[parents, best_splits]]
        ),
    )
    nodes["feature"][parents] = features[best_splits // N_BINS, parents]
    nodes["bin"][parents] = best_splits % N_BINS
    nodes["left"][parents] = len(tree.nodes) + 2 * np.arange(len(parents))
    nodes["gain"][parents] = gains[parents, best_splits]
    return nodes
