"""A Jaccard self-join on word shingles using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a text with a string of MinHash digits. Sorted labels form the leaves of a prefix
trie, and a leaf's longest common prefix with a neighbour is the greatest depth at which it shares
a bucket. The search starts with full labels, verifies the candidates in each bucket exactly and
estimates recall from the similarities found. It then shortens the prefix until that estimate meets
the target. Highly similar duplicates end the search at long prefixes, with few false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    rebatch_by_size,
)
from loadcast.llm.frames import digest, skew_safe_join, row_key, staged, text_or_empty
from loadcast.llm.shingles import Shingling
from loadcast.llm.union_find import find_connected_components
from loadcast.llm.verification import JaccardVerifier, deduplicate_texts, text_member_id

_DIGIT_BYTES = 2


@dataclass(frozen=True)
class LshForest:
    """A forest of ``n_trees`` tries with ``depth``-digit labels, searched to ``target_recall``."""

    verifier: JaccardVerifier = JaccardVerifier(
        Shingling(by_words=True, size=5), threshold=0.8
    )
    target_recall: float = 0.999999
    n_trees: int = 32
    depth: int = 8

    def search(self, texts: DataFrame, counted: bool = True) -> tuple[DataFrame, int]:
        """Return verified similarity links between ``text`` values, and the final prefix length."""
        min_depth = self._depth_needed({}, self.depth)
        leaves = staged(
            self._leaves(texts).filter(F.col("matched") >= min_depth), "forest"
        )
        # Shuffle all texts once here, so each depth reads only candidates that share a bucket.
        candidate_ids = leaves.select("member").distinct()
        candidates = staged(
            deduplicate_texts(texts).join(candidate_ids, "member"), "candidates"
        )
        depth = self.depth
        while True:
            bucket = F.xxhash64(F.substring("label", 1, depth * _DIGIT_BYTES)).alias(
                "bucket"
            )
            entries = leaves.filter(F.col("matched") >= depth)
            entries = entries.select("member", F.col("tree").alias("band"), bucket)
            links = self.verifier.links(candidates, entries, self.n_trees, counted)
            required_depth = max(
                self._depth_needed(_min_similarity_histogram(links), depth), min_depth
            )
            if required_depth == depth:
                return links, depth
            depth = required_depth

    def _depth_needed(self, histogram: dict[float, int], searched_depth: int) -> int:
        """Return the longest prefix length estimated to reach the target recall.

        ``histogram`` counts texts by their minimum link similarity at ``searched_depth``. Counts are
        weighted by the inverse of their detection probability at that depth. A pseudocount at the
        threshold prevents sparse results from being taken as evidence that nothing was missed.
        """
        threshold = self.verifier.threshold
        similarities = np.maximum([threshold, *histogram], threshold)

        def detection_probs(depth: int) -> np.ndarray:
            return 1 - (1 - similarities**depth) ** self.n_trees

        weights = np.array([1, *histogram.values()]) / np.maximum(
            detection_probs(searched_depth), 1e-12
        )
        for depth in range(searched_depth, 1, -1):
            if (
                np.average(detection_probs(depth), weights=weights)
                >= self.target_recall
            ):
                return depth
        return 1

    def _leaves(self, texts: DataFrame) -> DataFrame:
        """Compute each distinct text's ``label`` and ``matched`` prefix length per ``tree``."""
        label_bytes = self.depth * _DIGIT_BYTES
        keyed_texts = texts.select(text_member_id("text").alias("member"), "text")
        signatures = keyed_texts.mapInArrow(
            self._sign, "member long, digits binary"
        ).distinct()
        labels = [
            F.substring("digits", tree * label_bytes + 1, label_bytes)
            for tree in range(self.n_trees)
        ]
        return (
            signatures.select(
                "member", F.posexplode(F.array(labels)).alias("tree", "label")
            )
            .repartitionByRange("tree", "label", "member")
            .sortWithinPartitions("tree", "label", "member")
            .mapInArrow(
                self._match_neighbours,
                "member long, tree int, label binary, matched long",
            )
        )

    def _sign(self, batches) -> Iterator[pa.RecordBatch]:
        n_digits = self.n_trees * self.depth
        for batch in rebatch_by_size(batches, "text", 8 << 20):
            digits = self.verifier.shingling.signatures(batch["text"], n_digits).astype(
                np.uint16
            )
            digits = build_binary_array(digits, np.arange(len(batch) + 1) * n_digits)
            yield pa.record_batch({"member": batch["member"], "digits": digits})

    def _match_neighbours(self, batches) -> Iterator[pa.RecordBatch]:
        """Yield leaves that share a prefix with a neighbour. Assume a full match at batch boundaries."""
        for leaves in rebatch_by_size(batches, "label", 8 << 20):
            labels = (
                get_bytes_and_offsets(leaves["label"])[0]
                .view(np.uint16)
                .reshape(-1, self.depth)
            )
            prefix_lengths = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            ).sum(axis=1)
            prefix_lengths = np.r_[
                self.depth, prefix_lengths * (np.diff(leaves["tree"]) == 0), self.depth
            ]
            match_depths = np.maximum(prefix_lengths[1:], prefix_lengths[:-1])
            yield leaves.append_column("matched", pa.array(match_depths)).filter(
                match_depths > 0
            )


def similar_documents(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows are linked if their text similarity is at or above the threshold. ``n_links`` counts a
    row's links, including those to exact duplicates. ``class_id`` is the smallest id in the row's
    connected component, or null if all its ids are null. Texts without words, including nulls, all
    match each other. A repeated row counts as another duplicate and gets its own output row.
    """
    rows, nodes = _cluster_documents(docs, forest, counted=True)
    cluster_ids = nodes.groupBy("root").agg(F.min("first.doc_id").alias("class_id"))
    clustered = rows.join(skew_safe_join(nodes, cluster_ids, "root"), "node")
    return clustered.select("key.doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each :func:`similar_documents` cluster."""
    _, nodes = _cluster_documents(docs, forest, counted=False)
    kept_keys = nodes.groupBy("root").agg(F.min("first").alias("key"))
    rows = docs.select(
        row_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(kept_keys.select("key"), "key").select("row.*")


def _cluster_documents(
    docs: DataFrame, forest: LshForest, counted: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``node``, and each node's ``first`` key, ``root`` and ``n_links``."""
    links, _ = forest.search(docs.select(text_or_empty().alias("text")), counted)
    rows = staged(
        docs.select(row_key().alias("key"), digest(text_or_empty()).alias("node")),
        "nodes",
    )
    nodes = (
        rows.groupBy("node")
        .agg(F.min("key").alias("first"), F.count("*").alias("copies"))
        .join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .join(find_connected_components(links.select("node", "peer")), "node", "left")
    )
    n_links_expr = "copies - 1 + coalesce(partners, 0) AS n_links"
    nodes = nodes.selectExpr(
        "node", "first", "coalesce(root, node) AS root", n_links_expr
    )
    return rows, staged(nodes, "classes")


def _min_similarity_histogram(links: DataFrame) -> dict[float, int]:
    """Count texts by their minimum link similarity, rounded down to two decimal places."""
    percent = F.floor(F.min("weakest") * 100).alias("percent")
    histogram = links.groupBy("node").agg(percent).groupBy("percent").count()
    return {percent / 100: count for percent, count in histogram.collect()}
