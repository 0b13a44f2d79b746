"""Exact Jaccard verification of all texts that share a bucket, without materialising pairs as rows.

A bucket is identified by its minimum member ID, the leader. All buckets with the same leader form a
neighbourhood, so two texts that collide in every band are still shuffled and compared only once: in
the neighbourhood of their minimum shared leader. A large neighbourhood is split into blocks, and
each pair of blocks is a tile that any task can process. A tile returns one row per linked text.

Two kinds of large group need only linear work. Exact duplicates are removed up front. Texts in an
oversized neighbourhood are first compared with the leader only: those similar enough form a core,
whose members are linked without pairwise comparison. Only the rest are compared with all the others.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    iter_slices_by_size,
    stable_argsort,
    rebatch_by_group,
)
from loadcast.llm.frames import digest, skew_safe_join, staged
from loadcast.llm.shingles import Shingling
from loadcast.llm.union_find import union_pairs

_NO_LEADER = 2**63 - 1
_LEADER_BLOCK = -1
_TILE_KEYS = ["leader", "low", "high"]
_EDGE_COLUMNS = ["node", "peer", "partners", "weakest"]
_VERIFIED_SCHEMA = (
    "leader long, node binary, copies long, peer binary, partners long, weakest double"
)
# Minimum weight of a text in bytes, so that a block's row count is bounded as well as its size.
_MIN_WEIGHT = 2048


def text_member_id(text: Column | str) -> Column:
    """Return the 64-bit hash that identifies a text in buckets."""
    return F.xxhash64(text)


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with its ``member`` ID and number of ``copies``."""
    return texts.groupBy(text_member_id("text").alias("member")).agg(
        F.first("text").alias("text"), F.count("*").alias("copies")
    )


@dataclass(frozen=True)
class JaccardVerifier:
    """Links texts whose shingle sets have a Jaccard similarity of ``threshold`` or more."""

    shingling: Shingling
    threshold: float
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def links(
        self, texts: DataFrame, entries: DataFrame, n_bands: int, counted: bool
    ) -> DataFrame:
        """Verify the candidates in ``entries`` (``member``, ``band``, ``bucket``) and return edges.

        ``texts`` is the output of :func:`deduplicate_texts`. Each result row describes a linked
        text: its digest (``node``), the digest of a ``peer`` in the same connected component, its
        minimum similarity (``weakest``), and the total copies of other texts it is linked to
        (``partners``). A node may have several rows, whose partner counts are additive; the
        node-peer edges span the components. Unless ``counted`` is true, only the components are exact.
        """
        weight = F.expr(
            f"least(greatest(octet_length(text), {_MIN_WEIGHT}), {self.block_bytes})"
        )
        members = texts.join(_find_bucket_leaders(entries, n_bands), "member")
        members = staged(
            members.withColumns({"node": digest("text"), "weight": weight}), "members"
        )

        # Jaccard distance is a metric, so texts within half the maximum distance of a leader are all linked.
        core_threshold = (
            min((1 + self.threshold) / 2 + 1e-9, 1) if counted else self.threshold
        )
        cores = replace(self, threshold=core_threshold)._cores(members)
        core_totals = cores.groupBy("core").agg(F.sum("copies").alias("total"))
        core_edges = skew_safe_join(cores, core_totals, "core").withColumn(
            "partners", F.expr("total - copies")
        )
        members = members.join(cores.select("node", "core"), "node", "left")
        tile_edges = self._compare(self._tiles(_explode_neighbourhoods(members)))
        return staged(
            tile_edges.select(_EDGE_COLUMNS).union(core_edges.select(_EDGE_COLUMNS)),
            "verified",
        )

    def _cores(self, members: DataFrame) -> DataFrame:
        """Find texts similar to the leader of an oversized neighbourhood.

        A text's ``core`` is the minimum ID among the leaders it matches.
        """
        memberships = _explode_neighbourhoods(members.withColumn("core", F.lit(None)))
        oversized = memberships.groupBy("leader").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        oversized = staged(oversized.filter("blocks > 1"), "crowded")
        is_leader = F.col("member") == F.col("leader")
        assignments = memberships.join(oversized, "leader").withColumns(
            {
                "block": F.when(is_leader, _LEADER_BLOCK).otherwise(
                    _hash_to_block("blocks")
                ),
                "others": F.when(is_leader, _index_range("blocks")).otherwise(
                    F.lit([_LEADER_BLOCK])
                ),
            }
        )
        min_leader_match = F.min(
            F.struct(F.col("leader").alias("core"), "peer", "weakest", "copies")
        )
        matches = self._compare(assignments).filter("node != peer")
        cores = (
            matches.groupBy("node")
            .agg(min_leader_match.alias("best"))
            .select("node", "best.*")
        )
        return cores.limit(0) if oversized.isEmpty() else staged(cores, "cores")

    def _tiles(self, memberships: DataFrame) -> DataFrame:
        """Assign each row a ``block`` and the blocks to compare it with (``others``).

        Blocks of a neighbourhood's largest core are not compared with each other.
        """
        main_core = F.max(F.when(F.col("core").isNotNull(), F.struct("weight", "core")))
        main_weight = F.coalesce(main_core["weight"], F.lit(0))
        layouts = (
            memberships.groupBy("leader", "core")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("leader")
            .agg(
                main_core["core"].alias("main"),
                self._blocks(main_weight).alias("n_inner"),
                self._blocks(F.sum("weight") - main_weight).alias("n_outer"),
            )
        )
        layouts = staged(layouts.filter("n_inner > 0 OR n_outer > 1"), "layouts")
        in_main_core = F.col("core") == F.col("main")
        block = F.when(
            in_main_core, F.col("n_outer") + _hash_to_block("n_inner")
        ).otherwise(_hash_to_block("n_outer"))
        n_others = F.col("n_outer") + F.when(in_main_core, 0).otherwise(
            F.col("n_inner")
        )
        with_layout = memberships.join(layouts, "leader", "left").fillna(
            {"n_inner": 0, "n_outer": 1}
        )
        return with_layout.withColumns(
            {"block": block, "others": _index_range(n_others)}
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_bytes)

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Shuffle each text to the tiles pairing its ``block`` with each of ``others``, and verify."""
        core = F.coalesce("core", F.lit(_NO_LEADER)).alias("core")
        return (
            assignments.withColumn("other", F.explode("others"))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .select(*_TILE_KEYS, "block", "node", "text", "copies", "leaders", core)
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS, "block", "node")
            .mapInArrow(self._verify, _VERIFIED_SCHEMA)
        )

    def _verify(self, batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS, "text", 256 << 10):
            tile_ids = parent_indices(
                np.diff(
                    find_run_offsets(*(batch[key].to_numpy() for key in _TILE_KEYS))
                )
            )
            bitsets = _ShingleBitsets(
                *self.shingling.numbers(batch["text"], tile_ids), tile_ids
            )
            copies = batch["copies"].to_numpy()
            parents = np.arange(len(batch))
            partner_counts = np.zeros(len(batch), np.int64)
            min_similarity = np.ones(len(batch))
            for left, right in _candidate_pairs(batch, tile_ids, bitsets.widths):
                similarity = bitsets.jaccard(left, right)
                is_match = similarity >= self.threshold
                left = left[is_match]
                right = right[is_match]
                similarity = similarity[is_match]
                union_pairs(parents, left, right)
                for src, dst in ((left, right), (right, left)):
                    np.add.at(partner_counts, src, copies[dst])
                    np.minimum.at(min_similarity, src, similarity)
            passthrough = {name: batch[name] for name in ("leader", "node", "copies")}
            computed = {
                "peer": batch["node"].take(parents),
                "partners": partner_counts,
                "weakest": min_similarity,
            }
            yield pa.record_batch(passthrough | computed).filter(partner_counts > 0)


class _ShingleBitsets:
    """One bitset per text, with a bit for every shingle shared within the text's tile."""

    def __init__(self, shingles: np.ndarray, lengths: np.ndarray, tile_ids: np.ndarray):
        order = stable_argsort(shingles)
        shingles = shingles[order]
        text_ids = parent_indices(lengths)[order]
        distinct = find_run_offsets(shingles, text_ids)[:-1]
        text_ids = text_ids[distinct]
        run_offsets = find_run_offsets(shingles[distinct])
        self.sizes = np.bincount(text_ids)

        shared = np.flatnonzero(np.diff(run_offsets) > 1)
        run_starts = run_offsets[shared]
        doc_freqs = np.diff(run_offsets)[shared]
        shingle_tiles = tile_ids[text_ids[run_starts]]
        bits_per_tile = np.bincount(shingle_tiles, minlength=tile_ids[-1] + 1)
        bit_indices = np.empty(len(shared), np.int64)
        bit_indices[stable_argsort(shingle_tiles)] = concat_ranges(0, bits_per_tile)
        bit_indices = np.repeat(bit_indices, doc_freqs)

        self.widths = (bits_per_tile // 64 + 1)[tile_ids]
        self.starts = lengths_to_offsets(self.widths)
        self.bits = np.zeros(self.starts[-1], np.uint64)
        word_indices = self.starts[text_ids[concat_ranges(run_starts, doc_freqs)]] + (
            bit_indices >> 6
        )
        np.add.at(self.bits, word_indices, (1 << (bit_indices & 63)).view(np.uint64))

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair. Both texts must be in the same tile."""
        widths = self.widths[left]
        left_bits, right_bits = (
            self.bits[concat_ranges(self.starts[side], widths)]
            for side in (left, right)
        )
        intersection = np.diff(
            lengths_to_offsets(np.bitwise_count(left_bits & right_bits))[
                lengths_to_offsets(widths)
            ]
        )
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)


def _find_bucket_leaders(entries: DataFrame, n_bands: int) -> DataFrame:
    """Return the ``leaders``, in band order, of each member that shares a bucket."""
    buckets = (
        entries.groupBy("band", "bucket")
        .agg(F.min("member").alias("leader"), F.max("member").alias("last"))
        .filter("leader != last")
    )
    leader_exprs = ", ".join(
        f"min(if(band = {band}, leader, {_NO_LEADER}))" for band in range(n_bands)
    )
    with_leader = skew_safe_join(entries, buckets, "bucket", "band")
    return with_leader.groupBy("member").agg(
        F.expr(f"array({leader_exprs})").alias("leaders")
    )


def _explode_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return one row per member and neighbourhood."""
    return members.withColumn(
        "leader", F.explode(F.array_except("leaders", F.lit([_NO_LEADER])))
    )


def _hash_to_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _index_range(stop: Column | str) -> Column:
    return F.slice(F.sequence(F.lit(0), stop), F.lit(1), stop)


def _candidate_pairs(
    batch: pa.RecordBatch, tile_ids: np.ndarray, widths: np.ndarray
) -> Iterator[tuple]:
    """Yield the row index pairs that each tile must compare, in chunks of bounded size."""
    leader, low, high, block, core = (
        batch[name].to_numpy() for name in (*_TILE_KEYS, "block", "core")
    )
    leaders = batch["leaders"].flatten().to_numpy().reshape(len(batch), -1)
    block_offsets = find_run_offsets(tile_ids, block)
    next_block_start = np.repeat(block_offsets[1:], np.diff(block_offsets))
    starts = np.where(low == high, np.arange(len(batch)) + 1, next_block_start)
    n_pairs = np.searchsorted(tile_ids, tile_ids, "right") - starts
    for chunk in iter_slices_by_size(n_pairs * (widths + leaders.shape[1]), 1 << 18):
        left = parent_indices(n_pairs[chunk]) + chunk.start
        right = concat_ranges(starts[chunk], n_pairs[chunk])
        left_leaders = leaders[left]
        should_compare = (
            np.where(left_leaders == leaders[right], left_leaders, _NO_LEADER).min(
                axis=1
            )
            == leader[left]
        )
        should_compare &= (core[left] != core[right]) | (core[left] == _NO_LEADER)
        should_compare |= low[left] == _LEADER_BLOCK
        yield left[should_compare], right[should_compare]
