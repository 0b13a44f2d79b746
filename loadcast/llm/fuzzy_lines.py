"""Fuzzy line deduplication across a corpus, using MinHash LSH.

Each line gets a MinHash signature of its character shingles. Lines that match on a whole band are
verified exactly and clustered into connected components. One occurrence per component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    mix64,
    rebatch_by_size,
    find_run_offsets,
    stable_argsort,
    rebatch_by_group,
)
from loadcast.llm.frames import (
    digest,
    select_id_and_text,
    skew_safe_join,
    row_key,
    get_shuffle_partitions,
    staged,
)
from loadcast.llm.shingles import Shingling
from loadcast.llm.union_find import find_connected_components
from loadcast.llm.verification import JaccardVerifier, deduplicate_texts, text_member_id

_SHARD_ENTRIES = 1 << 20
# The low bits of a bucket id store its band index.
_BAND_BITS = 8


@dataclass(frozen=True)
class LshBanding:
    """MinHash LSH with ``n_bands`` bands of ``band_hashes`` hash values each.

    The defaults find a pair with probability 0.992 at similarity 0.8, and 0.99999 at 0.9.
    """

    verifier: JaccardVerifier = JaccardVerifier(
        Shingling(by_words=False, size=5), threshold=0.8
    )
    n_bands: int = 16
    band_hashes: int = 6

    def __post_init__(self):
        if not 0 < self.n_bands <= 1 << _BAND_BITS:
            raise ValueError(f"there must be 1 to {1 << _BAND_BITS} bands")

    def search(self, lines: DataFrame) -> DataFrame:
        """Return verified similarity links between the lines in the ``text`` column.

        Nearly all buckets contain a single line, so entries are first shuffled in packed form, one
        row per batch and shard, just to filter out these singleton buckets.
        """
        n_entries = lines.count() * self.n_bands
        n_shards = max(get_shuffle_partitions(lines), n_entries // _SHARD_ENTRIES)
        entries = (
            lines.select(text_member_id("text").alias("member"), "text")
            # Sorting makes duplicates adjacent and keeps batches deterministic across task retries.
            .sortWithinPartitions("member")
            .mapInArrow(
                partial(self._deal, n_shards=n_shards), "shard int, entries binary"
            )
            .repartitionById(n_shards, "shard")
            .mapInArrow(_filter_shared_buckets, "member long, band long, bucket long")
        )
        entries = staged(entries, "bands")
        return self.verifier.links(
            deduplicate_texts(lines), entries, self.n_bands, counted=False
        )

    def _deal(self, batches, n_shards: int) -> Iterator[pa.RecordBatch]:
        """Hash-partition each batch's entries, sending one representative per bucket to its shard.

        Entries that share a bucket within the batch are also sent together under a salted key. This
        limits skew by spreading a very large bucket over as many shards as there are batches.
        """
        for batch in rebatch_by_size(batches, "text", 8 << 20):
            unique_lines = batch.take(find_run_offsets(batch["member"].to_numpy())[:-1])
            members = unique_lines["member"].to_numpy().view(np.uint64)
            entries = np.c_[
                self._buckets(unique_lines["text"]).ravel(),
                np.repeat(members, self.n_bands),
            ]
            representatives, collisions = _group_entries(entries)
            entries = np.r_[representatives, collisions]
            shard_hashes = mix64(
                np.r_[representatives[:, 0], collisions[:, 0] ^ members[0]]
            ) >> np.uint64(32)
            shards = (shard_hashes % np.uint64(n_shards)).astype(np.int32)
            order = stable_argsort(shards)
            shard_offsets = find_run_offsets(shards[order])
            packed = build_binary_array(entries[order], 2 * shard_offsets)
            yield pa.record_batch(
                {"shard": shards[order[shard_offsets[:-1]]], "entries": packed}
            )

    def _buckets(self, texts: pa.Array) -> np.ndarray:
        signatures = self.verifier.shingling.signatures(
            texts, self.n_bands * self.band_hashes
        )
        band_rows = signatures.T.reshape(self.band_hashes, self.n_bands, -1).astype(
            np.uint64
        )
        buckets = reduce(lambda acc, row: mix64(acc ^ row), band_rows, np.uint64(0)).T
        band_bits = np.uint64(_BAND_BITS)
        return buckets >> band_bits << band_bits | np.arange(
            self.n_bands, dtype=np.uint64
        )


def drop_similar_lines(
    docs: DataFrame, banding: LshBanding = LshBanding()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row.

    Texts are split on line feeds. Among equal or similar lines, the first occurrence in the document
    with the smallest id is kept, with null ids sorted last. Blank lines are always kept, and a null
    or empty text counts as one blank line. Rows with the same id and text are treated as one
    document and get the same result.
    """
    rows = select_id_and_text(docs).withColumn("key", row_key())
    lines = rows.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    lines = lines.filter(_has_content(F.col("text")))
    components = find_connected_components(
        banding.search(lines.select("text")).select("node", "peer")
    )
    first_occurrences = (
        lines.groupBy(digest("text").alias("node"))
        .agg(F.min(F.struct("key", "number")).alias("first"))
        .join(components, "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("first").alias("first"))
        .groupBy(F.xxhash64("first.key").alias("slot"), F.col("first.key").alias("key"))
        .agg(F.collect_list("first.number").alias("numbers"))
    )

    def index_if_blank(line: Column, index: Column) -> Column:
        return F.when(~_has_content(line), index)

    # A leading numeric join key sorts much faster than the struct key alone.
    joined = skew_safe_join(
        rows.withColumn("slot", F.xxhash64("key")),
        first_occurrences,
        "slot",
        "key",
        how="left",
    )
    blank_indices = F.array_compact(F.transform("lines", index_if_blank))
    kept_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("numbers", F.array()))
    ).alias("staying")
    kept_lines = F.transform("staying", lambda index: F.col("lines")[index])
    return (
        joined.withColumn("lines", F.split("text", "\n"))
        .select("doc_id", "lines", kept_indices)
        .select(
            "doc_id",
            F.array_join(kept_lines, "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("staying")).cast("long").alias("n_removed"),
        )
    )


def _has_content(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f")) != ""


def _group_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one (bucket, member) row per bucket, and all rows of buckets with differing members."""
    encoded_buckets = pa.array(entries[:, 0]).dictionary_encode()
    bucket_idx = encoded_buckets.indices.to_numpy()
    members = entries[:, 1]
    min_members = np.full(len(encoded_buckets.dictionary), 2**64 - 1, np.uint64)
    np.minimum.at(min_members, bucket_idx, members)
    is_shared = np.zeros(len(min_members), bool)
    is_shared[bucket_idx[members != min_members[bucket_idx]]] = True
    return (
        np.c_[encoded_buckets.dictionary.to_numpy(), min_members],
        entries[is_shared[bucket_idx]],
    )


def _filter_shared_buckets(batches) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, ["shard"], "entries", 8 << 20):
        entries = (
            get_bytes_and_offsets(shard["entries"])[0].view(np.uint64).reshape(-1, 2)
        )
        buckets, members = _group_entries(entries)[1].view(np.int64).T
        bands = buckets & (1 << _BAND_BITS) - 1
        yield pa.record_batch({"member": members, "band": bands, "bucket": buckets})
