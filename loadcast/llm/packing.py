"""Hierarchical packing of documents into training sequences of several context sizes.

Encoded documents are hash-partitioned into pools of a few million tokens, which also mixes the
sources. Each pool buckets its documents into tiers by length, packs every tier, fills the gaps in
long windows from shorter tiers, and groups the windows into load-balanced steps (Yao et al., 2025).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    rebatch_by_group,
)
from loadcast.llm.bpe import ID_TYPE, BytePairCodec, encode_documents
from loadcast.llm.frames import text_or_empty
from loadcast.llm.tiers import assign_training_steps, pack_tiers

_PLACEMENT_COLUMNS = [
    "start",
    "length",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "rank",
]
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences, given an end-of-document id, context sizes and a rank count.

    Each rank's token budget per step equals the largest tier size. A pool holds about
    ``pool_bytes`` of text, which bounds memory use per task.
    """

    end_id: int
    tiers: tuple[int, ...] = (128, 512, 2048)
    n_ranks: int = 8
    pool_bytes: int = 8 << 20

    def __post_init__(self):
        if not self.tiers or any(
            size < 1 or max(self.tiers) % size for size in self.tiers
        ):
            raise ValueError("every tier must be positive and divide the largest")

    def pack(self, docs: DataFrame, codec: BytePairCodec) -> DataFrame:
        """Return one row per document chunk; every token, including end ids, is in exactly one.

        Each chunk has ``doc_id``, ``doc_tokens``, ``ids``, its ``start`` in the document and its
        ``length``. It is placed at ``offset`` in sequence ``sequence_id`` of size ``tier``, which
        is assigned to ``rank`` in training step ``step_id``. Sequence and step ids are unique but
        not consecutive. At most one sequence per pool is partially filled.

        A null or empty text yields only the end id. All rows are packed, including duplicates and
        those with null ids. The result doesn't depend on the order or partitioning of the input.
        """
        n_bytes = (
            docs.agg(F.sum(F.octet_length(text_or_empty()) + _ROW_OVERHEAD)).first()[0]
            or 0
        )
        n_pools = n_bytes // self.pool_bytes + 1
        terminated_ids = F.concat(
            "ids", F.lit(np.array(self.end_id, ID_TYPE).tobytes())
        )
        # Only exact duplicate rows can cause an oversized pool, which is then packed in parts.
        pool_window = Window.partitionBy("pool").orderBy("draw", "doc_id")
        cumulative_window = pool_window.rowsBetween(Window.unboundedPreceding, 0)
        cumulative_bytes = F.sum(F.octet_length("ids") + _ROW_OVERHEAD).over(
            cumulative_window
        )
        schema = [
            "doc_id long, doc_tokens long, ids binary",
            *(f"{c} long" for c in _PLACEMENT_COLUMNS),
        ]
        return (
            encode_documents(docs, codec)
            .select(
                "doc_id",
                terminated_ids.alias("ids"),
                F.xxhash64("doc_id", "ids").alias("draw"),
            )
            .withColumn("pool", F.pmod("draw", F.lit(n_pools)).cast("int"))
            .repartitionById(n_pools, "pool")
            .select(
                "doc_id",
                "ids",
                "pool",
                F.floor(cumulative_bytes / (4 * self.pool_bytes)).alias("part"),
            )
            .mapInArrow(self._pack_pool, ", ".join(schema))
        )

    def _pack_pool(self, batches) -> Iterator[pa.RecordBatch]:
        sequence_ids, step_ids = count(), count()
        for batch in rebatch_by_group(batches, ["part"], "ids", 4 * self.pool_bytes):
            data, offsets = get_bytes_and_offsets(batch["ids"])
            lengths = np.diff(offsets) // ID_TYPE.itemsize
            placements = sorted(self._place(lengths.tolist(), sequence_ids, step_ids))
            doc_indices, *columns = np.array(placements).T
            chunks = dict(zip(_PLACEMENT_COLUMNS, columns))
            for name in ("sequence_id", "step_id"):
                chunks[name] += batch["pool"][0].as_py() << 32
            doc_columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_tokens": lengths[doc_indices],
            }
            ids = build_binary_array(
                data.view(ID_TYPE), lengths_to_offsets(chunks["length"])
            )
            yield pa.record_batch(doc_columns | {"ids": ids} | chunks)

    def _place(
        self, lengths: list[int], sequence_ids: count, step_ids: count
    ) -> Iterator[tuple]:
        """Yield each chunk's document index and placement, taking new ids from the two counters."""
        for tier, windows in pack_tiers(lengths, self.tiers):
            windows_per_rank = max(self.tiers) // tier
            for assignments, step_id in zip(
                assign_training_steps(windows, self.n_ranks, windows_per_rank), step_ids
            ):
                for (rank, window), sequence_id in zip(assignments, sequence_ids):
                    offset = 0
                    for length, doc_index, start in window:
                        yield doc_index, start, length, sequence_id, offset, tier, step_id, rank
                        offset += length
