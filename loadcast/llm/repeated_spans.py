"""Suffix-array deduplication: remove every byte that is part of a long repeated substring.

A single suffix array would be several times the size of the corpus. Instead, suffixes are sharded
by the anchor of their first ``length`` bytes, which co-locates those with a long enough common
prefix, and suffixes with a unique anchor are filtered out. What remains is highly repetitive.
Each shard is sorted using prefix-free parsing, and adjacent suffixes are compared byte by byte.

A hot anchor is salted across several shards. Each of them passes one copy of every distinct window
to another round with longer anchors, so no duplicate is missed and shard sizes stay bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.anchors import find_anchored_segments
from loadcast.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
    rebatch_by_group,
)
from loadcast.llm.frames import digest, skew_safe_join, staged, text_or_empty
from loadcast.llm.prefix_free import build_suffix_array, find_prefix_group_offsets

_SEGMENT_SCHEMA = (
    "key binary, base int, start int, windows int, anchor long, recurs boolean"
)
_MATCH_SCHEMA = "key binary, start int, end int, undecided binary"


def find_repeated_spans(
    docs: DataFrame, length: int = 200, shard_stretches: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of UTF-8 text is removed if it is in a substring of ``length`` bytes that also occurs at
    another position, in any text; all occurrences are removed. Spans are maximal, sorted and given
    as ``start`` and exclusive ``end``. Nothing is removed from null, empty or shorter texts. Ids
    are ignored, so they may be null, and a duplicate row counts as another occurrence of its text.
    ``shard_stretches`` limits a hot anchor's segments per task, and doesn't affect the result.
    """
    spans_df = _with_spans(docs.select("doc_id", "text"), length, shard_stretches)
    n_bytes = F.octet_length("content").cast("long").alias("n_bytes")
    return spans_df.select(
        "row.doc_id",
        n_bytes,
        "spans",
        _content_without_spans(False).cast("binary").alias("kept"),
    )


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, shard_stretches: int = 1024
) -> DataFrame:
    """Remove the spans of :func:`find_repeated_spans` from ``text``, keeping all rows and columns.

    A character is removed if any of its bytes is in a span. Texts without spans, including nulls,
    are unchanged.
    """
    text = F.when(F.size("spans") > 0, _content_without_spans(True)).otherwise(
        F.col("row.text")
    )
    spans_df = _with_spans(docs, length, shard_stretches)
    return spans_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, length: int, shard_stretches: int) -> DataFrame:
    """Return each input ``row`` as a struct, its text as binary ``content``, and its ``spans``."""
    if length < 1 or shard_stretches < 2:
        raise ValueError(
            "length must be positive, and a shard must hold two stretches at least"
        )
    content = text_or_empty("row.text").cast("binary").alias("content")
    keyed_docs = docs.select(
        F.struct("*").alias("row"), digest(text_or_empty()).alias("key")
    )
    chunks = keyed_docs.select("key", F.lit(0).alias("base"), content)
    chunks = chunks.filter(F.octet_length("content") >= length)

    match_dfs = []
    for gram in chain([length // 3 + 1, length - length // 8], repeat(length)):
        matches = staged(
            _run_search_round(chunks, length, gram, shard_stretches), "repeats"
        )
        match_dfs.append(
            matches.filter("undecided IS NULL").select("key", "start", "end")
        )
        chunks = matches.filter("undecided IS NOT NULL")
        chunks = chunks.selectExpr("key", "start AS base", "undecided AS content")
        if chunks.isEmpty():
            break
    spans = F.coalesce("spans", F.array()).alias("spans")
    merged_spans = _merge_spans(reduce(DataFrame.union, match_dfs))
    return skew_safe_join(keyed_docs, merged_spans, "key", how="left").select(
        "row", content, spans
    )


def _run_search_round(
    chunks: DataFrame, length: int, gram: int, shard_stretches: int
) -> DataFrame:
    """Run one round over ``chunks``, each the ``content`` at byte offset ``base`` of text ``key``."""
    segments = chunks.mapInArrow(
        partial(_extract_segments, length=length, gram=gram), _SEGMENT_SCHEMA
    )
    segments = staged(segments, "stretches")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.bool_or("recurs").alias("recurs"))
        .filter("uses > 1 OR recurs")
        .select("anchor", F.ceil(F.col("uses") / shard_stretches).alias("shards"))
    )
    candidates = F.collect_set(F.struct("start", "windows", "anchor", "shards")).alias(
        "wanted"
    )
    matched_segments = skew_safe_join(segments, repeated_anchors, "anchor")
    candidates = staged(
        matched_segments.groupBy("key", "base").agg(candidates), "wanted"
    )
    distinct_chunks = chunks.groupBy("key", "base").agg(
        F.first("content").alias("content"), (F.count("*") > 1).alias("copied")
    )
    return (
        distinct_chunks.join(candidates, ["key", "base"])
        .select(
            "key",
            "base",
            "copied",
            F.inline(F.transform("wanted", _make_segment_slicer(length))),
        )
        .withColumn("shard", F.pmod(F.xxhash64("key", "start"), "shards"))
        .select("anchor", "shard", "shards", "key", "start", "copied", "stretch")
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard", "key", "start")
        .mapInArrow(partial(_find_shard_matches, length=length), _MATCH_SCHEMA)
    )


def _make_segment_slicer(length: int):
    """Return a function that slices a segment out of its chunk.

    Slicing before the explode avoids copying a long text into every row.
    """

    def slice_segment(candidate: Column) -> Column:
        segment = F.substring(
            "content", candidate.start + 1, candidate.windows + length - 1
        )
        start = (F.col("base") + candidate.start).alias("start")
        shard_columns = [candidate[name].alias(name) for name in ("anchor", "shards")]
        return F.struct(*shard_columns, start, segment.alias("stretch"))

    return slice_segment


def _extract_segments(batches, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    def extract_batch(chunks: pa.RecordBatch) -> pa.RecordBatch:
        segments = find_anchored_segments(
            *get_bytes_and_offsets(chunks["content"]), length, gram
        )
        chunk_indices = segments.pop("text")
        return pa.record_batch(
            {name: chunks[name].take(chunk_indices) for name in ("key", "base")}
            | segments
        )

    for batch in rebatch_by_size(batches, "content", 8 << 20):
        # Hashes take eight bytes per byte of text, so use blocks small enough for the CPU cache.
        yield pa.concat_batches(
            [
                extract_batch(block)
                for block in rebatch_by_size([batch], "content", 64 << 10)
            ]
        )


def _find_shard_matches(batches, length: int) -> Iterator[pa.RecordBatch]:
    """Yield each shard's repeated spans, plus the ``undecided`` spans of salted anchors."""
    for segments in rebatch_by_group(
        batches, ["anchor", "shard"], "stretch", 512 << 10
    ):
        data, offsets = get_bytes_and_offsets(segments["stretch"])
        suffix_array = build_suffix_array(data, offsets, length)
        group_offsets = find_prefix_group_offsets(data, suffix_array, length)
        group_sizes = np.diff(group_offsets)
        lengths = np.diff(offsets)

        in_duplicate_chunk = np.repeat(
            segments["copied"].to_numpy(zero_copy_only=False), lengths
        )
        repeated_starts = suffix_array[
            np.repeat(group_sizes > 1, group_sizes) | in_duplicate_chunk[suffix_array]
        ]
        yield _windows_to_matches(segments, repeated_starts, length, undecided=False)

        first_starts = np.minimum.reduceat(suffix_array, group_offsets[:-1])
        is_salted = np.repeat(segments["shards"].to_numpy() > 1, lengths)
        yield _windows_to_matches(
            segments, first_starts[is_salted[first_starts]], length, undecided=True
        )


def _windows_to_matches(
    segments: pa.RecordBatch, window_starts: np.ndarray, length: int, undecided: bool
):
    """Return one match per run of consecutive windows, including its bytes if ``undecided``."""
    data, offsets = get_bytes_and_offsets(segments["stretch"])
    mask = np.zeros(len(data) + len(offsets), bool)
    # One padding element before each segment stops runs from crossing segment boundaries.
    padded_offsets = offsets + np.arange(len(offsets)) + 1
    mask[concat_ranges(padded_offsets[:-1], np.diff(offsets))[window_starts]] = True
    run_starts, run_ends = (np.flatnonzero(mask[1:] != mask[:-1]) + 1).reshape(-1, 2).T
    segment_indices = np.searchsorted(padded_offsets, run_starts, "right") - 1
    relative_starts = run_starts - padded_offsets[segment_indices]
    n_bytes = run_ends - run_starts + length - 1
    starts = segments["start"].to_numpy()[segment_indices] + relative_starts
    content = pa.nulls(len(starts), pa.binary())
    if undecided:
        content = data[
            concat_ranges(offsets[segment_indices] + relative_starts, n_bytes)
        ]
        content = build_binary_array(content, lengths_to_offsets(n_bytes))
    columns = [
        segments["key"].take(segment_indices),
        *np.int32([starts, starts + n_bytes]),
        content,
    ]
    return pa.record_batch(columns, names=["key", "start", "end", "undecided"])


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into sorted ``spans``."""
    key_window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("span", F.count_if("opens").over(key_window))
        .groupBy("key", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _content_without_spans(whole_characters: bool) -> Column:
    """Return ``content`` with ``spans`` removed."""

    def align_offset(offset: Column, direction: int) -> Column:
        def skip_continuation_byte(position: Column, step: Column) -> Column:
            is_continuation = F.substring("content", position + 1, F.lit(1)).between(
                b"\x80", b"\xbf"
            )
            return F.when(is_continuation, position + step).otherwise(position)

        return (
            F.aggregate(F.lit([direction] * 3), offset, skip_continuation_byte)
            if whole_characters
            else offset
        )

    def slice_content(start: Column, end: Column) -> Column:
        start = align_offset(start, 1)
        end = align_offset(end, -1)
        return F.substring("content", start + 1, end - start).cast("string")

    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.octet_length("content"))
    return F.array_join(F.zip_with(starts, ends, slice_content), "")
