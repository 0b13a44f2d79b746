"""Sort-based exact deduplication in pure Spark SQL.

Sampled bounds split the normalised bytes into range partitions of similar size. Spark's external
sort makes equal texts adjacent within a partition, and each text is compared in full with the
previous one, so hash collisions cannot cause false matches. A large duplicate group may span
partitions and be sorted by several tasks; only its first row in each partition is compared again.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.frames import (
    find_range_index,
    get_shuffle_partitions,
    staged,
    text_or_empty,
)

_RANGE_BYTES = 128 << 20
_ROW_OVERHEAD_BYTES = 100
# Caps the sample at about a million short keys. Past this limit, ranges exceed their target size.
_MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 32


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fold_case: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared bytewise, after lower-casing A-Z if ``fold_case`` is set; null is treated as
    empty. Exactly one row per group is kept, even if rows are identical: one with the "smallest"
    or "largest" id, according to ``keep``. A null id is kept only if the group has no other id.
    """
    runs = _sort_and_mark_runs(docs.select("doc_id", "text"), keep, fold_case)
    range_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    annotated = runs.select(
        *["range", "place", "doc_id", "leads", "to_compare"],
        F.sha2("content", 256).alias("text_sha256"),
    ).withColumn("run", F.count_if("leads").over(range_window))
    annotated = annotated.withColumns(
        {
            "keep_id": F.max(F.when(F.col("leads"), F.col("doc_id"))).over(run_window),
            "group_size": F.count("*").over(run_window),
        }
    )
    annotated = staged(annotated, "sorted-runs")

    group_window = Window.partitionBy("to_compare")
    rank_window = group_window.orderBy(_keep_order(keep))
    boundary_runs = annotated.filter("to_compare IS NOT NULL").select(
        "range",
        "run",
        F.first("doc_id").over(rank_window).alias("overall_id"),
        F.sum("group_size").over(group_window).alias("overall_size"),
        (F.row_number().over(rank_window) == 1).alias("best_part"),
    )
    # Only a range's first and last groups can span ranges, so this broadcasts two rows per range.
    return annotated.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("overall_id", "keep_id").alias("keep_id"),
        F.coalesce("overall_size", "group_size").alias("group_size"),
        (F.col("leads") & F.coalesce("best_part", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fold_case: bool = True
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    first_rows = _sort_and_mark_runs(docs, keep, fold_case).filter("leads")
    first_rows = staged(first_rows.select("doc_id", "row", "to_compare"), "run-leaders")
    rank = F.row_number().over(
        Window.partitionBy("to_compare").orderBy(_keep_order(keep))
    )
    kept_boundary_rows = (
        first_rows.filter("to_compare IS NOT NULL")
        .withColumn("place", rank)
        .filter("place = 1")
    )
    return (
        first_rows.filter("to_compare IS NULL")
        .select("row.*")
        .union(kept_boundary_rows.select("row.*"))
    )


def _sort_and_mark_runs(docs: DataFrame, keep: str, fold_case: bool) -> DataFrame:
    """Range-partition and sort rows, setting ``leads`` on the first of each run of equal texts.

    ``range`` is the partition index and ``place`` is the row number within it. ``to_compare`` holds
    the content of a run's first row if its duplicate group may span partitions.
    """
    content = _normalise_text(text_or_empty("row.text"), fold_case)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    keyed_rows = rows.withColumn("content", content).select(
        "doc_id", "row", _range_partition_key().alias("route")
    )
    keyed_rows = keyed_rows.withColumn(
        "salted", F.concat("route", F.hex(F.xxhash64("doc_id")))
    )
    bounds = _sample_range_bounds(keyed_rows)

    def get_range_index(key: Column) -> Column:
        return find_range_index(key, bounds, "string")

    range_window = Window.partitionBy("range").orderBy("content", _keep_order(keep))
    may_span_ranges = get_range_index(F.col("route")) != get_range_index(
        F.concat("route", F.lit("~"))
    )
    return (
        keyed_rows.select(
            "doc_id", "row", "route", get_range_index(F.col("salted")).alias("range")
        )
        .repartitionById(len(bounds) + 1, "range")
        .withColumn("content", content)
        .withColumns(
            {
                "place": F.row_number().over(range_window),
                "leads": ~F.lag("content")
                .over(range_window)
                .eqNullSafe(F.col("content")),
            }
        )
        .withColumn(
            "to_compare", F.when(F.col("leads") & may_span_ranges, F.col("content"))
        )
    )


def _sample_range_bounds(keyed_rows: DataFrame) -> list[str]:
    """Estimate bounds for equally sized range partitions from a sample weighted by text length."""
    row_bytes = F.octet_length(text_or_empty("row.text")) + _ROW_OVERHEAD_BYTES
    total_bytes = keyed_rows.agg(F.sum(row_bytes)).first()[0] or 1
    n_ranges = min(
        max(get_shuffle_partitions(keyed_rows), total_bytes // _RANGE_BYTES),
        _MAX_RANGES,
    )
    bytes_per_sample = total_bytes // (n_ranges * _SAMPLES_PER_RANGE) + 1
    sample = keyed_rows.filter(
        F.pmod(F.xxhash64("row.text", "doc_id"), F.lit(bytes_per_sample)) < row_bytes
    )
    keys = sorted(row.salted for row in sample.select("salted").distinct().collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def _range_partition_key() -> Column:
    """Build a short sort key from the leading bytes, plus a hash to spread out common prefixes."""
    prefix = F.rpad(F.hex(F.substring("content", 1, 16)), 32, "0")
    return F.concat(prefix, F.lpad(F.hex(F.xxhash64("content")), 16, "0"))


def _normalise_text(text: Column, fold_case: bool) -> Column:
    if not fold_case:
        return text.cast("binary")
    # ``lower`` is much faster than ``translate`` but folds more than A-Z, so use it only on ASCII.
    lowercased = F.when(F.octet_length(text) == F.length(text), F.lower(text))
    return lowercased.otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    ).cast("binary")


def _keep_order(keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )
