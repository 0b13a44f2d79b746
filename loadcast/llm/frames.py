"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.arrays import rebatch_by_size
from loadcast.runtime import materialise

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def digest(content: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("sum"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def find_range_index(value: Column, bounds: Sequence, element_type: str) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``value``, using binary search."""
    bounds_array = F.from_json(
        F.lit(json.dumps(list(bounds))), f"array<{element_type}>"
    )
    steps = F.lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table with one row per key.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle. A
    table already aggregated by the join keys would not be reshuffled, so its keys are recomputed
    to hide the existing partitioning from the planner.
    """
    reshuffled = lookup.withColumns({key: F.greatest(key, key) for key in keys})
    return df.join(reshuffled, list(keys), how)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a table in the shared directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def map_column_in_batches(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], dict],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``func`` to ``column`` in batches of ``batch_bytes``; return ``doc_id`` and the results."""

    def map_batches(batches):
        for batch in rebatch_by_size(batches, column, batch_bytes):
            yield pa.record_batch({"doc_id": batch["doc_id"]} | func(batch[column]))

    projected = df.select(F.col("doc_id").cast("long"), column)
    return projected.mapInArrow(map_batches, f"doc_id long, {schema}")
