"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Every stage except
the last preserves its input columns. Null text is treated as empty, ids may be null or duplicated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.content_sort import drop_exact_duplicates
from loadcast.llm.frames import staged
from loadcast.llm.lsh_forest import drop_near_duplicates
from loadcast.llm.quality import drop_low_quality
from loadcast.llm.queries import (
    build_packing_manifest,
    quality_classifier,
    read_documents,
)
from loadcast.llm.repeated_spans import remove_repeated_spans


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_classifier(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, keeping all rows and updating ``n_chars``."""
    deduped_df = remove_repeated_spans(docs, length=200)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    n_chars = F.coalesce(
        F.length("text").cast(deduped_df.schema["n_chars"].dataType), "n_chars"
    )
    return deduped_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, one row per document chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, writing each result to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
