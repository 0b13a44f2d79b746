"""Predefined corpus jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds Parquet tables named ``<table>.parquet``: ``documents`` (``doc_id``, ``text``),
``labels`` (``doc_id``, ``quality``) and ``pages`` (``page_id``, ``url``, ``html``). Vocabularies
are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.bpe import ID_TYPE, BytePairCodec, round_trip_documents
from loadcast.llm.content_sort import find_exact_duplicates
from loadcast.llm.fuzzy_lines import drop_similar_lines
from loadcast.llm.language_model import score_documents
from loadcast.llm.lsh_forest import similar_documents
from loadcast.llm.packing import SequencePacker
from loadcast.llm.quality import KnnClassifier, score_quality
from loadcast.llm.repeated_spans import find_repeated_spans
from loadcast.llm.warc import archive_pages, extract_header_field, read_archive
from loadcast.runtime import new_scratch_path, repartition_if_small
from loadcast.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def content_sort_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group, ignoring ASCII case; the largest id is kept."""
    return find_exact_duplicates(
        spark.read.parquet(table_path(data_dir, "documents")), keep="largest"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on the removal of all repeated 200-byte substrings."""
    return find_repeated_spans(read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on 90% of the documents."""
    return score_documents(
        read_documents(spark, data_dir), held_out=_is_in_fold(0, of=10)
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines from each document."""
    return drop_similar_lines(read_documents(spark, data_dir))


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_path = new_scratch_path(spark, "archive")
    archive_pages(
        spark.read.parquet(table_path(data_dir, "pages")),
        archive_path,
        revisit_bytes=1000,
    )
    return read_archive(spark, archive_path).select(
        extract_header_field("Page-ID").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        extract_header_field("WARC-Type").alias("record_type"),
        extract_header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def knn_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), quality_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def lsh_forest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 similarity on five-word shingles."""
    return similar_documents(read_documents(spark, data_dir))


def tiered_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return the placement of each document chunk in training sequences of at most 2048 tokens."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    codec = _load_codec(tokenizer_dir, "word_bpe_49k.json")
    return round_trip_documents(read_documents(spark, data_dir), codec).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> KnnClassifier:
    """Fit the classifier on the labels in ``data_dir``, holding out a quarter for testing."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~_is_label_held_out()
    )
    return KnnClassifier.fit(read_documents(spark, data_dir), labels)


def build_packing_manifest(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack documents with end-of-document id 1, and list the chunks with token id checksums."""
    chunks = SequencePacker(end_id=1).pack(
        docs, _load_codec(tokenizer_dir, "byte_bpe_50k.json")
    )
    return chunks.select(
        *["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"],
        *["sequence_id", "offset", "tier", "step_id", "rank"],
    )


def _load_codec(tokenizer_dir: str, filename: str) -> BytePairCodec:
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
    )


def _is_label_held_out() -> Column:
    return _is_in_fold(2, of=4)


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` stable folds. Null ids match none."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
