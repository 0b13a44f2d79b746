"""Import and export records between standard WARC files and a content-addressed archive."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loadcast.llm.frames import skew_safe_join, staged
from loadcast.llm.warc import (
    RECORD_END,
    content_address,
    extract_header_field,
    read_archive,
    write_archive,
)

_GZIP_MAGIC = b"\x1f\x8b"


def export_files(
    spark: SparkSession, archive_path: str, output_dir: str, compression: str = "gzip"
) -> None:
    """Write an archive's records to a new directory as WARC files, one per task, named by Spark."""
    unterminated = F.substring(
        "record", F.lit(1), F.octet_length("record") - len(RECORD_END)
    )
    records = read_archive(spark, archive_path).select(unterminated.cast("string"))
    records.write.text(output_dir, compression=compression, lineSep=RECORD_END.decode())


def import_files(spark: SparkSession, input_dir: str, archive_path: str) -> None:
    """Import a directory of plain or gzipped WARC files into a new archive.

    Each task holds one file in memory at a time. A malformed or truncated record fails the job. A
    revisit is resolved to the payload of a record that declares the same payload digest.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("content")
    records = files.mapInArrow(
        _parse_warc_files, "head binary, payload binary, revisit boolean"
    )
    key_columns = {
        "address": content_address("payload"),
        "declared": extract_header_field("WARC-Payload-Digest"),
    }
    records = staged(records.withColumns(key_columns), "warc-records")
    non_revisits = records.filter("NOT revisit")
    originals = non_revisits.groupBy("declared").agg(F.min("address").alias("address"))
    revisits = skew_safe_join(
        records.filter("revisit").drop("address"), originals, "declared", how="left"
    )
    write_archive(non_revisits.unionByName(revisits), non_revisits, archive_path)


def _parse_warc_files(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            for records in batched(_iter_records(content.as_py()), 256):
                yield pa.RecordBatch.from_pylist(records)


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?im)^Content-Length:\s*(\d+)", header)
        if not (length_match and header.startswith(b"WARC/")):
            raise ValueError(f"not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"truncated WARC record: {header[:200]!r}")

        is_revisit = bool(re.search(rb"(?im)^WARC-Type:\s*revisit", header))
        payload_offset = 0
        if is_revisit:
            payload_offset = len(block)
        elif (
            re.search(rb"(?im)^Content-Type:\s*application/http", header)
            and RECORD_END in block
        ):
            payload_offset = block.index(RECORD_END) + len(RECORD_END)
        yield {
            "head": header + block[:payload_offset],
            "payload": block[payload_offset:],
            "revisit": is_revisit,
        }
