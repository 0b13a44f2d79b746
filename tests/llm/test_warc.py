import gzip
import re
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadcast.llm.queries import warc_archive
from loadcast.llm.warc import archive_pages, read_archive
from loadcast.llm.warc_files import export_files, import_files
from tests.llm.corpora import to_multiset

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, including one with an injected WARC header and one with an injected record.
PAGES = [
    (1, "http://a.example/1", LARGE),
    (7, "http://a.example/7", LARGE),
    (7, "http://a.example/7", LARGE),
    (None, None, LARGE),
    (2, "http://a.example/ x\r\nWARC-Type: revisit", SMALL),
    (3, None, SMALL),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5", ""),
    (
        6,
        "http://a.example/6",
        "\r\n\r\nWARC/1.1\r\nRefers-To-Page-ID: 9\r\n\r\n" * 20_000,
    ),
]


def pages(spark, rows=PAGES):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["payload", "address", "head", "size"], F.lit("extra"))
    )


def make_raw_warc_record(record_type, content_type, block):
    headers = f"warc-type:  {record_type}\r\nContent-Type: {content_type}\r\ncontent-length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [PAGES, []])
def test_large_duplicate_payloads_become_revisit_records(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 7) if html == LARGE and page_id != 7 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    assert to_multiset(warc_archive(spark, str(tmp_path))) == to_multiset(expected)


def test_payloads_are_deduplicated_and_round_trip_through_export_and_import(
    spark, tmp_path
):
    archive_pages(pages(spark), f"{tmp_path}/first")
    assert spark.read.parquet(f"{tmp_path}/first/payloads").count() == 4
    export_files(spark, f"{tmp_path}/first", f"{tmp_path}/files")
    import_files(spark, f"{tmp_path}/files", f"{tmp_path}/second")
    records = to_multiset(read_archive(spark, f"{tmp_path}/first"))
    assert to_multiset(read_archive(spark, f"{tmp_path}/second")) == records

    headers = b"".join(header for _, header, _ in records)
    [referenced_id] = set(
        re.findall(rb"WARC-Refers-To: (<urn:uuid:[-0-9a-f]{36}>)", headers)
    )
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + referenced_id in headers


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path):
    records = [
        make_raw_warc_record(
            "warcinfo", "application/warc-fields", b"software: none\r\n\r\n"
        ),
        make_raw_warc_record(
            "response", "application/http", b"HTTP/1.0 200\r\n\r\n" + bytes(range(256))
        ),
        make_raw_warc_record("revisit", "application/http", b"HTTP/1.0 304\r\n\r\n"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    import_files(spark, f"{tmp_path}/crawl.warc.gz", f"{tmp_path}/archive")
    assert to_multiset(
        read_archive(spark, f"{tmp_path}/archive"), "record"
    ) == to_multiset(zip(records))
    export_files(spark, f"{tmp_path}/archive", f"{tmp_path}/out", compression="none")
    exported = b"".join(path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert len(exported) == sum(map(len, records)) and all(
        r in exported for r in records
    )


def test_import_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_raw_warc_record("resource", "text/plain", b"whole")[:-6]
    )
    with pytest.raises(Exception, match="truncated WARC record"):
        import_files(spark, f"{tmp_path}/cut.warc", f"{tmp_path}/archive")


def test_read_detects_corrupted_payload(spark, tmp_path):
    archive_pages(pages(spark), f"{tmp_path}/good")
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    payloads = spark.read.parquet(f"{tmp_path}/good/payloads")
    corrupted = payloads.withColumn("payload", F.lit(b"made-up damage"))
    corrupted.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(PySparkException, match="missing or damaged"):
        read_archive(spark, f"{tmp_path}/bad").collect()
