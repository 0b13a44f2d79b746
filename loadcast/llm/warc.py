"""A content-addressed archive of WARC records (ISO 28500).

An archive is a folder with two Parquet tables. ``payloads`` stores each distinct payload once, keyed
by its SHA-256 ``address``. ``heads`` stores, for each record, the exact bytes before its payload
(WARC and HTTP headers) and that address. Joining the two reconstructs every record byte for byte.

A revisit record has no payload bytes of its own, but still references the original payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.frames import skew_safe_join, staged, text_or_empty

RECORD_END = b"\r\n\r\n"

# The standard WARC profile for a revisit with an identical payload.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 1000,
    warc_date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``revisit_bytes``, the one with the largest ID is
    a response record and the others are revisits. Rows that tie for that ID are all responses, and a
    null ID ranks last. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    Whitespace in a URL is percent-encoded so that it can't break the header. ``warc_date`` sets the
    WARC-Date of every record.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), url.alias("url"), payload)

    metadata_columns = [
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"),
    ]
    captures = pages.select(
        "page_id", "url", content_address("payload").alias("address"), *metadata_columns
    )
    captures = staged(captures, "captures")
    originals = (
        captures.filter(F.col("size") >= revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("captures"),
        )
        .filter("captures > 1")
    )
    original_id = F.col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    headers = skew_safe_join(captures, originals, "address", how="left").withColumn(
        "revisit", is_revisit
    )
    write_archive(
        headers.withColumn("head", _build_record_header(warc_date)), pages, path
    )


def write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write headers (``head``, ``address``, ``revisit``) and payloads (``payload``) to a new path.

    Payloads are deduplicated by their bytes, and a digest collision raises ``ValueError``.
    Headers are written last, so an archive that can be read is complete.
    """
    distinct_payloads = payloads.select("payload").distinct()
    keyed_payloads = distinct_payloads.select(
        content_address("payload").alias("address"), "payload"
    )
    keyed_payloads.write.option("parquet.enable.dictionary", "false").parquet(
        f"{path}/payloads"
    )
    address_counts = (
        headers.sparkSession.read.parquet(f"{path}/payloads").groupBy("address").count()
    )
    if not address_counts.filter("count > 1").isEmpty():
        raise ValueError(f"different payloads share a digest in {path}")
    headers.select("head", "address", "revisit").write.parquet(f"{path}/heads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each full ``record`` with its ``head`` and ``payload`` (the original's, for a revisit).

    Every payload is validated against its address, and a missing or corrupt one fails the job. Only
    a revisit of a record outside the archive has a null payload.
    """
    headers, payloads = (
        spark.read.parquet(f"{path}/{table}") for table in ("heads", "payloads")
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("payload missing or damaged: "), F.hex("address"))
    )
    is_valid = content_address("payload").eqNullSafe(F.col("address"))
    verified_payload = (
        F.when(is_valid, F.col("payload")).otherwise(integrity_error).alias("payload")
    )
    body = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat("head", body, F.lit(RECORD_END)).alias("record")
    joined = headers.join(payloads, "address", "left").select(
        "head", "revisit", verified_payload
    )
    return joined.select(record, "head", "payload")


def content_address(payload: Column | str) -> Column:
    """Return the SHA-256 digest used as a payload's storage key."""
    return F.unhex(F.sha2(payload, 256))


def extract_header_field(name: str) -> Column:
    """Extract a WARC header field from ``head``, or null if it is missing or empty."""
    headers = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(headers, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def _build_record_header(warc_date: str) -> Column:
    def if_revisit(value: Column) -> Column:
        return F.when(F.col("revisit"), value)

    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": if_revisit(F.lit("revisit")).otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url", warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": if_revisit(F.lit(_REVISIT_PROFILE_URI)),
        "WARC-Refers-To": if_revisit(
            _record_id("original.page_id", "original.url", warc_date)
        ),
        "WARC-Refers-To-Target-URI": if_revisit(F.col("original.url")),
        "WARC-Refers-To-Date": if_revisit(F.lit(warc_date)),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": if_revisit(F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + if_revisit(F.lit(0)).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _record_id(page_id_column: str, url_column: str, warc_date: str) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so task retries write the same ID."""
    capture_hash = F.sha2(
        F.concat_ws(" ", page_id_column, url_column, "sha1", F.lit(warc_date)), 256
    )
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(capture_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
