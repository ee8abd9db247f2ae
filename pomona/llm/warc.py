"""A content-addressed web archive.

Payloads are stored once, under the SHA-256 of their bytes, however many pages
served them. Each page keeps its own exact WARC record header. A full WARC
record is its header joined with the payload that the header's digest names;
digests and lengths are computed again from the stored bytes on reading.

Both parts are Parquet tables below one folder: ``headers`` and ``payloads``.
``export_records`` writes records as plain WARC text for other tools.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.texts import stored, whole_text

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEWLINE = "\r\n"


def _one_line(value: Column) -> Column:
    """A header value: line breaks and other controls would end the field."""
    return F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\x00-\x1F\x7F]", "")


def _record_uri(page: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), row.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per page below ``path``.

    The payload is the page's text in UTF-8; null is an empty payload. Of the
    pages with the same payload of at least ``min_revisit_bytes``, the one
    with the smallest id is the response and the others are revisits of it;
    pages with smaller payloads are all responses. Rows that repeat an id are
    records of their own; null ids come last. ``date`` is written as
    WARC-Date and defaults to now.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = pages.select(
        F.col(f"`{id_col}`").alias("page"),
        F.col(f"`{url_col}`").alias("url"),
        F.encode(whole_text(F.col(f"`{payload_col}`")), "UTF-8").alias("payload"),
    )
    digest = F.sha2("payload", 256).alias("digest")
    # Grouping on both columns would let different bytes with one digest show as two rows of the store.
    whole.select(digest, "payload").distinct().write.option("compression", "zstd").parquet(f"{path}/payloads")

    rows = whole.select(F.monotonically_increasing_id().alias("row"), "page", "url", digest, F.octet_length("payload").alias("bytes"))
    rows = stored(rows, "archive-rows")
    first = F.min(F.struct(F.col("page").isNull().alias("no_page"), "page", "row")).alias("first")
    shared = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    size = F.col("bytes").cast("string")
    http = F.concat(*map(F.lit, ("HTTP/1.1 200 OK", NEWLINE, "Content-Type: text/html; charset=utf-8", NEWLINE, "Content-Length: ")), size, F.lit(NEWLINE * 2))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("page"), F.col("row"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("first.page"), F.col("first.row")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes.cast("string")),
    ]
    header = F.concat(F.concat_ws(NEWLINE, *fields), F.lit(NEWLINE * 2), http)
    rows.select("page", "url", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Every record's ``page`` and exact ``header``, with ``record_type``, ``refers_to`` and ``digest`` read from it."""
    headers = spark.read.parquet(f"{path}/headers")
    referred = F.regexp_extract(_field("WARC-Refers-To"), r"^<urn:page:(.*):\d+>$", 1)
    return headers.withColumns(
        {
            "record_type": _field("WARC-Type"),
            "refers_to": F.when(referred != "", referred).try_cast(headers.schema["page"].dataType),
            "digest": F.substring_index(_field("WARC-Payload-Digest"), ":", -1),
        }
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: type, reference, and the length and digest of the payload bytes in the store.

    ``verified`` is false where stored bytes no longer have the digest under
    which they were stored.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    stored_bytes = payloads.select(
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    found = read_headers(spark, path).join(stored_bytes, "digest", "left")
    verified = F.coalesce(F.col("payload_digest") == F.col("digest"), F.lit(False))
    return found.select("page", "payload_bytes", "payload_digest", "record_type", "refers_to", verified.alias("verified"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page``, ``url``, ``header`` and the whole ``payload``, also of revisits."""
    payloads = spark.read.parquet(f"{path}/payloads")
    return read_headers(spark, path).join(payloads, "digest").select("page", "url", "record_type", "header", "payload")


def export_records(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive as WARC files: header, block and two line ends per record; revisits have no payload."""
    payload = F.when(F.col("record_type") == "revisit", "").otherwise(F.decode("payload", "UTF-8"))
    records = read_records(spark, path).select(F.concat("header", payload).alias("record"))
    records.write.option("lineSep", NEWLINE * 2).text(target)
