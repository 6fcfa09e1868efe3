"""Convert pages to and from WARC records, deduplicating identical payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split_part,
    substring_index,
    translate,
    when,
)

from sheetmart.execution import broadcast_if_small
from sheetmart.llm.tasks import settle, text_or_empty

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's base-32 digits and the corresponding RFC 4648 Base32 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a binary WARC ``record`` from each row's ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, and ``captured_at`` is an ISO 8601 timestamp. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the others become revisit records. Only digests are shuffled to find
    duplicates; pages are shuffled only if there are too many duplicated payloads to broadcast.

    A null URL or HTML is treated as empty, and line breaks in URLs are percent-encoded. Duplicate
    rows yield duplicate records, so rows tied for the lowest id are all responses. Null ids sort
    last. Other columns are ignored, and empty input yields no rows.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    originals = (
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1 AND original IS NOT NULL")
    )
    joined = payloads.join(broadcast_if_small(settle(originals)), "sha1", "left")
    joined = joined.withColumn("digest", _hex_to_base32(col("sha1")))
    return joined.select(_build_record(captured_at).alias("record"))


def extract_page_captures(records: DataFrame) -> DataFrame:
    """Extract page metadata from parsed records originally built by ``build_page_records``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (Base32 SHA-1), ``record_type`` and
    ``refers_to`` (a revisit's original page). A response's size and digest are computed from its
    payload. A revisit has no payload, so they are read from its headers.
    """
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_bytes = regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    size = when(is_revisit, declared_bytes).otherwise(length("payload"))
    digest = when(is_revisit, declared_digest).otherwise(_hex_to_base32(col("sha1")))

    def parse_page_id(field: str) -> Column:
        return split_part(fields[field], lit(":"), lit(3)).try_cast("bigint")

    return records.withColumn("sha1", F.sha1("payload")).select(
        parse_page_id("warc-record-id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
    )


def _build_record(captured_at: str) -> Column:
    original_id = col("original")
    digest = col("digest")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))

    def format_record_id(page_id: Column) -> Column:
        return format_string("<urn:page:%s:%s>", page_id.cast("string"), digest)

    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(col("page_id")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": regexp_replace(
            regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, format_record_id(original_id)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", warc_fields), http_header, body, lit(b"\r\n\r\n")
    )


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight characters."""
    chunks = (
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    )
    return translate(concat(*chunks), _BASE32_DIGITS, _BASE32_LETTERS)
