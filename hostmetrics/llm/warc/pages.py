"""Archive a table of pages as WARC files with deduplicated payloads, and restore the pages."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostmetrics.functions.identifiers import deterministic_trace_id
from hostmetrics.llm.corpus import encode_utf8
from hostmetrics.llm.warc.source import read_warc, write_warc
from hostmetrics.sources.scratch import (
    broadcast_if_small,
    materialize_and_clean_shuffles,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_NO_URL = "about:blank"
# Custom WARC headers that link a record to its source row.
_PAGE_HEADERS = {
    "page_id": "Page-ID",
    "refers_to_page": "Refers-To-Page-ID",
    "payload_bytes": "Payload-Length",
}
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response``, and
    its duplicates are ``revisit`` records that refer to it. Smaller payloads are always written as responses.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null URL is written as ``about:blank``, and
    line breaks in a URL are percent-encoded. Null ids sort lowest. Each duplicate row gets its own record, so rows
    that tie for the largest id are all responses. Other columns are ignored, and empty input produces an empty
    directory.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    # SHA-1 collisions can be crafted, so use SHA-256 as the deduplication key.
    pages = pages.withColumns(
        {"content": F.sha2("payload", 256), "size": F.length("payload")}
    )
    by_hash = pages.where(F.col("size") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.max("page_id").alias("stored_by"), F.count("*").alias("pages")
    ).where("pages > 1")
    joined = pages.join(
        broadcast_if_small(materialize_and_clean_shuffles(duplicates.drop("pages"))),
        "content",
        "left",
    )

    is_revisit = F.col("stored_by").isNotNull() & ~F.col("stored_by").eqNullSafe(
        F.col("page_id")
    )
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    headers = {
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        _PAGE_HEADERS["page_id"]: F.col("page_id"),
        _PAGE_HEADERS["refers_to_page"]: F.when(is_revisit, F.col("stored_by")),
        _PAGE_HEADERS["payload_bytes"]: F.col("size"),
    }
    entries = [
        part
        for name, value in headers.items()
        for part in (F.lit(name), value.cast("string"))
    ]
    records = joined.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", date).alias("record_id"),
        F.lit(date).alias("date"),
        F.coalesce(url, F.lit(_NO_URL)).alias("target_uri"),
        F.concat(F.lit("sha1:"), payload_digest("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("stored_by", date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(entries).alias("headers"),
        F.format_string(_HTTP_HEADERS, "size").alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, output_dir)


def read_page_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the response and revisit records written by ``archive_pages``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id), ``payload``, ``payload_bytes`` and
    ``payload_digest``. The last two are computed from the payload for responses, and taken from the headers for
    revisits, which have no payload.
    """
    is_response = F.col("record_type") == "response"
    declared_bytes = F.col("payload_bytes").cast("long")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return _read_captures(spark, archive_dir).select(
        "page_id",
        "url",
        "record_type",
        F.col("refers_to_page").cast("long").alias("refers_to"),
        F.when(is_response, F.col("payload")).alias("payload"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, payload_digest("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for every archived page, resolving revisits to their payloads."""
    responses = _read_captures(spark, archive_dir).where("record_type = 'response'")
    revisits = _read_captures(spark, archive_dir, payloads=False).where(
        "record_type = 'revisit'"
    )
    responses = materialize_and_clean_shuffles(
        responses.selectExpr("page_id", "url", "string(payload) AS html", "record_id")
    )
    revisits = materialize_and_clean_shuffles(
        revisits.selectExpr("page_id", "url", "refers_to AS record_id")
    )
    referenced = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    payloads = materialize_and_clean_shuffles(
        referenced.select("record_id", "html").dropDuplicates(["record_id"])
    )
    return responses.unionByName(revisits.join(payloads, "record_id", "left")).drop(
        "record_id"
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the Base32-encoded SHA-1 digest. Each group of ten hex digits maps to eight Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return F.translate(
            F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS
        )

    # Wrap the hash in a single-element array so it is evaluated once rather than once per group.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _read_captures(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    records = read_warc(spark, archive_dir, payloads, _PAGE_HEADERS).where(
        "record_type IN ('response', 'revisit')"
    )
    return records.withColumns(
        {
            "page_id": F.expr("bigint(page_id)"),
            "url": F.nullif("target_uri", F.lit(_NO_URL)),
        }
    )


def _record_id(page_id_col: str, date: str) -> Column:
    """Build a deterministic record id, so revisits can derive their response's id and task retries reproduce it."""
    return F.format_string(
        "<urn:uuid:%s>", deterministic_trace_id(F.lit(date), page_id_col, "content")
    )
