"""Export web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from marketloom.llm.scratch import releasing_shuffles, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CRLF = "\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    Each task writes one archive as a single gzip stream; ``normalize_archives`` makes them
    seekable. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record and the others become revisit records. ``captured_at`` is in UTC.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Whitespace
    and control characters in a URL are replaced with ``%20``. Null IDs sort last, and rows tied for
    the lowest ID are all responses. Duplicate rows produce duplicate records with the same record
    ID. Extra columns are ignored, large pages are not truncated, and empty input writes no records.
    """
    html = coalesce("html", lit(""))
    df = pages.select(
        "page_id", "url", html.alias("html"), sha2(html, 256).alias("digest")
    )
    by_digest = df.filter(octet_length("html") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    df = df.join(stored(digest_stats.filter("copies > 1")), "digest", "left")
    # These files are read once and rewritten, so favor speed over compression ratio.
    writer = df.select(_record(captured_at)).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    with releasing_shuffles(pages.sparkSession):
        writer.text(folder, compression="gzip", lineSep=2 * CRLF)


def _record(captured_at: datetime) -> Column:
    is_revisit = expr("first_id is not null and not page_id <=> first_id")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("html"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    payload = when(is_revisit, "").otherwise(col("html"))
    uri = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("first_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header, payload)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the start line, the non-null fields and a trailing blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(start_line), *lines, lit(CRLF))


def _record_id(page_id_col: str) -> Column:
    """Hash the page ID and payload digest into a record ID that is stable across task retries."""
    record_hash = sha2(concat_ws(":", col(page_id_col).cast("string"), "digest"), 256)
    return concat(lit("<urn:sha256:"), record_hash, lit(">"))
