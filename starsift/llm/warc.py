"""Represent WARC 1.1 records (ISO 28500) as rows with two binary columns.

``header`` holds the WARC header and, if present, the HTTP header. ``payload`` holds the rest of the
record's content block. A complete record is ``header`` + ``payload`` + ``RECORD_END``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from starsift.common.scratch import materialize
from starsift.common.skew import skew_join

RECORD_END = b"\r\n\r\n"

# WARC extension field that stores the record's page ID.
PAGE_FIELD = "Page-ID"

# Standard profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages: DataFrame, captured_at: datetime = _UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a WARC record per (``page_id``, ``url``, ``html``) row, with UTF-8 HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID
    becomes a response record, and the others become revisit records that refer to it and have no
    payload. Rows tied for the smallest ID are all responses; null IDs sort last. Null HTML gives an
    empty payload, a null URL gives an empty target URI, and URL line breaks are percent-encoded.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("")), "\r", "%0D"), "\n", "%0A"
    )
    df = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    # Compute sizes and hashes before the join so that header-only jobs do not shuffle payloads.
    metadata_fns = {"address": payload_address, "size": length, "digest": base32_sha1}
    df = df.withColumns({name: fn(col("payload")) for name, fn in metadata_fns.items()})

    capture = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = materialize(
        df.filter(col("size") >= min_revisit_bytes)
        .select("address", capture.alias("capture"))
        .groupBy("address")
        .agg(F.min("capture").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    df = skew_join(df, originals, ["address"], "left")

    original = col("original")
    is_revisit = isnotnull(original) & ~original.page_id.eqNullSafe(col("page_id"))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url"), date),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        PAGE_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original.page_id, original.url, date)
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, original.url),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return df.select(header.alias("header"), stored_payload.alias("payload"))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, type and ``refers_to`` per record.

    Size and digest are computed from the payload itself. Revisit records take them from the
    referenced response, or get nulls if that response is not in ``records``.
    """
    metadata = materialize(
        records.select(
            header_field(PAGE_FIELD).cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            coalesce(
                header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
            ).alias("id"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = metadata.filter(~is_revisit)
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = metadata.filter(is_revisit).select("page_id", "record_type", "id")
    resolved = skew_join(revisits, targets, ["id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("id")


def header_field(name: str) -> Column:
    """Extract a WARC field from ``header`` by case-insensitive name; null if missing or empty."""
    fields = substring_index(col("header").cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), lit("")
    )


def payload_address(payload: Column) -> Column:
    """Return a payload's SHA-256 content address. The header's SHA-1 is not collision-resistant."""
    return unhex(sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 in uppercase RFC 4648 Base32, encoding 10 hex digits as 8 characters."""
    hex_chunks = (substring(sha1(payload), start, 10) for start in range(1, 41, 10))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id: Column, url: Column, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    digest = md5(concat_ws("\n", F.hex("address"), date, url, page_id.cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
