"""Queries that run each operator on a full table from a folder of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text).
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    expr,
    get,
    sha2,
    size,
    transform,
)

from starsift.common.scratch import new_scratch_path
from starsift.common.settings import create_local_table
from starsift.llm.archive import restore_records, store_records
from starsift.llm.curriculum import Schedules, Source, plan_curriculum
from starsift.llm.decontamination import flag_contaminated
from starsift.llm.licenses import scan_licenses
from starsift.llm.near_duplicates import find_near_duplicates
from starsift.llm.perplexity_filter import classify_by_perplexity
from starsift.llm.pii import detect_pii, fit_span_model
from starsift.llm.pii_examples import generate_synthetic_annotations
from starsift.llm.quality_rules import score_quality
from starsift.llm.url_filter import filter_urls, looks_like_spam
from starsift.llm.warc import describe_pages, build_page_records

# Explicit URL rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def ramped_schedules(sources: list[Source]) -> Schedules:
    """Build source weight schedules that start equal and ramp to average 1, 2, 3, 1, 2, etc."""
    return {
        source: (2, 2 * mean - 2) for source, mean in zip(sources, cycle((1, 2, 3)))
    }


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    model = fit_span_model(generate_synthetic_annotations(spark))
    detections = detect_pii(read_table(spark, folder, "documents"), model)
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag from a model trained on trusted text."""
    docs = read_table(spark, folder, "documents")
    classified = classify_by_perplexity(docs, get_trusted_ids(spark, folder))
    return classified.select("doc_id", "lang", "perplexity", "max_perplexity", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each page as a WARC record, then read the records back and return their metadata."""
    archive_path = new_scratch_path(spark, "archive")
    store_records(build_page_records(read_table(spark, folder, "pages")), archive_path)
    return describe_pages(restore_records(spark, archive_path))


ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   1 + ((('0x' || substr(sha1(payload), n // 8 * 10 + 1, 10))::BIGINT
                         >> (35 - n % 8 * 5)) & 31)]
               FOR n IN range(32)], '') AS payload_digest,
           if(page_id = first_id, 'response', 'revisit') AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload,
                 min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id FROM pages)"""


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 over five-word shingles."""
    clusters = find_near_duplicates(
        read_table(spark, folder, "documents"), threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
                   array_to_string(words[n + 1:n + 5], ' ')
                   FOR n IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                         '[^\x20\x09-\x0D]+') AS words FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM postings AS a JOIN postings AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id,
           doc_id = min(origin) AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices, with the license and coverage of the first notice."""
    first_notice = get("licenses", 0)
    return scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size("licenses").cast("long").alias("n_notices"),
        first_notice.license.alias("license"),
        first_notice.coverage.alias("coverage"),
        _format_spans(col("licenses"), "license").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the curriculum, ordered by first use."""
    curriculum = plan_curriculum(
        read_table(spark, folder, "documents"), ramped_schedules
    )
    return curriculum.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        get("positions", 0).alias("first_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return document statistics and quality. Short or highly repetitive texts are never kept."""
    scored, _ = score_quality(read_table(spark, folder, "documents"))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by explicit rule, falling back to its template's spam rate."""
    rules = create_local_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    classified = filter_urls(
        read_table(spark, folder, "pages"), looks_like_spam(col("html")), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and most similar benchmark item."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    flagged = flag_contaminated(docs, items)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")
