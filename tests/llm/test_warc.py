"""WARC and archive tests. Pages and records are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from starsift.common.settings import create_local_table
from starsift.llm import archive, queries
from starsift.llm.warc import (
    RECORD_END,
    describe_pages,
    header_field,
    build_page_records,
)
from starsift.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, rows

NESTED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    (5, "http://a.example/", "<p>größer 😀</p>"),
    (2, "http://b.example/é", "<p>größer 😀</p>"),
    (None, None, "<p>größer 😀</p>"),
    (3, "http://c.example/\r\nPage-ID: 99", None),
    (4, "", ""),
    (6, "http://d.example/", NESTED_WARC_HEADER),
    (6, "http://d.example/", NESTED_WARC_HEADER),
    (7, "http://e.example/", "long " * 400_000),
]


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(
        create_local_table(spark, PAGES, "page_id bigint, url string, html string")
    )


def create_record_table(spark, *records):
    return create_local_table(spark, records, "header binary, payload binary")


def test_duplicates_become_revisit_records_referencing_min_page_id(pages):
    def expected_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        return page_id, len(html.encode()), digest, record_type, refers_to

    duplicate_html = PAGES[0][2]
    assert rows(describe_pages(build_page_records(pages))) == [
        expected_row(None, duplicate_html, 2),
        expected_row(2, duplicate_html),
        expected_row(3, ""),
        expected_row(4, "", 3),
        expected_row(5, duplicate_html, 2),
        *[expected_row(6, NESTED_WARC_HEADER)] * 2,
        expected_row(7, PAGES[-1][2]),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(pages):
    record_types_df = build_page_records(pages, min_revisit_bytes=1).select(
        header_field("warc-type")
    )
    assert rows(record_types_df) == [("response",)] * 6 + [("revisit",)] * 2


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_archive_and_warc_files(
    spark, pages, tmp_path, compression
):
    records_df = build_page_records(pages)
    archive.store_records(records_df, f"{tmp_path}/archive")
    restored_df = archive.restore_records(spark, f"{tmp_path}/archive")
    write_warc_files(restored_df, f"{tmp_path}/files", 3, compression)
    assert rows(read_warc_files(spark, f"{tmp_path}/files")) == rows(records_df)


def test_archive_deduplicates_payloads(spark, tmp_path, nothing_is_small):
    payloads = [bytes(range(256))] * 60 + [b"\xff%d" % n for n in range(60)] + [b""]
    records_df = create_record_table(
        spark, *[(b"\xfe%d" % (n // 2), payload) for n, payload in enumerate(payloads)]
    )
    archive.store_records(records_df, str(tmp_path))
    assert pq.read_table(tmp_path / "payloads").num_rows == 61
    assert rows(archive.restore_records(spark, str(tmp_path))) == rows(records_df)


def test_reads_third_party_warc_files_exactly_and_rejects_truncation(spark, tmp_path):
    records = [
        (
            b"WARC/1.0\r\nwarc-type:  warcinfo\r\ncontent-length:3\r\n\r\n",
            b"\x00\xff\n",
        ),
        (
            b"WARC/1.0\r\nContent-Type:application/http\r\nContent-Length:7\r\n\r\nOK\r\n\r\n",
            b"x",
        ),
    ]
    gzip_members = [
        gzip.compress(header + payload + RECORD_END) for header, payload in records
    ]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(gzip_members))
    assert set(rows(read_warc_files(spark, str(tmp_path)))) == set(records)

    (tmp_path / "cut.warc").write_bytes(records[0][0] + b"x")
    with pytest.raises(Exception, match="the wrong one"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_store_rejects_payload_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "payload_address", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="same SHA-256"):
        archive.store_records(
            create_record_table(spark, (b"1", b"ab"), (b"2", b"ac")), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        archive.restore_records(spark, str(tmp_path))


def test_restore_detects_corrupted_payload(spark, tmp_path):
    archive.store_records(
        create_record_table(spark, (b"header", b"payload")), str(tmp_path)
    )
    corrupted_data = {
        "address": [hashlib.sha256(b"payload").digest()],
        "payload": [b"playoad"],
    }
    pq.write_table(pa.table(corrupted_data), tmp_path / "payloads" / "damaged.parquet")
    with pytest.raises(Exception, match="damaged or missing"):
        archive.restore_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, pages, tmp_path):
    archive.store_records(build_page_records(pages.limit(0)), str(tmp_path))
    assert describe_pages(archive.restore_records(spark, str(tmp_path))).collect() == []


def test_archived_pages_matches_reference_sql(spark, corpus_folder):
    result_df = queries.archived_pages(spark, corpus_folder)
    assert assert_matches_sql(result_df, queries.ARCHIVED_PAGES_SQL, corpus_folder) > 0
