"""Tests for the content-addressed archive and WARC I/O. All pages and records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardwatch.llm.archive import PAYLOAD_SCHEMA, Archive
from cardwatch.llm.corpus import PAGE_SCHEMA
from cardwatch.llm.queries import get_archived_pages
from cardwatch.llm.warc import read_warc_files, write_warc_files
from cardwatch.storage.table import Table
from tests.llm.corpus_support import LONG_TEXT, read_rows, table
from tests.support import arrow_table, to_multiset

WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    (9, "http://example.com/copy", "<p>Grüße</p>"),
    (10, "http://example.com/a b\r\nWARC-Type: revisit", "<p>Grüße</p>"),
    (-3, None, "<p>Grüße</p>"),
    (4, "", None),
    (5, "http://example.com/empty", ""),
    (6, "http://example.com/ü", WARC_LIKE_PAYLOAD),
    (7, "http://example.com/long", LONG_TEXT),
]


def expected_records(pages):
    min_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(pages, key=lambda page: -page[0])
    }
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def record(headers, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def test_archives_sample_pages(spark, medium_tables):
    pages = [tuple(row.values()) for row in read_rows(medium_tables, "pages")]
    assert to_multiset(
        get_archived_pages(spark, medium_tables).drop("record_bytes")
    ) == to_multiset(expected_records(pages))


def test_marks_duplicates_as_revisits_with_edge_case_rows(spark, tmp_path, at_any_size):
    duplicates = [
        (page_id, "http://example.com/", "common") for page_id in range(100, 160)
    ]
    rows = [*PAGES, *duplicates, PAGES[0], (None, "http://example.com/no-id", "lost")]
    pq.write_table(arrow_table(PAGE_SCHEMA, rows), tmp_path / "pages.parquet")
    assert to_multiset(
        get_archived_pages(spark, str(tmp_path)).drop("record_bytes")
    ) == to_multiset(expected_records(PAGES + duplicates))


def test_deduplicates_payloads_and_round_trips_warc_records(spark, archive, tmp_path):
    archive.store_pages(
        table(spark, PAGE_SCHEMA, PAGES),
        "march",
        datetime(2021, 3, 1, tzinfo=UTC),
        min_revisit_bytes=1,
    )
    payloads = {(html or "").encode() for _, _, html in PAGES}
    assert to_multiset(archive.payloads()) == to_multiset(
        (hashlib.sha256(data).hexdigest(), data, True) for data in payloads
    )
    records = [bytes(row.record) for row in archive.records().collect()]
    assert (
        sum(data.startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n") for data in records)
        == 2
    )
    assert all(b"\r\nWARC-Date: 2021-03-01T00:00:00Z\r\n" in data for data in records)

    write_warc_files(archive.records(), str(tmp_path / "files"))
    warc_rows = read_warc_files(spark, str(tmp_path / "files")).collect()
    assert sorted(row.head + row.payload + b"\r\n\r\n" for row in warc_rows) == sorted(
        records
    )
    assert {bytes(row.payload) for row in warc_rows} == payloads

    imported_archive = Archive(spark, str(tmp_path / "imported"))
    imported_archive.store_records(
        read_warc_files(spark, str(tmp_path / "files")), "march"
    )
    assert to_multiset(imported_archive.records()) == to_multiset(archive.records())


def test_resolves_revisit_payload_from_earlier_crawl_by_computed_digest(
    spark, archive, tmp_path, at_any_size
):
    def make_record_with_digest(warc_type, payload, block=b""):
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        return record(
            b"WARC-Type: %b\r\nWARC-Payload-Digest: sha1:%b\r\n" % (warc_type, digest),
            block,
        )

    matched = make_record_with_digest(b"revisit", b"seen")
    unmatched = make_record_with_digest(b"revisit", b"never seen")
    crawls = {
        "first": [
            record(b"", b"seen"),
            make_record_with_digest(b"response", b"never seen", b"impostor"),
        ]
    }
    for name, records in (crawls | {"second": [unmatched, *[matched] * 9]}).items():
        (tmp_path / name).write_bytes(b"".join(records))
        archive.store_records(read_warc_files(spark, str(tmp_path / name)), name)
    assert to_multiset(
        archive.records("second").select("record", "payload")
    ) == to_multiset([(unmatched, b""), *[(matched, b"seen")] * 9])


def test_store_pages_is_idempotent_after_interruption_or_rerun(
    spark, archive, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    pages_df = table(spark, PAGE_SCHEMA, PAGES[:4])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", raise_interrupted)
        archive.store_pages(pages_df, "march")
    assert archive.crawls() == [] and archive.records().isEmpty()
    for _ in range(2):
        archive.store_pages(pages_df, "march")
    assert (
        archive.crawls(),
        archive.records().count(),
        archive.payloads().count(),
    ) == (["march"], 4, 2)


def test_external_records_round_trip_byte_for_byte(spark, archive, tmp_path):
    image = bytes(range(256))
    headers = b"Content-Type: application/http\r\nX-Note: \xff\xfe\r\n"
    records = [
        record(b"WARC-Type: resource\r\n", image),
        *[record(headers, b"HTTP/1.0 200 OK\nServer:  odd\n\n" + image)] * 2,
        record(b"WARC-Type: metadata\r\n", b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive.store_records(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")), "foreign"
    )
    assert archive.payloads().count() == 2
    assert to_multiset(archive.records().select("record")) == to_multiset(
        (data,) for data in records
    )


def test_deduplicates_payloads_across_crawls(spark, archive, tmp_path, at_any_size):
    crawls, records = [
        [b"kept", b"gone"],
        [b"kept", b"new", b"new", *[b"kept"] * 30],
        [b"gone"],
    ], []
    for crawl_id, payloads in enumerate(crawls):
        crawl_records = [
            record(b"X-Crawl: %d\r\n" % crawl_id, payload) for payload in payloads
        ]
        (tmp_path / f"{crawl_id}.warc").write_bytes(b"".join(crawl_records))
        archive.store_records(
            read_warc_files(spark, str(tmp_path / f"{crawl_id}.warc")), str(crawl_id)
        )
        records += crawl_records
    assert to_multiset(archive.payloads().select("payload")) == to_multiset(
        [(b"kept",), (b"gone",), (b"new",)]
    )
    assert to_multiset(archive.records().select("record")) == to_multiset(
        (data,) for data in records
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1000, 1 << 30])
def test_streaming_and_whole_file_reads_return_same_records(
    spark, tmp_path, whole_file_bytes
):
    payloads = [b"short", WARC_LIKE_PAYLOAD.encode(), bytes(range(256)) * 40_000]
    records = [record(b"", payload) for payload in payloads]
    files = {
        "a b+%20ü.warc": (b"".join(records), payloads),
        "members.warc.gz": (b"".join(map(gzip.compress, records)), payloads),
        "small.warc": (records[0], payloads[:1]),
        "empty.warc": (b"", []),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc_files(spark, str(tmp_path), whole_file_bytes)
    expected = [
        (name, *indexed_payload)
        for name, (_, file_payloads) in files.items()
        for indexed_payload in enumerate(file_payloads)
    ]
    assert to_multiset(
        records_df.selectExpr("substring_index(file, '/', -1)", "position", "payload")
    ) == to_multiset(expected)


def test_truncated_gzip_error_identifies_file_and_record(spark, tmp_path):
    member = gzip.compress(record(b"", bytes(range(256))))
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-100])
    with pytest.raises(
        PySparkException, match="cut.warc.gz: record 1 is damaged or cut off"
    ):
        read_warc_files(spark, str(tmp_path), whole_file_bytes=0).collect()


def test_raises_on_corrupt_payload_or_truncated_record(spark, archive, tmp_path):
    archive.store_pages(table(spark, PAGE_SCHEMA, PAGES[:1]), "march")
    payloads_table = Table(spark, f"{archive.folder}/payloads", PAYLOAD_SCHEMA)
    payloads_table.overwrite(
        payloads_table.read().selectExpr("address", "'altered' AS payload")
    )
    with pytest.raises(PySparkException, match="missing or damaged payload"):
        archive.records().collect()
    (tmp_path / "cut.warc").write_bytes(record(b"", b"whole")[:-6])
    with pytest.raises(PySparkException, match="record 0 is damaged or cut off"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_input_stores_no_records(spark, archive):
    archive.store_pages(table(spark, PAGE_SCHEMA, []), "march")
    assert archive.records().isEmpty()
