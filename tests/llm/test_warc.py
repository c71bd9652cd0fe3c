"""Test the WARC archive format, indexing and index-based reads."""

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from starblend.llm import queries
from starblend.llm.warc import coalesce_ranges, read_pages, read_records, write_warc
from tests.llm.corpus import SCHEMAS, read_rows
from tests.support import assert_same_rows, make_df, collect_tuples


def test_payloads_are_deduplicated_to_lowest_page_id(spark, corpus_dir):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read_rows(corpus_dir, "pages", "page_id", "html")
    ]
    expected = []
    for page_id, payload in pages:
        first_id = min(
            (
                other_id
                for other_id, other_payload in pages
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("response", None) if page_id == first_id else ("revisit", first_id)),
            )
        )
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_write_read_pages_round_trip(spark, corpus_dir, tmp_path, no_broadcasts):
    index_df = write_warc(
        queries.read_table(spark, corpus_dir, "pages"), str(tmp_path), file_bytes=30_000
    )
    pages = [
        (page_id, url, html or "")
        for page_id, url, html in read_rows(
            corpus_dir, "pages", "page_id", "url", "html"
        )
    ]
    assert_same_rows(read_pages(index_df, str(tmp_path)), pages)
    selected_pages = [row for row in pages if row[0] is not None and row[0] % 3 == 1]
    assert_same_rows(
        read_pages(index_df.filter("page_id % 3 = 1"), str(tmp_path)), selected_pages
    )


@pytest.fixture
def small_archive(spark, tmp_path):
    bodies = ["<p>twice</p>", "<p>twice</p>", "tiny", "tiny"]
    pages_df = make_df(
        spark,
        [(n, f"http://example.org/{n}", body) for n, body in enumerate(bodies)],
        SCHEMAS["pages"],
    )
    warc_date = datetime(2024, 2, 1, tzinfo=timezone.utc)
    index_df = write_warc(
        pages_df.coalesce(1), str(tmp_path), warc_date, min_revisit_bytes=5
    )
    (path,) = tmp_path.glob("*.warc.gz")
    return index_df, path


def test_archive_is_concatenation_of_gzipped_records(small_archive):
    index_df, path = small_archive
    data = path.read_bytes()
    entries = index_df.orderBy("offset").collect()
    records = [
        gzip.decompress(data[entry.offset : entry.offset + entry.length]).decode()
        for entry in entries
    ]
    assert "".join(records) == gzip.decompress(data).decode()
    assert [entry.record_type for entry in entries] == [
        "response",
        "revisit",
        "response",
        "response",
    ]
    headers = []
    for record, entry in zip(records, entries):
        header, block = re.fullmatch(
            r"WARC/1\.1\r\n(.*?)\r\n\r\n(HTTP/1\.1 200 OK.*)\r\n\r\n", record, re.S
        ).groups()
        headers.append(
            fields := dict(line.split(": ") for line in header.split("\r\n"))
        )
        assert (int(fields["Content-Length"]), fields["WARC-Date"]) == (
            len(block),
            "2024-02-01T00:00:00Z",
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Payload-Digest"]) == (
            entry.url,
            f"sha1:{entry.payload_digest}",
        )
    assert (
        headers[1]["WARC-Refers-To"] == headers[0]["WARC-Record-ID"]
        and "twice" not in records[1]
    )
    assert len({fields["WARC-Record-ID"] for fields in headers}) == 4


def test_only_selected_records_are_decoded(small_archive):
    index_df, path = small_archive
    # Deliberately corrupt the first record.
    path.write_bytes(bytes(20) + path.read_bytes()[20:])
    selected_df = read_records(index_df.filter("page_id IN (1, 3)"), str(path.parent))
    assert collect_tuples(
        selected_df.select("page_id", "payload_bytes", "payload")
    ) == [(1, 12, None), (3, 4, b"tiny")]
    with pytest.raises(PythonException):
        read_records(index_df, str(path.parent)).collect()


def test_nearby_ranges_are_coalesced_up_to_max_read_size():
    entries = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 30),
        ("a", 61, 30),
        ("a", 91, 99),
        ("b", 190, 1),
    ]
    assert list(coalesce_ranges(entries, max_gap=5, max_read=50)) == [
        ("a", [(0, 10), (0, 10), (15, 25)]),
        ("a", [(31, 61)]),
        ("a", [(61, 91)]),
        ("a", [(91, 190)]),
        ("b", [(190, 191)]),
    ]
