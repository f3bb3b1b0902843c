"""Test the WARC record format, index and round trip. The pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from rollcall.llm.warc import read_index, read_pages, write_archive
from rollcall.llm.warc_records import coalesce_ranges, decode_record
from tests.llm.support import to_multiset, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
COPIED = "é" * 50
FORGED = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00</p>"
ROWS = [
    *((n, f"http://a.example/{n}", COPIED) for n in range(40, 10, -1)),
    *((n, f"http://b.example/{n}", "x" * 99) for n in (1, 2)),
    (3, None, None),
    (4, "http://c.example/é", ""),
    (5, "http://c.example/\r\nWARC-Type: revisit", FORGED),
    (6, "http://c.example/long", generate_text(random.Random(1), 2000) * 400),
    (11, "http://a.example/11", COPIED),
    (12, "http://a.example/12", COPIED),
    (None, "http://d.example/", COPIED),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = spark.createDataFrame(ROWS, PAGES_SCHEMA).selectExpr(
        "*", "1 as payload", "2 as record_type"
    )
    fetched_at = expr("if(page_id = 4, timestamp_ntz '2024-02-03 04:05', null)")
    write_archive(pages, str(archive_dir), fetched_at)
    return archive_dir


def test_pages_round_trip_with_full_payload(spark, archive):
    pages = read_pages(read_index(spark, str(archive)), str(archive))
    assert to_multiset(
        pages.select("page_id", "record_type", "refers_to", "payload")
    ) == Counter(
        (
            n,
            *(("revisit", 11) if (n or 0) > 11 else ("response", None)),
            (html or "").encode(),
        )
        for n, _, html in ROWS
    )
    edge_cases_df = pages.filter("page_id in (3, 4, 5)").select(
        "page_id", "url", "date"
    )
    assert sorted(edge_cases_df.collect()) == [
        (3, None, "1970-01-01T00:00:00Z"),
        (4, "http://c.example/é", "2024-02-03T04:05:00Z"),
        (5, "http://c.example/%0D%0AWARC-Type:%20revisit", "1970-01-01T00:00:00Z"),
    ]


def test_index_references_valid_records_covering_all_file_bytes(spark, archive):
    files = {path.name: path.read_bytes() for path in (archive / "warc").iterdir()}
    index = read_index(spark, str(archive)).collect()
    assert sum(entry.length for entry in index) == sum(map(len, files.values()))
    for entry in index:
        record = gzip.decompress(files[entry.file][entry.offset :][: entry.length])
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(
            b"WARC/1.1\r\nWARC-Type: " + entry.record_type.encode()
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        payload = block[:-4].split(b"\r\n\r\n", 1)[1]
        if entry.record_type == "revisit":
            assert not payload and b"WARC-Refers-To: <urn:uuid:" in header
        else:
            assert hashlib.sha256(payload).hexdigest() == entry.payload_digest


def test_filtered_index_returns_only_selected_revisit_with_resolved_payload(
    spark, archive
):
    filtered_index = read_index(spark, str(archive)).filter(
        "url = 'http://a.example/30'"
    )
    assert read_pages(filtered_index, str(archive)).select(
        "refers_to", "payload"
    ).collect() == [(11, COPIED.encode())]


def test_coalesces_nearby_byte_ranges():
    ranges = [("a", 0, 500), ("a", 500, 10), ("a", 515, 10), ("a", 540, 60)]
    ranges += [("a", 600, 60), ("b", 0, 9)]
    reads = coalesce_ranges(ranges, max_gap=5, max_bytes=100)
    assert [(read.file, read.start, read.end, len(read.records)) for read in reads] == [
        ("a", 0, 500, 1),
        ("a", 500, 525, 2),
        ("a", 540, 600, 1),
        ("a", 600, 660, 1),
        ("b", 0, 9, 1),
    ]


def test_rejects_truncated_record():
    with pytest.raises(ValueError):
        decode_record(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert read_pages(read_index(spark, str(tmp_path)), str(tmp_path)).collect() == []
