"""Tests that WARC archives round-trip regardless of split boundaries and payload content."""

import base64
import gzip
import hashlib

import pytest

from pitchlake.llm.warc import index_pages, read_archives, write_archives
from pitchlake.llm.warc_format import BLANK_LINE, encode_record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_partitioned_df,
    add_dirty_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic payloads that mimic WARC records, including one that ends with its enclosing record.
EMBEDDED_RECORD = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"decoy"
).decode()
WARC_LIKE_PAYLOADS = [
    (EMBEDDED_RECORD + "\r\n\r\n") * 40,
    "\r\n\r\n" + EMBEDDED_RECORD,
    "WARC/1.0\r\nContent-Length: 99999999\r\n\r\n",
    "WARC/1.1\r\n" * 50,
]


def make_warc_record(payload: bytes, **fields) -> bytes:
    return encode_record({"WARC-Type": "resource", **fields}, payload) + BLANK_LINE


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_round_trip(spark, tmp_path, range_bytes):
    html_bodies = (
        EDGE_CASE_TEXTS + WARC_LIKE_PAYLOADS + ["same"] * 30 + ["<p>long é</p>" * 1000]
    )
    urls = [
        None,
        "",
        "http://a.example/x y\r\nWARC-Type: forged",
        "http://é.test/" + "p" * 5000,
    ]
    rows = [(n, urls[n % 4], html) for n, html in enumerate(html_bodies)]
    pages = create_partitioned_df(spark, add_dirty_rows(rows), PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "1 AS original"
    )
    archive_dir = str(tmp_path / "with space")
    write_archives(pages, archive_dir)
    records = read_archives(spark, archive_dir, range_bytes)

    index = collect_by_id(index_pages(records))
    records_by_id = collect_by_id(records.select("page_id", "payload", "url"))
    assert len(index) == len(records_by_id) == len(rows)
    assert records_by_id[2].url == "http://a.example/x%20y%0D%0AWARC-Type:%20forged"
    payloads = [(html or "").encode() for html in html_bodies]
    for page_id, payload in enumerate(payloads):
        canonical_id = max(n for n, other in enumerate(payloads) if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        assert tuple(index[page_id]) == (page_id, len(payload), digest, *type_and_ref)
        assert records_by_id[page_id].payload == (
            payload if canonical_id == page_id else b""
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "éa"), (4, "u", "éa")]
    write_archives(
        create_partitioned_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    index = collect_by_id(index_pages(read_archives(spark, str(tmp_path / "out"))))
    assert [index[n].refers_to for n in (1, 2, 3, 4)] == [None, None, 4, None]


def test_reads_external_archives_with_gzip_or_folded_headers(spark, tmp_path):
    payloads = [
        b"first",
        gzip.compress(make_warc_record(b"inner")) * 9,
        b"",
        bytes(range(256)) * 3,
    ]
    # At compression level 0, the gzip members in the second payload appear verbatim in the file.
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(make_warc_record(p), 0) for p in payloads)
    )
    folded_record = make_warc_record(b"plain", **{"warc-target-uri": "one\r\n\ttwo"})
    (tmp_path / "b.warc").write_bytes(folded_record.replace(b"WARC/1.1", b"WARC/1.0"))
    (tmp_path / "c.warc").touch()
    records = sorted(read_archives(spark, str(tmp_path), range_bytes=257).collect())
    assert [row.payload for row in records] == [*payloads, b"plain"]
    assert records[-1].url == "one two"


def test_truncated_record_fails_job(spark, tmp_path):
    # Deliberately corrupt the archive by truncating the second record.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"a" * 200)
        + make_warc_record(b"b" * 200)[:-9]
        + make_warc_record(b"c")
    )
    with pytest.raises(Exception, match="no whole record starts at byte 258"):
        read_archives(spark, str(tmp_path), range_bytes=200).collect()


def test_empty_input(spark, tmp_path):
    write_archives(
        create_partitioned_df(spark, [], PAGES_SCHEMA), str(tmp_path / "out")
    )
    assert index_pages(read_archives(spark, str(tmp_path / "out"))).collect() == []
