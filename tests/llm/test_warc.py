"""Tests for WARC archives. Pages and URLs are synthetic; some archives are deliberately corrupt."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitledger.definitions import get_sql_definition
from pitledger.llm.queries import archived_pages
from pitledger.llm.warc import (
    deduplicate_archives,
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from pitledger.llm.warc_format import (
    REVISIT_PROFILE,
    format_digest_field,
    parse_warc_records,
    serialize_record,
)
from tests.llm.corpus import CORPUS_SCHEMAS, sql_rows, write_corpus
from tests.support.tables import create_df, settings, tuples

# 30 minutes before a DST transition in the test time zone.
CAPTURED_AT = datetime(2024, 3, 10, 6, 30, tzinfo=UTC)
LARGE_TEXT = "é" * 500


def write_test_archive(spark, output_dir: Path, pages) -> str:
    captures_df = pages_to_captures(
        create_df(spark, pages, CORPUS_SCHEMAS["pages"]), F.lit(CAPTURED_AT)
    )
    write_archives(captures_df, str(output_dir))
    return str(output_dir)


def gzip_members(data: bytes):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@given(
    st.lists(st.binary() | st.just(serialize_record({}, b"inner"))), st.integers(1, 300)
)
def test_records_round_trip_for_any_chunk_size(blocks, chunk_size):
    stream = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    chunks = (
        stream[start : start + chunk_size]
        for start in range(0, len(stream), chunk_size)
    )
    assert [block for _, block in parse_warc_records(chunks)] == blocks


@pytest.mark.parametrize(
    "stream", [b"<p>\r\n\r\n", b"WARC/1.1", serialize_record({}, b"abc")[:-5]]
)
def test_rejects_corrupt_archive(stream):
    with pytest.raises(ValueError, match="record"):
        list(parse_warc_records([stream]))


def test_writes_one_well_formed_record_per_gzip_member(spark, tmp_path):
    write_test_archive(
        spark,
        tmp_path / "a",
        [(1, "http://a.example/x y\r\nEvil: 1", LARGE_TEXT), (2, None, LARGE_TEXT)],
    )
    records_by_type = {}
    for file in (tmp_path / "a").glob("*.warc.gz"):
        for i, member in enumerate(gzip_members(file.read_bytes())):
            header, body = member.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, body[int(fields["Content-Length"]) :]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            assert fields["WARC-Block-Digest"] == format_digest_field(
                hashlib.sha1(body[:-4]).digest()
            )
            assert (fields["WARC-Type"] == "warcinfo") == (i == 0)
            records_by_type[fields["WARC-Type"]] = fields | {"block": body[:-4]}
    response = records_by_type["response"]
    revisit = records_by_type["revisit"]
    assert response["block"] == revisit["block"] + LARGE_TEXT.encode()
    assert revisit["WARC-Target-URI"] == "http://a.example/x%20y%0D%0AEvil:%201"
    assert revisit["WARC-Profile"] == REVISIT_PROFILE
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "about:blank"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-03-10T06:30:00Z"
    )


def test_payloads_round_trip_unchanged(spark, tmp_path):
    nested_warc = serialize_record({"WARC-Type": "response"}, b"WARC/1.\0").decode() * 9
    pages = [
        (1, "u", nested_warc),
        (2, "u", nested_warc),
        (None, "u", nested_warc),
        (3, "u", "x" * 2**24),
    ]
    archive_dir = write_test_archive(
        spark, tmp_path / "a", [*pages, pages[0], pages[1], (4, "u", None)]
    )
    records_df = resolve_revisits(read_archives(spark, archive_dir))
    assert tuples(
        records_df.select("page_id", "record_type", "refers_to", "payload")
    ) == [
        (None, "revisit", 2, nested_warc.encode()),
        (1, "revisit", 2, nested_warc.encode()),
        (2, "response", None, nested_warc.encode()),
        (3, "response", None, b"x" * 2**24),
        (4, "response", None, b""),
    ]
    assert tuples(records_df.select(F.unix_seconds("captured_at")).distinct()) == [
        (1710052200,)
    ]


def third_party_record(record_type: str, url: str, payload: bytes) -> bytes:
    fields = {
        "warc-type": record_type,
        "WARC-Target-URI": f"\r\n {url}",
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Payload-Digest": format_digest_field(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = b"HTTP/1.0 200 OK\r\nServer: " + url.encode() + b"\r\n\r\n"
    record = serialize_record(fields, http_head + payload * (record_type == "response"))
    return record.replace(b"WARC/1.1", b"WARC/1.0", 1)


def test_deduplicates_third_party_archives_across_files(spark, tmp_path):
    image = bytes(range(256)) * 4
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.warc").write_bytes(third_party_record("revisit", "a", image))
    with pytest.raises(LookupError, match="1 revisit records"):
        deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    responses = third_party_record("response", "b", image) + third_party_record(
        "response", "c", image
    )
    (tmp_path / "in/2.warc.gz").write_bytes(gzip.compress(responses))
    deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records_df = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    assert tuples(records_df.groupBy("record_type").count()) == [
        ("response", 1),
        ("revisit", 2),
    ]
    assert tuples(records_df.select("url", "http_head", "payload")) == [
        (url, f"HTTP/1.0 200 OK\r\nServer: {url}\r\n\r\n".encode(), image)
        for url in "abc"
    ]


def test_reads_uncompressed_archive_in_order_across_splits(spark, tmp_path):
    nested_warc = serialize_record(
        {"WARC-Type": "resource"}, b"an archive within a payload"
    )
    payloads = [b"%d" % n + nested_warc * (n % 9) for n in range(300)]
    records = (
        serialize_record({"Page-ID": n}, payload) for n, payload in enumerate(payloads)
    )
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9001"}):
        actual = tuples(
            read_archives(spark, str(tmp_path)).select("page_id", "payload")
        )
    assert actual == list(enumerate(payloads))


def test_archived_pages_match_sql_definition(spark, samples, tmp_path):
    payloads = [LARGE_TEXT, LARGE_TEXT[1:] + "x", None, "", LARGE_TEXT + "x"]
    pages = [(i - 300, None, payloads[i % 5]) for i in range(600)]
    for input_dir in (
        write_corpus(tmp_path, {"pages": pages}),
        str(samples / "sf0.01"),
    ):
        expected = sql_rows(input_dir, get_sql_definition("archived_pages"))
        assert tuples(archived_pages(spark, input_dir)) == expected
