"""Tests for the WARC output format and for reading synthetic and corrupted archives."""

import gzip
import zlib
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from ledgerflow.llm import warc
from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2020, 1, 2, 12, tzinfo=UTC)
WRONG_DIGEST = b"WARC-Payload-Digest: sha1:" + b"A" * 32
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nNote: one\r\n two\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <gone>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def test_pages_round_trip_through_chunked_write_and_read(spark, as_if_large, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = prose(1, 20_000)
    expected = [
        ((1, "http://a.example/", large_html), 3),
        ((None, "http://b.example/", large_html), 3),
        ((3, None, large_html), None),
        ((3, None, large_html), None),
        ((4, "http://c.example/\r\nWARC-Type: forged", small_html), None),
        ((5, "", small_html), None),
        ((6, "http://ü.example/", None), None),
        ((7, "u", ""), None),
        ((8, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"), None),
        ((9, "u", long_html), None),
    ]
    folder = tmp_path / "an archive"
    pages = [page for page, _ in expected]
    files_df = warc.write_archives(
        documents(spark, pages, PAGE_SCHEMA), str(folder), NOON, chunk_bytes=333
    )
    assert sum(file.n_records for file in files_df.collect()) == len(pages)

    chunks_df = warc.read_chunks(spark, str(folder), chunk_bytes=4096)
    records_df = warc.list_records(chunks_df)
    assert to_multiset(records_df.drop("url", "record_id")) == Counter(
        (
            page_id,
            len(body),
            sha1(body).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, html), refers_to in expected
        for body in [(html or "").encode()]
    )
    record_id = records_df.filter("page_id = 9").first().record_id
    payload = b""
    for row in (
        chunks_df.filter(chunks_df.record_id == record_id).orderBy("chunk_no").collect()
    ):
        payload += row.chunk
        assert len(row.chunk) <= 4096
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(payload),
            sha1(payload).hexdigest(),
        )
    assert payload == long_html.encode()

    remaining = b"".join(path.read_bytes() for path in folder.iterdir())
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T12:00:00Z" in header
        )
        assert b"\r\nContent-Length: %d\r\n" % (len(block) - 4) in header
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == len(pages)


def test_reads_uncompressed_and_gzipped_third_party_archives(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "b.WARC.GZ").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    chunks_df = warc.read_chunks(spark, str(tmp_path))
    assert chunks_df.filter("record_id = '<a>'").first().headers["note"] == "one two"
    assert to_multiset(
        warc.list_records(chunks_df).select("record_type", "payload_bytes")
    ) == Counter([("warcinfo", 5), ("revisit", None)] * 2)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (THIRD_PARTY_WARC[: THIRD_PARTY_WARC.index(b"llo")], "cut off"),
        (gzip.compress(THIRD_PARTY_WARC)[:-12], "ended before"),
        (THIRD_PARTY_WARC.replace(b"Note: one\r\n two", WRONG_DIGEST), "digest"),
        (b"<html>", "begins with"),
    ],
)
def test_reading_corrupted_file_raises(spark, tmp_path, content, complaint):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(PySparkException, match=complaint):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_write_accepts_empty_input_and_rejects_non_empty_folder(spark, tmp_path):
    warc.write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "none"), NOON)
    assert warc.list_records(warc.read_chunks(spark, str(tmp_path / "none"))).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path), NOON)
