"""Web archives: what is written is read back, and broken files are noticed."""

import io
import os
import struct

import pytest
from pyspark.sql import functions as F

from marketlens.llm import warc_zstd as warc

SCHEMA = "page_id long, url string, html string, id long, digest string, revisit string"


@pytest.fixture(scope="module")
def rows():
    """Made-up pages with copies, empty and null payloads, null ids, repeated rows and odd addresses."""
    pages = [(i, f"http://h/{i}", f"<html><body><p>page {i % 70} " + "common words of all pages " * 20 + "é" * (i % 5)) for i in range(3, 200)]
    pages += [(0, None, None), (1, "", ""), (2, "http://h/a b\r\nX: y", "x\r\n\r\ny"), (None, "u", "x\r\n\r\ny"), (None, "u", "alone"), (5, "http://h/5", pages[2][2]), (300, "u", "z" * 400_000)]
    return pages


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives"))
    pages = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA).repartition(3)
    return warc.write_archives(warc.with_revisits(pages), folder), folder


def _bytes(archive):
    files, folder = archive
    with open(os.path.join(folder, files.orderBy(F.desc("records")).first()["file"]), "rb") as source:
        return source.read()


def test_every_page_is_read_back(archive, rows):
    first = {}
    for page, _, html in rows:
        first[html or ""] = min(first.get(html or "", 1 << 60), 1 << 60 if page is None else page)
    expected = []
    for page, url, html in rows:
        html = html or ""
        stays = (1 << 60 if page is None else page) == first[html]
        expected.append((page, url if url is None else url.replace(" ", "%20").replace("\r\n", "%0D%0A"), "response" if stays else "revisit", None if stays else first[html],
                         warc.payload_digest(html.encode()), len(html.encode()), html.encode() if stays else None, None))
    found = warc.read_archives(*archive).drop("file", "offset").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_archive_starts_with_its_dictionary_and_has_a_frame_for_each_record(archive):
    data = _bytes(archive)
    assert struct.unpack("<I", data[:4])[0] == warc.DICTIONARY_MAGIC
    offsets = [offset for offset, _ in warc.read_frames(io.BytesIO(data))]
    assert len(offsets) == archive[0].agg(F.max("records")).first()[0]
    assert all(struct.unpack("<I", data[o : o + 4])[0] == warc.FRAME_MAGIC for o in offsets)


def test_broken_archives_are_reported(archive):
    data = _bytes(archive)
    whole = list(warc._rows_of(io.BytesIO(data), True))
    cut = list(warc._rows_of(io.BytesIO(data[:-9]), True))
    assert [r["problem"] for r in whole] == [None] * len(whole)
    assert cut[:-1] == whole[:-1] and "cut off" in cut[-1]["problem"]
    changed = bytearray(data)
    changed[whole[5]["offset"] + 20] ^= 255
    assert "broken frame" in list(warc._rows_of(io.BytesIO(bytes(changed)), True))[-1]["problem"]


@pytest.mark.parametrize(("old", "new", "problem"), [
    (b"WARC/1.1", b"WARC/3", "not a WARC"), (b"WARC-Date", b"Date", "warc-date"), (b"hello", b"hello!", "content-length"), (b"hello", b"jello", "digest"), (b"Content-Length: 5", b"Content-Length: 4", "another length"),
])
def test_headers_and_lengths_are_validated(old, new, problem):
    record = warc.warc_record(1, "u", b"hello", "2024-01-01T00:00:00Z")
    assert warc.parse_record(record).problem is None
    assert problem in warc.parse_record(record.replace(old, new)).problem


def test_short_payloads_can_all_be_stored(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], "page_id long, url string, html string")
    found = warc.with_revisits(pages, least_bytes=3).where("revisit").select("id", "refers_to").collect()
    assert [tuple(r) for r in found] == [(4, 3)]


def test_no_pages(spark, tmp_path):
    files = warc.write_archives(warc.with_revisits(spark.createDataFrame([], SCHEMA)), str(tmp_path))
    assert warc.read_archives(files, str(tmp_path)).count() == 0
