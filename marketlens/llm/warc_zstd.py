"""Web archives: WARC files compressed with Zstandard, one frame for each record.

An archive starts with a skippable frame that holds the dictionary of its records; the dictionary is
trained on the archive's own first records, so a file can be read without any other. Records with a payload that
another record has too are written as revisits, which name that record instead of repeating the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import new_output_dir, stored

#: The skippable frame that holds a dictionary, and how a compressed frame begins.
DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
#: Size of a dictionary, and bytes of payloads that it is trained on at most.
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 4 << 20
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 32 << 10
LEVEL = 3
ROWS = 256
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = "warc-type", "warc-record-id", "warc-date", "content-length"
RECORD_SCHEMA = "file string, offset long, id long, uri string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, problem string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def page_of(record: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record or "")
    return int(found[1]) if found else None


def warc_record(page: int | None, uri: str | None, payload: bytes, date: str, revisits: tuple[int | None] | None = None) -> bytes:
    """A response record with its payload, or a revisit of the record of page ``revisits[0]`` without one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    fields = {"WARC-Type": "revisit" if revisits else "response", "WARC-Record-ID": record_id(page), "WARC-Date": date}
    if uri is not None:
        # A header ends with its line, so white space and control characters are escaped.
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri)
    if revisits:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(revisits[0])}
    fields |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the first payloads have in common, or None if they are too few for one."""
    samples, size = [], 0
    for payload in payloads:
        if payload and size < SAMPLE_BYTES:
            samples.append(payload[: SAMPLE_BYTES - size])
            size += len(samples[-1])
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), samples, k=256, d=8)
    except (zstandard.ZstdError, ValueError):
        return None


class ArchiveWriter:
    """Writes records to one new archive."""

    def __init__(self, store: fs.FileSystem, path: str, dictionary: zstandard.ZstdCompressionDict | None):
        self.out, self.size = store.open_output_stream(path, compression=None), 0
        self.compressor = zstandard.ZstdCompressor(LEVEL, dict_data=dictionary, write_checksum=True)
        if dictionary:
            # The dictionary is itself a compressed frame inside the skippable one.
            packed = zstandard.ZstdCompressor(LEVEL).compress(dictionary.as_bytes())
            self._write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))

    def close(self) -> None:
        self.out.close()


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for each row of ``id, uri, payload, revisit, refers_to`` and return the files' names with their row counts.

    A task writes archives of about 64 MB under names of their own, and only names that reach
    the result are read later, so what a lost or repeated task has written does no harm.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        archive, name, n = None, "", 0
        try:
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    rows = batch.slice(at, ROWS).to_pylist()
                    payloads = [(r["payload"] or "").encode() for r in rows]
                    if archive is None:
                        store.create_dir(path, recursive=True)
                        name, n = f"{uuid.uuid4().hex}.warc.zst", 0
                        archive = ArchiveWriter(store, f"{path}/{name}", train_dictionary(payloads))
                    for row, payload in zip(rows, payloads, strict=True):
                        archive.add(warc_record(row["id"], row["uri"], payload, date, (row["refers_to"],) if row["revisit"] else None))
                        n += 1
                    if archive.size > ARCHIVE_BYTES:
                        archive.close()
                        archive = None
                        yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})
        finally:
            if archive is not None:
                archive.close()
        if archive is not None:
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    return stored(pages.select("id", "uri", "payload", "revisit", "refers_to").mapInArrow(write, "file string, records long"), "archive-names")


def read_frames(source) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every compressed frame of an open archive; ValueError where one is broken."""
    head = source.read(8)
    dictionary, offset = None, 0
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", head[4:])[0]
        content = source.read(size)
        if len(content) < size:
            raise ValueError("the dictionary is cut off")
        if content[:4] == struct.pack("<I", FRAME_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, offset, head = zstandard.ZstdCompressionDict(content), 8 + size, b""
    decompressor, waiting = zstandard.ZstdDecompressor(dict_data=dictionary), head
    while waiting := waiting or source.read(READ_BYTES):
        frame, content, size = decompressor.decompressobj(), [], 0
        try:
            while not frame.eof:
                waiting = waiting or source.read(READ_BYTES)
                if not waiting:
                    raise ValueError("the last frame is cut off")
                content.append(frame.decompress(waiting))
                size, waiting = size + len(waiting) - len(frame.unused_data), frame.unused_data
        except zstandard.ZstdError as error:
            raise ValueError(f"broken frame: {error}") from error
        yield offset, b"".join(content)
        offset += size


@dataclass
class Record:
    """A parsed record; ``problem`` says what is wrong with it."""

    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    problem: str | None = None


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> Record:
    """Take a record apart and hold its headers, lengths and digest against its content."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    record = Record(fields)
    missing = [name for name in REQUIRED if not fields.get(name)]
    if not re.fullmatch(r"WARC/1\.[01]", version) or not blank:
        record.problem = "not a WARC record"
    elif missing:
        record.problem = f"no {missing[0]}"
    elif not re.fullmatch(r"[0-9]+", fields["content-length"]) or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        record.problem = "content-length does not fit the block"
    if record.problem:
        return record
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = _fields(http)[1].get("content-length", "")
    record.payload_bytes = int(length) if re.fullmatch(r"[0-9]+", length) else None
    if fields["warc-type"] == "revisit":
        if not fields.get("warc-refers-to"):
            record.problem = "no warc-refers-to"
    else:
        record.payload = payload
        if record.payload_bytes != len(payload):
            record.problem = "the payload has another length than its header says"
        elif fields.get("warc-payload-digest") != f"sha1:{payload_digest(payload)}":
            record.problem = "the payload has another digest than its header says"
    return record


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the archives named in column ``file``, as ``RECORD_SCHEMA`` says.

    Archives are read as streams, frame by frame, so a task holds one record at a time, however large its files are.
    ``problem`` is null for sound records. A broken frame is a row of its own, after which the
    rest of its file cannot be read. Without ``payloads`` that column is null.
    """

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                for row in _rows_of(source, payloads):
                    rows.append(row | {"file": name})
                    size += len(row.get("payload") or b"")
                    if len(rows) == ROWS or size > READ_BYTES * ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").mapInArrow(load, RECORD_SCHEMA)


def _rows_of(source, payloads: bool) -> Iterator[dict]:
    offset = 0
    try:
        for offset, data in read_frames(source):
            record = parse_record(data)
            get = record.fields.get
            digest = get("warc-payload-digest")
            yield {
                "offset": offset, "id": page_of(get("warc-record-id")), "uri": get("warc-target-uri"), "record_type": get("warc-type"), "refers_to": page_of(get("warc-refers-to")),
                "payload_digest": digest and digest.removeprefix("sha1:"), "payload_bytes": record.payload_bytes, "payload": record.payload if payloads else None, "problem": record.problem,
            }
    except ValueError as error:
        yield {"offset": offset, "problem": str(error)}


def with_revisits(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """``id, uri, payload, revisit, refers_to``: of equal payloads the one with the smallest id is stored, the others refer to it.

    Payloads of fewer than ``least_bytes`` bytes are always stored. Null payloads are empty. A null id is larger than all others.
    Rows that repeat the smallest id are all stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    copies = rows.where(F.octet_length("payload") >= least_bytes).groupBy(digest).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only payloads that occur more than once are in the smaller table; rows of all others pass the join unchanged.
    found = rows.withColumn("own", digest).join(copies, F.col("own") == F.col("digest"), "left")
    revisit = F.col("digest").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return found.select("id", "uri", "payload", revisit.alias("revisit"), F.when(revisit, F.col("first")).alias("refers_to"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read them back: size and digest of each payload, and which record holds it."""
    folder = new_output_dir(spark, "archives")
    files = write_archives(with_revisits(read(spark, data_dir, "pages")), folder)
    found = read_archives(files, folder, payloads=False)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri", "problem")
