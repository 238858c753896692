"""Token ids as files of length-delimited binary records, with an offset index.

A record is, in little-endian order:

    uint64 length of the payload in bytes
    uint32 masked checksum of these 8 bytes
    payload: the token ids as uint16, or as uint32 for vocabularies of over 65,536 ids
    uint32 masked checksum of the payload

A checksum is the CRC-32, rotated right by 15 bits, plus a constant, so that it differs from checksums
stored within a payload. The index has a row for each record with file, byte offset and length, so
records can be read in any order without scanning the files.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.hashing import hash_words, utf8_bytes
from marketlens.llm.tables import read
from marketlens.session import new_output_dir, stored

HEAD, FOOT = "<QI", "<I"
MASK = 0xA282EAD8
END_ID = 1
#: Text of about so many bytes goes to a file.
FILE_BYTES = 24 << 20
#: A worker forgets its encoded words when they are more.
MAX_WORDS = 1_500_000
INDEX_SCHEMA = "id long, file string, part int, row long, offset long, n_tokens long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(FOOT, masked(length)) + payload + struct.pack(FOOT, masked(payload))


def unframe(data: bytes, offset: int = 0) -> tuple[bytes, int]:
    """The payload of the record at ``offset`` and the offset after it; ValueError if a checksum is wrong."""
    length, check = struct.unpack_from(HEAD, data, offset)
    start = offset + struct.calcsize(HEAD)
    payload = bytes(data[start : start + length])
    if masked(struct.pack("<Q", length)) != check or len(payload) < length or masked(payload) != struct.unpack_from(FOOT, data, start + length)[0]:
        raise ValueError(f"broken record at byte {offset}")
    return payload, start + length + struct.calcsize(FOOT)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space, each distinct word once.

    Words are told apart by 64-bit hashes of their bytes.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.ids = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offset of each text."""
        raw, offsets = utf8_bytes(texts)
        words = hash_words(raw, offsets)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = self._places(distinct, lambda new: [raw[words.start[i] : words.end[i]].tobytes().decode() for i in first[new]])
        start, length = self.at[place[which], 0], self.at[place[which], 1]
        total = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - total[:-1], length) + np.arange(total[-1])]
        return ids, total[words.first]

    def _places(self, distinct: np.ndarray, spell) -> np.ndarray:
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if not new.any():
            return place
        if len(self.known) > MAX_WORDS:
            self.forget()
            new[:] = True
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(spell(new), add_special_tokens=False)]
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), self.dtype, int(length.sum()))])
        known, at = np.concatenate([self.known, distinct[new]]), np.concatenate([self.at, np.stack([start, length], 1)])
        order = np.argsort(known)
        self.known, self.at = known[order], at[order]
        return np.searchsorted(self.known, distinct)


@functools.lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of all texts, each ended by ``end_id``, and return the offset index.

    Files and the records in them are in ascending order of id, nulls first; rows that repeat an id follow
    each other. A null or empty text is a record of ``end_id`` alone; an empty table gives an empty
    index. A task writes its file under a name of its own and names it in the index, so
    what a lost or repeated task has written is never read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        out = name = None
        store, path = fs.FileSystem.from_uri(folder)
        row = offset = 0
        try:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    rows = batch.slice(at, 512)
                    if out is None:
                        store.create_dir(path, recursive=True)
                        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}.records"
                        out = store.open_output_stream(f"{path}/{name}")
                    ids, ends = encoder.encode(rows["text"])
                    offsets = []
                    for i in range(len(rows)):
                        record = frame(ids[ends[i] : ends[i + 1]].tobytes() + end)
                        out.write(record)
                        offsets.append(offset)
                        offset += len(record)
                    n = len(rows)
                    yield pa.RecordBatch.from_pydict({
                        "id": rows["id"], "file": pa.array([name] * n, pa.string()), "part": pa.array([part] * n, pa.int32()),
                        "row": pa.array(range(row, row + n), pa.int64()), "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(np.diff(ends) + 1, pa.int64()),
                    })
                    row += n
        finally:
            if out is not None:
                out.close()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(size // FILE_BYTES + 1, *order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(write, INDEX_SCHEMA), "record-index")


def read_records(index: DataFrame, folder: str, dtype: str) -> DataFrame:
    """``id, part, row, ids`` of all records of an index: 32-bit token ids, read by offset, every checksum tested."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = source = None
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                ids = []
                for file, offset, n in zip(*(rows[c].to_pylist() for c in ("file", "offset", "n_tokens")), strict=True):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    source.seek(offset)
                    payload, _ = unframe(source.read(struct.calcsize(HEAD) + n * np.dtype(dtype).itemsize + struct.calcsize(FOOT)))
                    ids.append(np.frombuffer(payload, dtype).astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({"id": rows["id"], "part": rows["part"], "row": rows["row"], "ids": pa.array(ids, pa.binary())})

    return index.mapInArrow(load, "id long, part int, row long, ids binary")


def record_positions(index: DataFrame, folder: str, dtype: str) -> DataFrame:
    """For each record read back: ``doc_id``, the ids before it in all files, its length and its checksum."""
    found = read_records(index, folder, dtype).select("id", "part", "row", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    found = stored(found, "records-read")
    # One row for each file here, so one task can add them up.
    sizes = found.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row")) - F.col("n_tokens")
    return found.withColumn("within", within).join(bases, "part").select(F.col("id").alias("doc_id"), (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids on disk, and where each lies in the whole sequence."""
    folder = new_output_dir(spark, "token-records")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_records(read(spark, data_dir, "documents"), folder, tokenizer_file)
    return record_positions(index, folder, load_encoder(tokenizer_file).dtype.str)
