"""Byte-level BPE over texts of any length, by joining the encodings of their halves.

Encoded texts form a monoid: two neighbours are joined by encoding again a window around
their border. The window grows until it begins and ends where the split pattern starts a new
match whatever stands around it; tokens outside such places cannot change. Decoding joins
the bytes of neighbours in the same way.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of up to so many characters are encoded, and up to so many tokens decoded, in one go.
LEAF_CHARS = 512
FIRST_WINDOW = 32


class Codec:
    """Encoder and decoder for one file of token ranks."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
        return self._encode(text, 0, len(text), max(2, leaf))

    def _encode(self, text: str, start: int, end: int, leaf: int) -> np.ndarray:
        if end - start <= leaf:
            return np.array(self.bpe.encode_ordinary(text[start:end]), np.uint32)
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle, leaf), self._encode(text, middle, end, leaf))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of ``text[start:end]`` from those of its two parts."""
        window = FIRST_WINDOW
        while True:
            low = next((i for i in range(middle - 1, max(start, middle - window), -1) if _is_border(text, i)), None)
            high = next((i for i in range(middle + 1, min(end, middle + window)) if _is_border(text, i)), None)
            low = start if low is None and middle - window <= start else low
            high = end if high is None and middle + window >= end else high
            if low is not None and high is not None:
                break
            window *= 2
        return np.concatenate([
            left[: len(left) - self._tokens_in(text[low:middle], left[::-1])],
            np.array(self.bpe.encode_ordinary(text[low:high]), np.uint32),
            right[self._tokens_in(text[middle:high], right) :],
        ])

    def _tokens_in(self, part: str, ids: np.ndarray) -> int:
        """How many of the first ``ids`` make up the bytes of ``part``."""
        size = len(part.encode())
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray, leaf: int = LEAF_CHARS) -> bytes:
        if len(ids) <= leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.decode(ids[: len(ids) // 2], leaf) + self.decode(ids[len(ids) // 2 :], leaf)


def _is_border(text: str, i: int) -> bool:
    """White space after anything else begins a match in every context: no match but white space holds inner white space."""
    return text[i].isspace() and not text[i - 1].isspace() and text[i - 1] not in "\x1c\x1d\x1e\x1f" and text[i] not in "\x1c\x1d\x1e\x1f"


@functools.lru_cache(maxsize=2)
def load_codec(rank_file: str) -> Codec:
    return Codec(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids binary, n_tokens, decoded binary`` for every row: 32-bit little-endian token ids, and the bytes they decode to.

    A null or empty text has no tokens. Rows are independent: repeated rows give repeated results,
    null ids stay null, an empty table gives no rows, other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(rank_file)
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                ids = [codec.encode(text or "") for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"], "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                    "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                    "decoded": pa.array([codec.decode(i) for i in ids], pa.binary()),
                })

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "id long, ids binary, n_tokens long, decoded binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded bytes, a row per document."""
    return encode_texts(docs, rank_file).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return token_digests(read(spark, data_dir, "documents"), default_rank_file())
