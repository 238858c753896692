"""Texts in blocks that tell each other which of their keys are repeated.

Comparing every window of every text with all others would shuffle far more bytes than the texts
have. Here texts are dealt into blocks of a few megabytes. A block sends packed, sorted
arrays of small keys, split by key range into slices. A slice merges what all blocks sent and
answers each block with the keys that occur more than once. Blocks and slices grow in number with
the data, not in size, and a key that is everywhere costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import mix, utf8_bytes
from marketlens.llm.tables import row_key

BLOCK_BYTES = 4 << 20
SLICE_KEYS = 1 << 20
#: Rows of counters in a sketch, and counters per key in each.
SKETCH_ROWS, SKETCH_WIDTH = 2, 4
KEYS_SCHEMA = "slice int, block int, keys binary"
LAST_ID = np.iinfo(np.int64).max


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``block, row_key, id, text`` and the bytes of all texts. Rows that repeat an id may be in different blocks."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keyed = texts.select(row_key("id").alias("row_key"), "id", "text")
    block = F.pmod(F.col("row_key"), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    return keyed.select(block.alias("block"), "row_key", "id", "text"), size


def in_order(table: pa.Table) -> pa.Table:
    """The rows of a block in the same order each time, whatever order they arrived in."""
    return table.take(np.argsort(table["row_key"].to_numpy(), kind="stable"))


def block_ids(table: pa.Table) -> np.ndarray:
    """Ids of a block's rows; a null id counts as larger than all others."""
    return table["id"].fill_null(int(LAST_ID)).to_numpy()


def block_bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(table["text"])


def pack(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as differences, all lowest bytes first, so that the high bytes compress away."""
    return np.diff(ascending.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def small_keys(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each hash in the upper half, 32 bits of it in the lower half."""
    return ((hashes >> np.uint64(32)) % np.uint64(slices) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def cut_slices(keys: np.ndarray) -> list[tuple[int, slice]]:
    """Ranges of equal upper halves in ascending ``small_keys``."""
    if not len(keys):
        return []
    owner = (keys >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    return [(int(owner[a]), slice(a, b)) for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)]


def partial_sketches(block: int, hashes: np.ndarray, slices: int) -> pa.Table:
    """A block's own counts for each slice: every small key once, or twice if it was seen more often."""
    keys = np.sort(small_keys(hashes, slices))
    third = np.zeros(len(keys), bool)
    third[2:] = keys[2:] == keys[:-2]
    keys = keys[~third]
    parts = cut_slices(keys)
    return pa.table({
        "slice": pa.array([s for s, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
        "keys": pa.array([pack(keys[r] & np.uint64(0xFFFFFFFF)) for _, r in parts], pa.binary()),
    })


def _merge_sketches(table: pa.Table) -> pa.Table:
    """Add the blocks' counts in a count-min sketch and answer each block with its keys estimated at two or more."""
    sent = [unpack(k) for k in table["keys"].to_pylist()]
    keys = np.concatenate(sent).astype(np.uint64)
    width = np.uint64(SKETCH_WIDTH * len(keys) + 1)
    estimate = None
    for row in range(SKETCH_ROWS):
        cell = (mix(keys + np.uint64((row + 1) << 40)) % width).astype(np.int64)
        count = np.minimum(np.bincount(cell, minlength=int(width)), 2).astype(np.uint8)[cell]
        estimate = count if estimate is None else np.minimum(estimate, count)
    repeated = estimate >= 2
    ends = np.cumsum([len(s) for s in sent])
    answers = [pack(np.unique(s[repeated[e - len(s) : e]])) for s, e in zip(sent, ends, strict=True)]
    return pa.table({"slice": table["slice"], "block": table["block"], "keys": pa.array(answers, pa.binary())})


def repeated_keys(blocks: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray], slices: int) -> DataFrame:
    """``slice, block, keys``: of the hashes that ``hashes_of`` makes from a block, those estimated to occur twice or more.

    Counts are never too low, so no repeated hash is missing; a few that occur once are included.
    """

    def sketch(key: tuple, table: pa.Table) -> pa.Table:
        return partial_sketches(key[0].as_py(), hashes_of(in_order(table)), slices)

    return blocks.groupBy("block").applyInArrow(sketch, KEYS_SCHEMA).groupBy("slice").applyInArrow(_merge_sketches, KEYS_SCHEMA)


def is_repeated(hashes: np.ndarray, answers: pa.Table, slices: int) -> np.ndarray:
    """Which hashes of a block are among its answers from ``repeated_keys``."""
    if not len(answers) or not len(hashes):
        return np.zeros(len(hashes), bool)
    parts = sorted(zip(answers["slice"].to_pylist(), answers["keys"].to_pylist(), strict=True))
    told = np.concatenate([unpack(k).astype(np.uint64) | np.uint64(s << 32) for s, k in parts])
    if not len(told):
        return np.zeros(len(hashes), bool)
    keys = small_keys(hashes, slices)
    return told[np.minimum(np.searchsorted(told, keys), len(told) - 1)] == keys


def spread(starts: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """True at every place that a range from one of ``starts`` covers."""
    edges = np.bincount(starts, minlength=size + 1).astype(np.int64) - np.bincount(starts + width, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0
