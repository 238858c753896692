"""Removal of word windows that an earlier document already has.

First, sketches estimate for every window of 13 words how often it occurs; estimates are never too low.
Then only the windows estimated to be repeated are grouped, exactly, by 128-bit hashes. In
each group the document with the smallest id keeps its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import SLICE_KEYS, block_bytes, block_ids, cut_slices, in_order, is_repeated, repeated_keys, small_keys, spread, text_blocks
from marketlens.llm.hashing import Words, hash_words, window_hashes, window_starts
from marketlens.llm.tables import read

WIDTH = 13
BYTES_PER_WORD = 6
#: Columns of a candidate sent to its slice: two hashes, document id, place in the block.
CANDIDATE = [("first", "<u8"), ("second", "<u8"), ("id", "<i8"), ("at", "<u4")]
MESSAGE_SCHEMA = "slice int, block int, candidates binary, removed binary"
REMOVED_SCHEMA = "block int, removed binary"


def _block_words(table: pa.Table) -> Words:
    return hash_words(*block_bytes(table))


def sort_candidates(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates by hash and id, and for each whether its group has a smaller id."""
    found = found[np.lexsort((found["id"], found["second"], found["first"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["first"][1:] != found["first"][:-1]) | (found["second"][1:] != found["second"][:-1])
    least = found["id"][new][np.cumsum(new) - 1] if len(found) else found["id"]
    return found, found["id"] > least


def _judge_slice(table: pa.Table) -> pa.Table:
    """Send back to each block the places whose window a smaller id of another block has."""
    blocks, removed = [], []
    for block, places in zip(table["block"].to_pylist(), table["removed"].to_pylist(), strict=True):
        if places is not None:
            blocks.append(block)
            removed.append(places)
    sent = [(b, np.frombuffer(c, CANDIDATE)) for b, c in zip(table["block"].to_pylist(), table["candidates"].to_pylist(), strict=True) if c is not None]
    if sent:
        found = np.concatenate([c for _, c in sent])
        owner = np.repeat([b for b, _ in sent], [len(c) for _, c in sent])
        order = np.lexsort((found["id"], found["second"], found["first"]))
        found, later = sort_candidates(found)
        owner, places = owner[order][later], found["at"][later]
        order = np.argsort(owner, kind="stable")
        owner, places = owner[order], places[order]
        cuts = np.flatnonzero(np.diff(owner)) + 1
        blocks += owner[np.concatenate([[0], cuts])].tolist() if len(owner) else []
        removed += [p.tobytes() for p in np.split(places, cuts)] if len(owner) else []
    return pa.table({"block": pa.array(blocks, pa.int32()), "removed": pa.array(removed, pa.binary())})


def remove_repeated_windows(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept`` for every row: the words that stay, joined by single spaces.

    A word goes if a window over it also starts in a document with a smaller id. Null and empty texts
    have no words. A null id counts as larger than all others. Rows with the same id are one
    document: they never remove words from each other. An empty table gives no rows; other columns are
    ignored.
    """
    blocks, size = text_blocks(docs, id_col, text_col)
    slices = size // BYTES_PER_WORD // SLICE_KEYS + 1

    def all_windows(table: pa.Table) -> np.ndarray:
        words = _block_words(table)
        return window_hashes(words, width)[window_starts(words, width)]

    def send_candidates(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"slice": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "candidates": pa.array([], pa.binary()), "removed": pa.array([], pa.binary())})
        table, block = in_order(table), key[0].as_py()
        words = _block_words(table)
        hashes = window_hashes(words, width)
        place = np.flatnonzero(window_starts(words, width))
        place = place[is_repeated(hashes[place], answers, slices)]
        found = np.zeros(len(place), CANDIDATE)
        found["first"], found["second"], found["at"] = hashes[place], window_hashes(words, width, 1)[place], place
        found["id"] = np.repeat(block_ids(table), words.counts())[place]
        found, later = sort_candidates(found)
        here, found = found["at"][later], found[~later]
        keys = small_keys(found["first"], slices)
        order = np.argsort(keys, kind="stable")
        parts = cut_slices(keys[order])
        found = found[order]
        return pa.table({
            "slice": pa.array([s for s, _ in parts] + [block % slices], pa.int32()), "block": pa.array([block] * (len(parts) + 1), pa.int32()),
            "candidates": pa.array([found[r].tobytes() for _, r in parts] + [None], pa.binary()), "removed": pa.array([None] * len(parts) + [here.tobytes()], pa.binary()),
        })

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        raw, at = block_bytes(table)
        words = hash_words(raw, at)
        places = np.frombuffer(b"".join(answers["removed"].to_pylist()), "<u4").astype(np.int64)
        gone = spread(places, width, len(words.start))
        total = np.concatenate([[0], np.cumsum(gone)])
        removed = total[words.first[1:]] - total[words.first[:-1]]
        kept = []
        for i, n in enumerate(removed.tolist()):
            parts = raw[at[i] : at[i + 1]].tobytes().split()
            if n:
                parts = [parts[k] for k in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]])]
            kept.append(b" ".join(parts))
        return pa.table({
            "id": table["id"], "n_words": pa.array(words.counts(), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    texts = blocks.groupBy("block")
    repeated = repeated_keys(blocks, all_windows, slices)
    candidates = texts.cogroup(repeated.groupBy("block")).applyInArrow(send_candidates, MESSAGE_SCHEMA)
    removed = candidates.groupBy("slice").applyInArrow(_judge_slice, REMOVED_SCHEMA)
    return texts.cogroup(removed.groupBy("block")).applyInArrow(cut, "id long, n_words long, n_removed long, kept string")


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one has, and a digest of the rest."""
    cleaned = remove_repeated_windows(read(spark, data_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
