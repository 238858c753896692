"""Finding benchmark items inside documents.

Windows as long as an item are compared with it: first by 64-bit SimHash fingerprints over five-word shingles,
then exactly. Fingerprints are cut into one block more than the radius has bits, so two fingerprints
within the radius agree on a block, and looking up the blocks finds all of them. What is within
the radius is verified by weighted Jaccard similarity. A text shorter than an item is a single window, and
is compared with the items that share a shingle with it exactly, without fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import Words, hash_words, mix, shingle_sets, utf8_bytes, window_hashes, window_starts
from marketlens.llm.tables import read

SHINGLE = 5
SIMILARITY = 0.75
#: Fingerprints of texts that are 0.75 similar differ by about 11 bits of 64, and hardly ever by more than 20.
RADIUS = 20
#: Benchmark items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000
FOUND_SCHEMA = "id long, item_id long, similarity double, first_word long, n_words long"


@dataclass
class Items:
    """Benchmark items: shingle sets end to end, weights, and the items that hold each known shingle.

    ``lengths`` and ``prints`` count a shingle as often as an item repeats it, as windows do.
    """

    ids: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    lengths: np.ndarray
    prints: np.ndarray
    known: np.ndarray
    known_weight: np.ndarray
    holders: np.ndarray
    holder_offset: np.ndarray
    filter: np.ndarray


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as rows of -1 and 1."""
    return np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def prepare_items(ids: list[int], texts: list[str]) -> Items:
    """Weigh each shingle by its rarity among the items: one plus the logarithm of items over items that have it."""
    words = hash_words(*utf8_bytes(pa.array(texts, pa.string())), lower=True)
    shingles, offset = shingle_sets(words, SHINGLE)
    known, which, count = np.unique(shingles, return_inverse=True, return_counts=True)
    known_weight = 1 + np.log(len(ids) / np.maximum(count, 1))
    bits = np.zeros(1 << 20, bool)
    bits[(known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
    holders = np.repeat(np.arange(len(ids)), np.diff(offset))[np.argsort(which, kind="stable")]
    holder_offset = np.concatenate([[0], np.cumsum(count)])
    hashes, text, _ = _places(words)
    first = np.searchsorted(text, np.arange(len(ids) + 1))
    weight = known_weight[np.searchsorted(known, hashes)]
    sums = [(_bits(hashes[a:b]) * weight[a:b, None]).sum(0) for a, b in zip(first, first[1:], strict=False)]
    prints = _fingerprints(np.array(sums).reshape(-1, 64))
    return Items(np.array(ids, np.int64), shingles, known_weight[which], offset, np.diff(first), prints, known, known_weight, holders, holder_offset, bits)


def _places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every shingle in order, repeats included: its hash, its text and its first word. A text shorter than a shingle is one."""
    counts = words.counts()
    full = np.flatnonzero(window_starts(words, SHINGLE))
    hashes, text = window_hashes(words, SHINGLE)[full], np.repeat(np.arange(len(counts)), counts)[full]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        sets, offset = shingle_sets(words, SHINGLE)
        hashes, text, full = np.concatenate([hashes, sets[offset[short]]]), np.concatenate([text, short]), np.concatenate([full, words.first[short]])
        order = np.argsort(text, kind="stable")
        hashes, text, full = hashes[order], text[order], full[order]
    return hashes, text, full


def _weights(items: Items, hashes: np.ndarray) -> np.ndarray:
    """Weights of any shingles; one that no item has weighs as much as one that a single item has."""
    place = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
    return np.where(items.known[place] == hashes, items.known_weight[place], 1 + np.log(max(1, len(items.ids))))


def near_fingerprints(asked: np.ndarray, stored_prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in the two arrays whose fingerprints differ by ``radius`` bits at most."""
    blocks = radius + 1
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    pairs = []
    for low, high in zip(edges, edges[1:], strict=False):
        cut = lambda x: (x >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        keys = cut(stored_prints)
        order = np.argsort(keys, kind="stable")
        first, last = (np.searchsorted(keys[order], cut(asked), side) for side in ("left", "right"))
        n = last - first
        left = np.repeat(np.arange(len(asked)), n)
        right = order[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        near = np.bitwise_count(asked[left] ^ stored_prints[right]) <= radius
        pairs.append(left[near] * len(stored_prints) + right[near])
    found = np.unique(np.concatenate(pairs))
    return found // len(stored_prints), found % len(stored_prints)


def _regions(hit: np.ndarray, text: np.ndarray, reach: int) -> np.ndarray:
    """Places within ``reach`` of a hit in the same text, ascending."""
    places = np.flatnonzero(hit)
    near = np.zeros(len(hit) + 2 * reach + 1, np.int64)
    np.add.at(near, places, 1)
    np.add.at(near, places + 2 * reach + 1, -1)
    active = np.cumsum(near)[reach : reach + len(hit)] > 0
    holds = np.zeros(text[-1] + 1 if len(text) else 0, bool)
    holds[text[places]] = True
    return np.flatnonzero(active & holds[text])


def find_items(texts: pa.Array, items: Items, similarity: float = SIMILARITY, radius: int = RADIUS) -> list[tuple[int, int, float, int, int]]:
    """``row, item id, similarity, first word, words`` of the most similar window for each row and item that match."""
    raw, at = utf8_bytes(texts)
    words = hash_words(raw, at, lower=True)
    counts = words.counts()
    if not len(items.known):
        return []
    hashes, text, full = _places(words)
    # Windows without any shingle of an item can't be similar to one.
    hit = items.filter[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)]
    maybe = np.flatnonzero(hit)
    hit[maybe] = items.known[np.minimum(np.searchsorted(items.known, hashes[maybe]), len(items.known) - 1)] == hashes[maybe]
    here = _regions(hit, text, int(items.lengths.max()))
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for part in _parts(here, text):
        _match_region(part, hashes, text, items, similarity, radius, best)
    _match_whole(np.unique(text[hit]), hashes, text, items, similarity, best)
    return [(row, int(items.ids[i]), s, int(full[a] - words.first[row]), n + SHINGLE - 1 if counts[row] >= SHINGLE else int(counts[row])) for (row, i), (s, a, n) in sorted(best.items())]


def _parts(here: np.ndarray, text: np.ndarray, most: int = 1 << 15) -> Iterator[np.ndarray]:
    """Cut active places where one is not followed by the next of the same text, into parts of about ``most``."""
    breaks = np.flatnonzero((np.diff(here) > 1) | (np.diff(text[here]) > 0)) + 1
    a = 0
    while a < len(here):
        k = np.searchsorted(breaks, a + most)
        b = int(breaks[k]) if k < len(breaks) else len(here)
        yield here[a:b]
        a = b


def _match_region(here, hashes, text, items, similarity, radius, best) -> None:
    own, row = hashes[here], text[here]
    weight = _weights(items, own)
    sums = np.zeros((len(here) + 1, 64), np.float32)
    np.cumsum(_bits(own) * weight[:, None].astype(np.float32), axis=0, out=sums[1:])
    # Places that follow each other in one text have the same run number.
    run = np.cumsum(np.concatenate([[0], (np.diff(here) > 1) | (np.diff(row) > 0)]))
    for size in np.unique(items.lengths[items.lengths > 0]).tolist():
        start = np.arange(len(here) - size + 1)
        start = start[run[start] == run[start + size - 1]] if len(start) else start
        if not len(start):
            continue
        which = np.flatnonzero(items.lengths == size)
        left, right = near_fingerprints(_fingerprints(sums[start + size] - sums[start]), items.prints[which], radius)
        for a, i in zip(start[left].tolist(), which[right].tolist(), strict=True):
            window, first = np.unique(own[a : a + size], return_index=True)
            item = slice(items.offset[i], items.offset[i + 1])
            shared = items.weights[item][np.isin(items.shingles[item], window, assume_unique=True)].sum()
            found = shared / (items.weights[item].sum() + weight[a : a + size][first].sum() - shared)
            key = (int(row[a]), i)
            if found >= similarity and found > best.get(key, (0.0,))[0]:
                best[key] = (float(found), int(here[a]), size)


def _match_whole(rows, hashes, text, items, similarity, best) -> None:
    """Compare each of the texts ``rows`` as one window with the items that are longer than it."""
    begin, end = np.searchsorted(text, rows, "left"), np.searchsorted(text, rows, "right")
    item_weight = np.add.reduceat(np.append(items.weights, 0.0), items.offset[:-1]) * (items.lengths > 0)
    for row, a, b in zip(rows.tolist(), begin.tolist(), end.tolist(), strict=True):
        if b - a >= items.lengths.max():
            continue
        window = np.unique(hashes[a:b])
        place = np.minimum(np.searchsorted(items.known, window), len(items.known) - 1)
        place = place[items.known[place] == window]
        holders = [items.holders[items.holder_offset[k] : items.holder_offset[k + 1]] for k in place.tolist()]
        which, at = np.unique(np.concatenate(holders), return_inverse=True)
        shared = np.bincount(at, np.repeat(items.known_weight[place], [len(h) for h in holders]))
        found = shared / (item_weight[which] + _weights(items, window).sum() - shared)
        for k in np.flatnonzero((found >= similarity) & (items.lengths[which] > b - a)).tolist():
            best[row, int(which[k])] = (float(found[k]), a, b - a)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, item_id, similarity, first_word, n_words``: the most similar window for each document row and item that match.

    Windows are as long as the item; a document shorter than the item is one window.
    Upper and lower case of A to Z are the same. Texts of fewer than five words are one shingle. Null
    and empty texts and items match nothing; null ids stay null; repeated rows give repeated results.
    Items are held in memory, ``ITEMS_PER_PASS`` at a time, with a pass over the documents for each part.
    """
    wanted = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).where("item_id is not null and text is not null")
    parts = wanted.count() // ITEMS_PER_PASS + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        items = prepare_items([r["item_id"] for r in rows], [r["text"] for r in rows])
        one = texts.mapInArrow(_finder(items, similarity), FOUND_SCHEMA)
        found = one if found is None else found.unionByName(one)
    return found


def _finder(items: Items, similarity: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                found = find_items(rows["text"], items, similarity)
                columns = [list(c) for c in zip(*found, strict=True)] or [[]] * 5
                yield pa.RecordBatch.from_arrays([
                    rows["id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()),
                    pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64()),
                ], names=["id", "item_id", "similarity", "first_word", "n_words"])

    return find


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it is."""
    return find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, with all their columns; no shuffle."""
    wanted = benchmark.where("item_id is not null and text is not null")
    parts = wanted.count() // ITEMS_PER_PASS + 1
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").orderBy("item_id", "text").collect()
        docs = docs.where(_clean(prepare_items([r["item_id"] for r in rows], [r["text"] for r in rows]))(F.col(text_col)))
    return docs


def _clean(items: Items):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        keep = np.ones(len(texts), bool)
        for at in range(0, len(texts), 512):
            for row, *_ in find_items(pa.array(texts.iloc[at : at + 512], pa.string(), from_pandas=True), items):
                keep[at + row] = False
        return pd.Series(keep)

    return clean
