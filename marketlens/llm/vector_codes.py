"""Compression of vectors to one small code per part (product quantisation), in exact integers.

Vectors are cut into equal parts, and each part position has a codebook that a few rounds of
k-means fit. Vectors never move between tasks: each task sorts the parts of a few thousand vectors
along a Hilbert curve and cuts them into flat blocks of near neighbours, with the least and greatest
component on each axis (a box) and the sum of the points. In each round, distances between boxes and codebook entries leave a
shortlist of entries that can be nearest to a point of the block. A block with a shortlist of one
is assigned as a whole by its stored sum; only the others compare points with entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.llm.vectors import integer_vectors, matrix, summed
from marketlens.session import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
BLOCK_POINTS = 16
#: Components of the vectors that are sorted together.
SHARD_VALUES = 1 << 21
#: Bits of a position on the Hilbert curve, and the most axes that share them.
CURVE_BITS, CURVE_AXES = 63, 16
SHARD_SCHEMA = "ids array<long>, labels array<string>, points binary, places binary, low binary, high binary, sums binary"


def hilbert_positions(points: np.ndarray) -> np.ndarray:
    """Position of each row of integers on a Hilbert curve through the box around all of them.

    Of parts with more than ``CURVE_AXES`` components the first ones count; the order only affects speed.
    """
    points = points[:, :CURVE_AXES] - points[:, :CURVE_AXES].min(0, initial=0)
    bits = min(CURVE_BITS // max(points.shape[1], 1), 10)
    axes = list((points >> max(int(points.max(initial=0)).bit_length() - bits, 0)).T)
    for level in range(bits - 1, 0, -1):
        mask = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & mask)
            axes[0] = axes[0] ^ np.where(upper, mask, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    position = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | ((axis ^ turn) >> bit & 1)
    return position


def _edges(n: int) -> np.ndarray:
    return np.arange(0, n, BLOCK_POINTS)


def _sorted_shard(rows: pa.Table, width: int) -> dict:
    """The parts of all rows in Hilbert order, with box and sum of every block."""
    x = matrix(rows["x"], PARTS * width).reshape(-1, PARTS, width)
    places = np.stack([np.argsort(hilbert_positions(x[:, p]), kind="stable") for p in range(PARTS)])
    points = np.stack([x[order, p] for p, order in enumerate(places)])
    edges = _edges(len(x))
    return {
        "ids": rows["id"].to_pylist(), "labels": rows["label"].to_pylist(), "points": points.astype("<i4").tobytes(), "places": places.astype("<i4").tobytes(),
        "low": np.minimum.reduceat(points, edges, 1).astype("<i4").tobytes(), "high": np.maximum.reduceat(points, edges, 1).astype("<i4").tobytes(),
        "sums": np.add.reduceat(points, edges, 1).tobytes(),
    }


def sorted_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """One row for each few thousand vectors (``id, x, label``), as ``SHARD_SCHEMA`` says."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), *[(c, pa.binary()) for c in ("points", "places", "low", "high", "sums")]])
    size = max(SHARD_VALUES // (PARTS * width), 1)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        n = 0
        for batch in batches:
            while len(batch):
                part, batch = batch.slice(0, size - n), batch.slice(size - n)
                waiting.append(part)
                n += len(part)
                if n == size:
                    yield pa.RecordBatch.from_pylist([_sorted_shard(pa.Table.from_batches(waiting), width)], schema)
                    waiting, n = [], 0
        if n:
            yield pa.RecordBatch.from_pylist([_sorted_shard(pa.Table.from_batches(waiting), width)], schema)

    return vectors.select("id", "x", "label").mapInArrow(sort, SHARD_SCHEMA)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box (rows) the entries (columns) that can be nearest to a point in it.

    An entry is out if even the nearest corner of the box is farther from it than the whole box is from another entry.
    """
    below, above = low[:, None] - entries, entries - high[:, None]
    near = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    far = (np.minimum(below, above) ** 2).sum(2)
    return near <= far.min(1, keepdims=True)


def nearest(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For blocks of points the nearest entry of each block's ascending list, the first one on ties, and its squared distance."""
    distance = np.zeros((*points.shape[:2], listed.shape[1]), np.int64)
    for axis in range(points.shape[2]):
        distance += (points[:, :, axis, None] - entries[listed, axis][:, None]) ** 2
    best = distance.argmin(2)
    return np.take_along_axis(listed, best, 1), np.take_along_axis(distance, best[:, :, None], 2)[:, :, 0]


class Shard:
    """Blocks of near neighbours for every part position, as ``sorted_blocks`` wrote them."""

    def __init__(self, row: dict, width: int):
        def array(name: str, kind: str = "<i4") -> np.ndarray:
            return np.frombuffer(row[name], kind).reshape(PARTS, -1, width).astype(np.int64)

        self.points, self.low, self.high, self.sums = array("points"), array("low"), array("high"), array("sums", "<i8")
        self.places = np.frombuffer(row["places"], "<i4").reshape(PARTS, -1)
        self.n = self.points.shape[1]
        self.sizes = np.diff(_edges(self.n), append=self.n)

    def assign(self, part: int, entries: np.ndarray, whole: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of blocks with shortlists of like length: blocks, entry and distance of each point, and which points are real.

        The last block repeats its last point to be full. With ``whole``, blocks with a shortlist of one are left out.
        """
        may = shortlists(self.low[part], self.high[part], entries)
        count = may.sum(1)
        listed = np.argsort(~may, axis=1, kind="stable")
        steps = np.ceil(np.log2(count)).astype(int)
        for step in np.unique(steps[count > 1] if whole else steps):
            blocks = np.flatnonzero((steps == step) & ((count > 1) | (not whole)))
            at = blocks[:, None] * BLOCK_POINTS + np.arange(BLOCK_POINTS)
            # Entries after the shortlist are farther than the nearest one, so they fill up lists of like length.
            codes, distance = nearest(self.points[part][np.minimum(at, self.n - 1)], listed[blocks, : 1 << step], entries)
            yield at, codes, distance, at < self.n

    def entry_sums(self, part: int, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of its points, and their number in the last column."""
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        may = shortlists(self.low[part], self.high[part], entries)
        single = may.sum(1) == 1
        np.add.at(out, may[single].argmax(1), np.column_stack([self.sums[part], self.sizes])[single])
        for at, codes, _, real in self.assign(part, entries, whole=True):
            points = self.points[part][at[real]]
            np.add.at(out, codes[real], np.column_stack([points, np.ones(len(points), np.int64)]))
        return out

    def encode(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each vector, a byte for each part, and its squared distance from what they stand for."""
        codes, error = np.zeros((self.n, PARTS), np.uint8), np.zeros(self.n, np.int64)
        for part, entries in enumerate(codebooks):
            for at, found, distance, real in self.assign(part, entries, whole=False):
                rows = self.places[part][at[real]]
                codes[rows, part] = found[real]
                error[rows] += distance[real]
        return codes, error


def fit_codebooks(blocks: DataFrame, codebooks: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Move every entry to the rounded-down mean of its points, ``rounds`` times; entries without points stay."""
    _, entries, width = codebooks.shape

    for _ in range(rounds):
        def sums(batch: pa.RecordBatch, books: np.ndarray = codebooks) -> np.ndarray:
            shards = [Shard(row, width) for row in batch.to_pylist()]
            return sum((np.stack([s.entry_sums(p, books[p]) for p in range(PARTS)]) for s in shards), np.zeros((PARTS, entries, width + 1), np.int64))

        total = summed(blocks, PARTS * entries * (width + 1), sums).reshape(PARTS, entries, width + 1)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks).astype(np.int64)
    return codebooks


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``id, label, code, error`` of each vector, and the codebooks: an array by part, entry and component.

    ``code`` has one byte for each of 16 parts. The codebooks start as the parts of the 64 vectors with the smallest ids.
    Rows whose vector is null or has a null or non-finite component are dropped. Null ids count as the
    largest, and among rows that repeat an id the smaller vector comes first. An empty table gives no rows.
    ValueError if the length is not a multiple of 16 or differs between vectors.
    """
    vectors = integer_vectors(rows, id_col, vector_col, label_col).withColumnRenamed(label_col, "label")
    first = [r["x"] for r in vectors.select("id", "x").orderBy(F.col("id").asc_nulls_last(), "x").limit(ENTRIES).collect()]
    if not first:
        return vectors.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    if len(first[0]) % PARTS or not first[0]:
        raise ValueError(f"{len(first[0])} components cannot be cut into {PARTS} equal parts")
    width = len(first[0]) // PARTS
    start = matrix(pa.array(first, pa.list_(pa.int64())), PARTS * width).reshape(len(first), PARTS, width).swapaxes(0, 1)
    blocks = stored(sorted_blocks(vectors, width), "vector-blocks")
    codebooks = fit_codebooks(blocks, start)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, error = Shard(row, width).encode(codebooks)
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(row["ids"], pa.int64()), "label": pa.array(row["labels"], pa.string()),
                    "code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(error),
                })

    return stored(blocks.mapInArrow(encode, "id long, label string, code binary, error long"), "vector-codes"), codebooks


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, how far it is from the vector, and the total of that over each label."""
    codes, codebooks = compress(read(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
