"""A random forest for a 0/1 label, whose trees grow side by side from rows coded as bytes.

Rows are dealt into blocks by a hash of their key, and trees into groups. Each group gets one block and grows its trees on
bootstrap samples of it, so all rows are used, and a task holds one block however many rows there are. The driver
gets the finished trees only to share them for scoring.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.binning import Binning, dense, fit_binning, pick
from marketlens.operators.sampling import seeded_hash
from marketlens.session import stored

BINS = 64
#: Shares of ones in leaves are multiples of one over this.
UNIT = 1 << 30
ROWS = {"key": np.dtype("<i8"), "label": np.dtype("<u1"), "weight": np.dtype("<f4"), "codes": np.dtype("<u1")}
#: ``next`` is the place of the left child, which the right one follows; in a leaf it is -1 less its share of ones in units.
TREE = {"feature": np.dtype("<i1"), "code": np.dtype("<u1"), "next": np.dtype("<i4"), "importance": np.dtype("<f8")}


def _purity(size: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones**2 + (size - ones) ** 2) / np.maximum(size, 1e-12)


def grow_tree(codes: np.ndarray, labels: np.ndarray, weight: np.ndarray, binning: Binning, max_depth: int, draw: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow one tree until its leaves are pure, as deep as allowed, or no drawn column divides them.

    ``codes`` has a row for each feature. Every node draws as many columns of the vector as the square root of its length, and
    takes the split that leaves the least Gini impurity. Rows stay in order of their node, so that a number is only read for the
    nodes that drew it, and only codes that some row has are compared.
    """
    numeric = len(binning.cuts)
    column = np.concatenate([np.arange(numeric), numeric + np.cumsum([0, *binning.widths])])
    width, importance = int(column[-1]), np.zeros(column[-1])
    parts = {name: [] for name in ("feature", "code", "next")}
    rows = np.flatnonzero(weight)
    # A complex number holds a row's weight and, if its label is one, the same weight again, so that both are added in one go.
    w, place = weight[rows] * (1 + 1j * labels[rows]), np.arange(len(rows))
    node, nodes, first = np.zeros(len(rows), np.int64), 1, 0
    for depth in range(max_depth + 1):
        held, (size, ones) = np.bincount(node, minlength=nodes), _parts(_sums(node, w, nodes))
        start, whole, base = np.cumsum(held) - held, _purity(size, ones), node * BINS
        gain, feature, code = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        drawn = np.zeros((nodes, width), bool)
        if depth < max_depth:
            drawn[np.arange(nodes)[:, None], draw.integers(width, size=(nodes, math.isqrt(width - 1) + 1))] = True
            drawn[(ones == 0) | (ones == size)] = False
        for f in range(len(codes)):
            mine = drawn[:, column[f] : column[f + 1]]
            if f < numeric:
                some = np.flatnonzero(mine)
                count = held[some]
                here = np.repeat(start[some] - np.cumsum(count) + count, count)
                here += place[: len(here)]
                cell = np.repeat(np.arange(0, len(some) * BINS, BINS), count)
                cell += pick(codes[f], pick(rows, here))
                found = _sums(cell, pick(w, here), len(some) * BINS)
                cell, found = np.flatnonzero(found.real > 0), found.reshape(-1, BINS).cumsum(1).ravel()
            else:
                # Nearly every node draws some level, but few rows have one that their node drew. Code 0 stands for no level; the others are columns.
                some = np.arange(nodes)
                wanted = np.zeros((nodes, BINS), bool)
                wanted[:, 1 : mine.shape[1] + 1] = mine
                cell = base + pick(codes[f], rows)
                here = np.flatnonzero(pick(wanted.ravel(), cell))
                found = _sums(pick(cell, here), pick(w, here), nodes * BINS)
                cell = np.flatnonzero(found.real > 0)
            at, value = some[cell // BINS], cell % BINS
            (n_left, ones_left), n, k = _parts(pick(found, cell)), size[at], ones[at]
            gains = _purity(n_left, ones_left) + _purity(n - n_left, k - ones_left) - whole[at]
            better = np.flatnonzero((n_left > 1e-6 * n) & (n - n_left > 1e-6 * n) & (gains > np.maximum(gain[at], 1e-9 * n)))
            if len(better):
                at, value, gains = at[better], value[better], gains[better]
                begins = np.flatnonzero(np.diff(at, prepend=-1))
                gain[at[begins]] = np.maximum.reduceat(gains, begins)
                # The lowest code of those that gain the most.
                best = np.flatnonzero(gains == gain[at])[::-1]
                feature[at[best]], code[at[best]] = f, value[best]
        split = gain > 0
        np.add.at(importance, column[feature[split]] + np.where(feature[split] < numeric, 0, code[split] - 1), gain[split])
        left = 2 * (np.cumsum(split) - 1)
        leaf = -1 - np.rint(ones / np.maximum(size, 1e-12) * UNIT).astype(np.int64)
        for name, values in (("feature", feature), ("code", code), ("next", np.where(split, first + nodes + left, leaf))):
            parts[name].append(values.astype(TREE[name]))
        moving = np.flatnonzero(pick(split, node))
        on, row = pick(node, moving), pick(rows, moving)
        side = goes_right(pick(codes.ravel(), pick(feature * codes.shape[1], on) + row), pick(code.astype(np.uint8), on), pick(feature >= numeric, on))
        node = pick(left, on) + side
        first, nodes = first + nodes, 2 * int(split.sum())
        if not nodes:
            break
        # Short numbers are sorted by counting.
        order = np.argsort(node.astype(np.uint16) if nodes <= 1 << 16 else node, kind="stable")
        node, rows, w = pick(node, order), pick(row, order), pick(w, pick(moving, order))
    return {name: np.concatenate(found) for name, found in parts.items()} | {"importance": importance / max(importance.sum(), 1e-12)}


def _sums(cell: np.ndarray, values: np.ndarray, cells: int) -> np.ndarray:
    """The complex ``values`` summed by cell."""
    found = np.zeros(cells, complex)
    np.add.at(found, cell, values)
    return found


def _parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights, and weights of ones, from their sums as complex numbers."""
    return values.real.copy(), values.imag.copy()


def goes_right(codes: np.ndarray, code: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Numbers go right above the split's code, levels if they are not the split's."""
    return np.where(level, codes != code, codes > code)


@dataclass(frozen=True)
class ForestTrees:
    """``trees`` on bootstrap samples. Blocks have at least ``block_rows`` rows if there are as many, and less than twice that."""

    trees: int = 300
    max_depth: int = 30
    seed: int = 42
    block_rows: int = 250_000

    def fit(self, train: DataFrame, widths: list[int], key: str = "order_id", label: str = "label_high", weight: str | None = None) -> Forest:
        """Fit on vectors ``features`` that end with one-hot groups of these ``widths``."""
        binning = fit_binning(train, widths, BINS)
        blocks = min(max(train.count() // self.block_rows, 1), self.trees)
        per_block = min(-(-2 * train.sparkSession.sparkContext.defaultParallelism // blocks), self.trees // blocks)
        groups = blocks * per_block
        hashed = seeded_hash(self.seed, key)
        rows = train.select(
            hashed.alias("key"), F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), F.col(label).cast("double").alias("label"),
            (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"), vector_to_array("features").alias("features"))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    found = {name: batch[name].to_numpy() for name in ("key", "label", "weight")} | {"codes": binning.codes(dense(batch["features"]))}
                    block = batch["block"].to_numpy()
                    for b in np.unique(block):
                        packed = {name: pa.array([found[name][block == b].astype(kind).tobytes()], pa.binary()) for name, kind in ROWS.items()}
                        yield pa.RecordBatch.from_pydict({"block": pa.array([b], pa.int32()), **packed})

        def grow(key: tuple, table: pa.Table) -> pa.Table:
            found = {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in ROWS.items()}
            # The trees don't depend on how rows were dealt to tasks.
            order = np.argsort(found["key"], kind="stable")
            codes = np.ascontiguousarray(found["codes"].reshape(len(order), -1)[order].T)
            labels, weights = found["label"][order], found["weight"][order].astype(float)
            trees = []
            for number in range(key[0].as_py(), self.trees, groups):
                draw = np.random.default_rng([self.seed, number])
                trees.append(grow_tree(codes, labels, weights * draw.poisson(1, len(labels)), binning, self.max_depth, draw))
            return pa.table({name: pa.array([t[name].astype(kind).tobytes() for t in trees], pa.binary()) for name, kind in TREE.items()})

        packed = rows.mapInArrow(encode, "block int, " + ", ".join(f"{name} binary" for name in ROWS))
        dealt = packed.withColumn("group", F.explode(F.sequence("block", F.lit(groups - 1), F.lit(blocks)))).drop("block")
        trees = dealt.repartitionByRange(groups, "group").groupBy("group").applyInArrow(grow, ", ".join(f"{name} binary" for name in TREE))
        return Forest(binning, stored(trees, "forest"))


@dataclass
class Forest:
    binning: Binning
    trees: DataFrame

    def save(self, path: str) -> None:
        """Write the trees and cut points to a new folder."""
        values = json.dumps({"cuts": [c.tolist() for c in self.binning.cuts], "widths": self.binning.widths})
        self.trees.sparkSession.createDataFrame([(values,)], "value string").write.text(f"{path}/binning")
        self.trees.write.parquet(f"{path}/trees")

    @classmethod
    def load(cls, path: str) -> Forest:
        """Read what ``save`` wrote."""
        spark = SparkSession.active()
        values = json.loads(spark.read.text(f"{path}/binning").first()["value"])
        return cls(Binning([np.array(c, float) for c in values["cuts"]], values["widths"]), spark.read.parquet(f"{path}/trees"))

    @property
    def importances(self) -> np.ndarray:
        """For each entry of the vector, its share in what the splits of a tree gain, as a mean over the trees."""
        return np.mean([np.frombuffer(r["importance"], TREE["importance"]) for r in self.trees.select("importance").collect()], 0)

    @cached_property
    def shared(self) -> Broadcast:
        found = self.trees.drop("importance").toArrow().to_pylist()
        return self.trees.sparkSession.sparkContext.broadcast(found)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, as MLlib's classifiers do: the mean over all trees of the share of ones in each row's leaf."""
        shared, binning = self.shared, self.binning

        @F.pandas_udf("double")
        def chance(vectors: pd.Series) -> pd.Series:
            return pd.Series(chances(shared.value, binning, np.stack(vectors)) if len(vectors) else [], dtype=float)

        return df.withColumn("_high", chance(vector_to_array("features"))).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_high"), F.col("_high")))).drop("_high")


def chances(trees: list[dict[str, bytes]], binning: Binning, vectors: np.ndarray) -> np.ndarray:
    codes, total = binning.codes(vectors), np.zeros(len(vectors))
    for packed in trees:
        feature, code, following = (np.frombuffer(packed[name], TREE[name]) for name in ("feature", "code", "next"))
        at, rows = np.zeros(len(codes), np.int64), np.arange(len(codes))
        while len(rows := rows[following[at[rows]] >= 0]):
            here = at[rows]
            on = feature[here]
            at[rows] = following[here] + goes_right(codes[rows, on], code[here], on >= len(binning.cuts))
        total += -1 - following[at].astype(np.int64)
    return total / UNIT / max(len(trees), 1)
