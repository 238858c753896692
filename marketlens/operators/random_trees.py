"""Extremely randomised trees for a 0/1 label.

Every node draws a few features and, for each, one split at random between the least and greatest value
that its own rows have; the best of these draws is used. Trees share nothing but the rows, so Spark deals out trees, not
rows: each task has the labelled rows, whose number a parameter bounds, and grows its trees to the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.binning import Binning, dense
from marketlens.operators.sampling import about

COLUMNS = {"feature": np.dtype("<i2"), "cut": np.dtype("<f4"), "left": np.dtype("<i4"), "value": np.dtype("<f4")}


def grouped_values(vectors: np.ndarray, widths: list[int]) -> np.ndarray:
    """Numeric features as they are, and each one-hot group at the end as one number for its level."""
    numeric = vectors.shape[1] - sum(widths)
    levels = Binning([], widths).codes(vectors[:, numeric:])
    return np.hstack([vectors[:, :numeric], levels]).astype(np.float32)


def goes_left(values: np.ndarray, cut: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Numbers go left up to the cut, levels if they are the drawn one."""
    return np.where(level, values == cut, values <= cut)


def grow_tree(values: np.ndarray, labels: np.ndarray, levels: np.ndarray, drawn: int, draw: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow one tree until its leaves are pure or their rows are alike; the right child follows the left one.

    ``levels`` marks columns that hold levels rather than numbers.
    """
    parts = {name: [] for name in COLUMNS}
    rows, node, nodes = np.arange(len(labels)), np.zeros(len(labels), np.int64), 1
    first = 0
    while nodes:
        # Rows are in order of their node, and every node of this depth has some.
        start = np.searchsorted(node, np.arange(nodes))
        size = np.diff(start, append=len(rows))
        x, y = values[rows], labels[rows].astype(np.int64)
        ones = np.add.reduceat(y, start)
        low, high = np.minimum.reduceat(x, start), np.maximum.reduceat(x, start)
        chance = np.where(low < high, draw.random(low.shape), 2)
        picked = np.argsort(chance, 1)[:, :drawn]
        level, a, b = levels[picked], np.take_along_axis(low, picked, 1), np.take_along_axis(high, picked, 1)
        between = np.minimum(a + draw.random(a.shape, np.float32) * (b - a), np.nextafter(b, a))
        member = x[(start + (draw.random(nodes) * size).astype(np.int64))[:, None], picked]
        cut = np.where(level, member, between)
        left = goes_left(np.take_along_axis(x, picked[node], 1), cut[node], level[node])
        n_left, ones_left = np.add.reduceat(left.astype(np.int64), start), np.add.reduceat(left * y[:, None], start)
        n_right, ones_right = size[:, None] - n_left, ones[:, None] - ones_left
        # Least impurity is most of p² + (1 - p)², weighted by rows.
        pure = sum((k**2 + (n - k) ** 2) / np.maximum(n, 1) for n, k in ((n_left, ones_left), (n_right, ones_right)))
        best = np.where((a < b) & (n_left > 0) & (n_right > 0), pure, -1).argmax(1)[:, None]
        take = lambda m: np.take_along_axis(m, best, 1)[:, 0]
        split = (ones > 0) & (ones < size) & (take(a) < take(b))
        children = np.cumsum(split) - 1
        for name, found in (("feature", take(picked)), ("cut", take(cut)), ("left", np.where(split, first + nodes + 2 * children, -1)), ("value", ones / size)):
            parts[name].append(found.astype(COLUMNS[name]))
        moving = split[node]
        side = ~left[np.arange(len(rows)), best[node, 0]]
        rows, node = rows[moving], (2 * children[node] + side)[moving]
        order = np.argsort(node, kind="stable")
        rows, node, first, nodes = rows[order], node[order], first + nodes, 2 * int(split.sum())
    return {name: np.concatenate(found) for name, found in parts.items()}


@dataclass(frozen=True)
class RandomTrees:
    """``trees`` without bootstrap. Each node draws as many features as the square root of the vector's length.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of their key; every task holds them all.
    """

    trees: int = 400
    seed: int = 42
    max_rows: int = 30_000

    def fit(self, train: DataFrame, widths: list[int], key: str = "order_id", label: str = "label_high") -> RandomForest:
        """Fit on vectors ``features`` that end with one-hot groups of these ``widths``."""
        spark = train.sparkSession
        rows = about(train, self.max_rows, key, self.seed).orderBy(key)
        table = rows.select(F.col(label).cast("double").alias("label"), vector_to_array("features").alias("features")).toArrow()
        vectors = dense(table["features"])
        values, labels = grouped_values(vectors, widths), table["label"].to_numpy()
        levels = np.arange(values.shape[1]) >= values.shape[1] - len(widths)
        shared, drawn, seed = spark.sparkContext.broadcast((values, labels)), math.isqrt(vectors.shape[1]), self.seed

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number in (i for batch in batches for i in batch["id"].to_pylist()):
                tree = grow_tree(*shared.value, levels, drawn, np.random.default_rng([seed, number]))
                yield pa.RecordBatch.from_pydict({name: pa.array([found.tobytes()], pa.binary()) for name, found in tree.items()})

        tasks = min(self.trees, 4 * spark.sparkContext.defaultParallelism)
        found = spark.range(self.trees, numPartitions=tasks).mapInArrow(grow, ", ".join(f"{name} binary" for name in COLUMNS)).toArrow().to_pylist() if len(labels) else []
        trees = [{name: np.frombuffer(tree[name], kind) for name, kind in COLUMNS.items()} for tree in found]
        return RandomForest(spark.sparkContext.broadcast(trees), levels, widths)


@dataclass
class RandomForest:
    trees: Broadcast
    levels: np.ndarray
    widths: list[int]

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """The mean over all trees of the share of ones in each row's leaf."""
        values, total = grouped_values(vectors, self.widths), np.zeros(len(vectors))
        for tree in self.trees.value:
            node = np.zeros(len(values), np.int64)
            rows = np.arange(len(values))
            while len(rows := rows[tree["left"][node[rows]] >= 0]):
                at = node[rows]
                on = tree["feature"][at]
                node[rows] = tree["left"][at] + ~goes_left(values[rows, on], tree["cut"][at], self.levels[on])
            total += tree["value"][node]
        return total / max(len(self.trees.value), 1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, as MLlib's classifiers do."""

        @F.pandas_udf("double")
        def chance(vectors: pd.Series) -> pd.Series:
            return pd.Series(self.chances(np.stack(vectors)) if len(vectors) else [], dtype=float)

        return df.withColumn("_high", chance(vector_to_array("features"))).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_high"), F.col("_high")))).drop("_high")
