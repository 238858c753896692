"""Gradient-boosted trees for a 0/1 label, grown from histograms that tasks add up.

All rounds run in one barrier stage. Each task keeps its rows as bytes and, for every new leaf, sums gradients by feature and code; the
tasks exchange these sums and then all choose the same splits. No task sees another's rows,
and the driver only gets the finished trees. Gradients are fixed-point numbers, so the trees don't depend on how rows are dealt.

Leaves are split best first, by how much a split lowers the loss. Up to a depth that equals growing level by level. With a
limit on leaves, several leaves are tried at a time, and the order of their gains decides which splits stay.

An exchange between tasks takes a second, however small it is, and a tree of depth 6 needs seven. One task counts a million rows
in less time, so a second task is only used for more rows: see ``BoostedTrees.rows_per_task``. If an executor is lost, Spark starts the stage again. Spark offers no barrier stages with dynamic allocation of executors.
"""

from __future__ import annotations

import base64
import heapq
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.binning import Binning, dense, fit_binning
from marketlens.operators.sampling import about, seeded_hash

BINS = 64
#: Gradients are multiples of one over this.
UNIT = 1 << 20
TREE_SCHEMA = "tree int, feature int, code int, left int, value double"


@dataclass(frozen=True)
class BoostedTrees:
    """How to grow the trees.

    ``row_share`` and ``feature_share`` are drawn anew for each tree. ``leaf_penalty`` is the L2 penalty on leaf values. At most about
    ``max_rows`` labelled rows are used for fitting, chosen by a hash of their key.
    """

    rounds: int = 600
    rate: float = 0.05
    max_depth: int = 6
    max_leaves: int | None = None
    leaf_penalty: float = 1.0
    least_weight: float = 1.0
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    max_rows: int = 4_000_000
    rows_per_task: int = 1_000_000

    def fit(self, train: DataFrame, widths: list[int], key: str = "order_id", label: str = "label_high") -> BoostedModel:
        """Fit on vectors ``features`` that end with one-hot groups of these ``widths``."""
        binning = fit_binning(train, widths, BINS)
        train = about(train, self.max_rows, key, self.seed)
        rows = train.select(seeded_hash(self.seed + 1, key).alias("key"), F.col(label).cast("double").alias("label"), vector_to_array("features").alias("features"))
        # A barrier stage needs a free core for each of its tasks.
        tasks = max(min(math.ceil(train.count() / self.rows_per_task), train.sparkSession.sparkContext.defaultParallelism), 1)

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            context = BarrierTaskContext.get()
            parts = [(b["key"].to_numpy(), b["label"].to_numpy(), binning.codes(dense(b["features"]))) for b in batches if len(b)]
            parts = parts or [(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, len(binning.categorical)), np.uint8))]
            trees = _Growth(self, binning, *(np.concatenate(p) for p in zip(*parts, strict=True)), total=_sum_over_tasks(context)).trees()
            for i, tree in enumerate(trees):
                # Every task grows the same trees, so one of them returns them.
                if context.partitionId() == 0:
                    yield pa.RecordBatch.from_pydict({"tree": pa.array(np.full(len(tree["left"]), i, np.int32)), **{c: pa.array(v) for c, v in tree.items()}})

        # Rows are dealt in turn: a stage with more tasks than there are free cores never starts, and no task should wait for one with a common key.
        found = rows.repartition(tasks).mapInArrow(grow, TREE_SCHEMA, barrier=True).toPandas()
        return BoostedModel(binning, [t.drop(columns="tree").to_dict("series") for _, t in found.groupby("tree")], self.max_depth)


def _sum_over_tasks(context: BarrierTaskContext) -> Callable[[np.ndarray], np.ndarray]:
    def total(part: np.ndarray) -> np.ndarray:
        sent = context.allGather(base64.b64encode(zlib.compress(part.astype("<i8").tobytes(), 1)).decode())
        return sum(np.frombuffer(zlib.decompress(base64.b64decode(m)), "<i8") for m in sent).reshape(part.shape)

    return total if len(context.getTaskInfos()) > 1 else lambda part: part


class _Growth:
    """The rows of one task while trees grow; ``total`` adds up an integer array over all tasks."""

    def __init__(self, setup: BoostedTrees, binning: Binning, keys: np.ndarray, labels: np.ndarray, codes: np.ndarray, total: Callable[[np.ndarray], np.ndarray]):
        self.setup, self.total, self.categorical = setup, total, binning.categorical
        self.keys, self.labels, self.codes = keys.view(np.uint64), labels, codes
        # Two features at a time have one code together, so that one pass over the rows counts both.
        self.features = np.ascontiguousarray(np.pad(codes, ((0, 0), (0, codes.shape[1] % 2))).T)
        self.pairs = self.features[::2].astype(np.uint16) * np.uint16(BINS) + self.features[1::2]

    def trees(self) -> Iterator[dict[str, np.ndarray]]:
        """The first tree is a single leaf with the log odds of the label."""
        ones, n = self.total(np.array([int(self.labels.sum()), len(self.labels)]))
        start = math.log((ones + 1) / (n - ones + 1))
        yield {"feature": np.zeros(1, np.int32), "code": np.zeros(1, np.int32), "left": np.full(1, -1, np.int32), "value": np.array([start])}
        score = np.full(len(self.labels), start)
        draw = np.random.default_rng(self.setup.seed)
        for _ in range(self.setup.rounds if n else 0):
            chance = 1 / (1 + np.exp(-score))
            gradient = np.stack([chance - self.labels, chance * (1 - chance)])
            # A random odd factor deals the keys anew for each tree.
            dealt = self.keys * draw.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + self.keys
            used = (dealt >> np.uint64(11)) < self.setup.row_share * (1 << 53)
            tree, leaf = self._tree(np.rint(gradient * UNIT), used, self._features(draw))
            score += tree["value"][leaf]
            yield tree

    def _features(self, draw: np.random.Generator) -> np.ndarray:
        """Which features and levels the next tree may split on."""
        each = draw.random((len(self.categorical), BINS))
        return np.where(self.categorical[:, None], each, each[:, :1]) < self.setup.feature_share

    def _histograms(self, gradient: np.ndarray, rows: np.ndarray, slot: np.ndarray, slots: int) -> np.ndarray:
        """Sums of gradients and of their slopes by slot, feature and code."""
        sums = np.zeros((slots, 2, 2 * len(self.pairs), BINS))
        # A complex number holds a gradient and its slope, so that one addition does for both.
        part, first = np.empty(len(rows), complex), slot * BINS**2
        part.real, part.imag = (g.take(rows) for g in gradient)
        for i, pair in enumerate(self.pairs):
            both = np.zeros((slots, BINS, BINS), complex)
            np.add.at(both.reshape(-1), first + pair.take(rows), part)
            for f, found in ((2 * i, both.sum(2)), (2 * i + 1, both.sum(1))):
                sums[:, 0, f], sums[:, 1, f] = found.real, found.imag
        return self.total(sums[:, :, : self.codes.shape[1]].astype(np.int64))

    def _best_splits(self, sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each leaf: its value, its best split's gain, feature and code, and whether the left side is the lighter one."""
        penalty = self.setup.leaf_penalty
        left = np.where(self.categorical[:, None], sums, sums.cumsum(3)) / UNIT
        whole = sums[:, :, 0].sum(2)[:, :, None, None] / UNIT
        right = whole - left
        worth = lambda side: side[:, 0] ** 2 / np.maximum(side[:, 1] + penalty, 1e-9)
        fits = allowed & (np.minimum(left[:, 1], right[:, 1]) >= self.setup.least_weight)
        gain = np.where(fits, worth(left) + worth(right) - worth(whole), 0).reshape(len(sums), -1)
        best = gain.argmax(1)
        lighter = np.take_along_axis((left[:, 1] < right[:, 1]).reshape(len(sums), -1), best[:, None], 1)[:, 0]
        value = -whole[:, 0, 0, 0] / np.maximum(whole[:, 1, 0, 0] + penalty, 1e-9) * self.setup.rate
        return value, np.take_along_axis(gain, best[:, None], 1)[:, 0], best // BINS, best % BINS, lighter

    def _tree(self, gradient: np.ndarray, used: np.ndarray, allowed: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """A tree, and the leaf of each row. The right child of a split follows the left one."""
        # The rows of each node without children: first those that the tree is grown from, then the others.
        members = {0: (np.flatnonzero(used), np.flatnonzero(~used))}
        sums = {0: self._histograms(gradient, members[0][0], np.zeros(len(members[0][0]), np.int64), 1)[0]}
        value, gain, feature, code, lighter, left, parent, depth = [], [], [], [], [], [-1], [-1], [0]
        new = [0]
        while new:
            for column, found in zip((value, gain, feature, code, lighter), self._best_splits(np.stack([sums[v] for v in new]), allowed), strict=True):
                column.extend(found.tolist())
            chosen = self._best_first(gain, left, depth)
            split = [v for v in chosen if left[v] < 0]
            new = []
            for v in split:
                left[v] = len(left)
                new += [left[v], left[v] + 1]
                left += [-1, -1]
                parent += [v, v]
                depth += [depth[v] + 1] * 2
            if not split:
                break
            for v in split:
                members[left[v]], members[left[v] + 1] = zip(*(self._sides(rows, feature[v], code[v]) for rows in members.pop(v)), strict=True)
            # Only the lighter side of each split is summed; the other side is the rest.
            light = [left[v] + (not lighter[v]) for v in split]
            rows = [members[child][0] for child in light]
            slot = np.repeat(np.arange(len(light)), [len(r) for r in rows])
            for v, child, found in zip(split, light, self._histograms(gradient, np.concatenate(rows), slot, len(light)), strict=True):
                sums[child] = found
                sums[2 * left[v] + 1 - child] = sums.pop(v) - found
        kept = set(chosen)
        leaf = np.arange(len(left))
        for v in range(1, len(left)):
            # Below a split that did not stay, rows belong to the leaf above.
            if parent[v] not in kept or leaf[parent[v]] != parent[v]:
                leaf[v] = leaf[parent[v]]
        tree = {"feature": np.array(feature, np.int32), "code": np.array(code, np.int32), "left": np.array([c if v in kept else -1 for v, c in enumerate(left)], np.int32), "value": np.array(value)}
        of_row = np.empty(len(self.labels), np.int64)
        for v, parts in members.items():
            for rows in parts:
                of_row[rows] = leaf[v]
        return tree, of_row

    def _best_first(self, gain: list[float], left: list[int], depth: list[int]) -> list[int]:
        """The nodes to split, most gain first; children that are not known yet don't compete."""
        chosen, waiting = [], [(-gain[0], 0)]
        while waiting and len(chosen) + 1 < (self.setup.max_leaves or math.inf):
            worst, v = heapq.heappop(waiting)
            if worst < 0 and depth[v] < self.setup.max_depth:
                chosen.append(v)
                for child in (left[v], left[v] + 1) if left[v] >= 0 else ():
                    heapq.heappush(waiting, (-gain[child], child))
        return chosen

    def _sides(self, rows: np.ndarray, feature: int, code: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that go left and right at a split."""
        found = self.features[feature].take(rows)
        right = found != code if self.categorical[feature] else found > code
        return rows.compress(~right), rows.compress(right)


def _children(codes: np.ndarray, rows: np.ndarray, node: np.ndarray, feature: np.ndarray, code: np.ndarray, left: np.ndarray, categorical: np.ndarray) -> np.ndarray:
    """The child that each of ``rows`` goes to: left if its code is the split's (levels) or not above it (numbers)."""
    on, limit = feature.take(node), code.take(node)
    found = codes.ravel().take(rows * codes.shape[1] + on)
    return left.take(node) + np.where(categorical.take(on), found != limit, found > limit)


@dataclass
class BoostedModel:
    binning: Binning
    trees: list[dict[str, np.ndarray]]
    max_depth: int

    def chances(self, values: np.ndarray) -> np.ndarray:
        codes, score = self.binning.codes(values), np.zeros(len(values))
        for tree in self.trees:
            feature, code, left, value = (np.asarray(tree[c]) for c in ("feature", "code", "left", "value"))
            node = np.zeros(len(values), np.int64)
            while len(rows := np.flatnonzero(left[node] >= 0)):
                node[rows] = _children(codes, rows, node[rows], feature, code, left, self.binning.categorical)
            score += value[node]
        return 1 / (1 + np.exp(-score))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, as MLlib's classifiers do."""

        @F.pandas_udf("double")
        def chance(values: pd.Series) -> pd.Series:
            return pd.Series(self.chances(np.stack(values)) if len(values) else [], dtype=float)

        high = chance(vector_to_array("features"))
        return df.withColumn("_high", high).withColumn("probability", array_to_vector(F.array(1 - F.col("_high"), F.col("_high")))).drop("_high")
