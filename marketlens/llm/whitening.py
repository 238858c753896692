"""Whitening of embeddings: leading principal components with variance one.

Each distinct vector counts once in the covariance, so copies don't bend it. Spark adds up exact integers: first the
sums of each component, then products of vectors less the rounded-down mean. The driver
sees a matrix as large as a vector is long, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.spectrum import leading_eigenpairs
from marketlens.llm.tables import read
from marketlens.llm.vectors import LIMIT, integer_vectors, matrix, summed
from marketlens.session import stored

COMPONENTS = 4


@dataclass
class Whitening:
    """Fitted on ``n`` distinct integer vectors, whose mean is ``center + rest / n``."""

    n: int
    center: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """The components of each row; NaN for components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            axes = np.where(self.values > 0, self.vectors.T / np.sqrt(self.values), np.nan)
        return (x - self.center - self.rest.astype(float) / self.n) @ axes

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact squared distance of each row from the mean, times ``n`` squared."""
        y, n = x - self.center, self.n
        small = LIMIT * 2 * n * len(self.center) < 2**63
        cross = y @ self.rest.astype(np.int64) if small else y.astype(object) @ self.rest
        squares = (y * y).sum(1).astype(object)
        return list(n * n * squares - 2 * n * cross.astype(object) + int((self.rest**2).sum()))


def _products(y: np.ndarray) -> np.ndarray:
    """``yᵀy``, exactly: doubles add up few enough rows at a time."""
    rows = max(2**53 // max(int(np.abs(y).max(initial=0)) ** 2, 1), 1)
    parts = (y[i : i + rows].astype(float) for i in range(0, len(y), rows))
    return sum(((p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((y.shape[1],) * 2, object))


def fit_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Fit on integer vectors ``x``, each of which counts once."""
    totals = summed(distinct, width + 1, lambda b: np.append(matrix(b["x"], width).sum(0), len(b)))
    sums, n = totals[:-1], int(totals[-1])
    center = (sums // n).astype(np.int64)
    rest = sums - n * center.astype(object)
    products = summed(distinct, width * width, lambda b: _products(matrix(b["x"], width) - center)).reshape(width, width)
    # n² times the covariance in exact integers; the division rounds once.
    covariance = ((n * products - np.outer(rest, rest)) / (n * n)).astype(float)
    values, vectors = leading_eigenpairs(covariance, components)
    trace = float(np.trace(covariance))
    values[values <= 8 * width * np.finfo(float).eps * trace] = 0
    fitted = Whitening(n, center, rest, values, vectors, values / trace if trace else np.full(len(values), np.nan))
    used = np.flatnonzero(values)
    if len(used):
        def moments(batch: pa.RecordBatch) -> np.ndarray:
            w = fitted.whiten(matrix(batch["x"], width))[:, used]
            return np.vstack([w.sum(0), w.T @ w])

        found = summed(distinct, (len(used) + 1) * len(used), moments, exact=False).reshape(-1, len(used)) / n
        fitted.identity_error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(used))).max())
    return fitted


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each vector and leading component.

    Components are numbered from 1 by falling variance. ``deviation`` is ``n²`` times the squared distance of the integer vector from
    the mean of the ``n`` distinct ones, ``explained`` the component's share of all variance, and ``identity_error`` how far
    the covariance of the whitened distinct vectors is from the identity. Rows whose vector is null or has a null or
    non-finite component are dropped; an empty table gives no rows. Null and repeated ids are kept as they
    are. Components without variance have a null ``whitened``. ValueError if lengths differ.
    """
    vectors = integer_vectors(rows, id_col, vector_col)
    first = vectors.select(F.size("x")).first()
    schema = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if first is None or not first[0]:
        return rows.sparkSession.createDataFrame([], schema)
    width = first[0]
    fitted = fit_whitening(stored(vectors.select("x").distinct(), "distinct-vectors"), width, components)
    k = len(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width)
            whitened, each = fitted.whiten(x).ravel(), np.repeat(np.arange(len(x)), k)
            explained = np.tile(fitted.explained, len(x))
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), "n": pa.array(np.full(len(each), fitted.n)),
                "deviation": pa.array(fitted.deviations(x), pa.decimal128(38)).take(pa.array(each)), "whitened": pa.array(whitened, mask=np.isnan(whitened)),
                "explained": pa.array(explained, mask=np.isnan(explained)), "identity_error": pa.array([fitted.identity_error] * len(each), pa.float64()),
            })

    return vectors.mapInArrow(project, schema)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding; a deviation too large for a long is null."""
    found = whiten(read(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")
