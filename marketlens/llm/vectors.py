"""Embedding vectors as exact integers, and sums over them that Spark adds up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Integer components must be smaller than this, so that products of two of them stay exact in double precision.
LIMIT = 1 << 25


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *others: str) -> DataFrame:
    """``id``, ``x`` and the columns named in ``others`` as text; ``x`` is ``floor(256 * component)`` for every component.

    Rows whose vector is null or holds a null or non-finite component are dropped.
    """
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    typed = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), *[F.col(c).cast("string").alias(c) for c in others])
    return typed.where(F.col("v").isNotNull() & finite).select("id", F.transform("v", lambda c: F.floor(c * SCALE)).alias("x"), *others)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; ValueError if one has another length or a component that is too large."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (column.value_lengths().to_numpy(zero_copy_only=False) != width).any():
        raise ValueError(f"all vectors must have {width} components, as the first one has")
    if len(values) and max(values.max(), -values.min()) >= LIMIT:
        raise ValueError(f"components must be smaller than {LIMIT // SCALE}")
    return values.reshape(-1, width)


def summed(rows: DataFrame, size: int, partial: Callable[[pa.RecordBatch], np.ndarray], exact: bool = True) -> np.ndarray:
    """The sum over all batches of the arrays of ``size`` numbers that ``partial`` makes of them.

    A task adds up its own batches, so it sends ``size`` rows however many vectors it has. Exact sums are
    Python integers of any length up to 38 digits; others are doubles.
    """
    kind = "decimal(38,0)" if exact else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object if exact else float)
        for batch in batches:
            total = total + partial(batch).ravel()
        used = np.flatnonzero(total)
        values = pa.array([int(v) for v in total[used]], pa.decimal128(38)) if exact else pa.array(total[used])
        yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int64()), "value": values})

    found = rows.mapInArrow(add, f"slot long, value {kind}").groupBy("slot").agg(F.sum("value").cast(kind).alias("value")).collect()
    out = np.zeros(size, object if exact else float)
    for slot, value in found:
        out[slot] = int(value) if exact else value
    return out
