"""Dense feature vectors as small integer codes, so that trees compare bytes.

A numeric feature becomes the number of cut points below its value. The one-hot columns of a categorical
feature become one code: 0 where all are zero, else 1 plus the place of the column that is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array column of equal lengths as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at ``places``, which are known to exist: not checking them takes half the time."""
    return values.take(places, mode="clip")


@dataclass
class Binning:
    """Cut points of the numeric features, which come first, and the widths of the one-hot groups after them."""

    cuts: list[np.ndarray]
    widths: list[int]

    @property
    def categorical(self) -> np.ndarray:
        return np.arange(len(self.cuts) + len(self.widths)) >= len(self.cuts)

    def codes(self, values: np.ndarray) -> np.ndarray:
        """One byte for each row and feature."""
        out = np.zeros((len(values), len(self.cuts) + len(self.widths)), np.uint8)
        for i, cuts in enumerate(self.cuts):
            out[:, i] = np.searchsorted(cuts, values[:, i], "left")
        at = len(self.cuts)
        for i, width in enumerate(self.widths, len(self.cuts)):
            if width:
                group = values[:, at : at + width]
                out[:, i] = np.where(group.any(1), group.argmax(1) + 1, 0)
            at += width
        return out


def fit_binning(rows: DataFrame, widths: Sequence[int], bins: int = 64, features: str = "features") -> Binning:
    """Cut numeric features at approximate quantiles of ``rows``; ``widths`` are those of the one-hot groups at the end."""
    size = rows.select(F.size(vector_to_array(features))).first()
    numeric = size[0] - sum(widths) if size else 0
    shares = [i / bins for i in range(1, bins)]
    # Each vector is unpacked once, not for every feature.
    values = rows.select(F.slice(vector_to_array(features), 1, numeric).alias("values"))
    found = values.agg(F.lit(0), *[F.percentile_approx(F.col("values")[i], shares, 20 * bins) for i in range(numeric)]).first()
    return Binning([np.unique(np.array(cuts or [], float)) for cuts in found[1:]], list(widths))
