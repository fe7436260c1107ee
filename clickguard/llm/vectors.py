"""Vectors as whole numbers, so that distances and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Greater components count as this one, so that sums over thousands of them fit 64 bits.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``rows`` with ``floor(scale * x)`` for each component ``x`` of their vector. Rows whose
    vector is null, or holds a null or non-finite component, are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(
        vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    )
    return rows.where(F.coalesce(finite, F.lit(False))).withColumn(vector, whole)


def components(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All components in a row, and where each vector begins (one more entry: the end)."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
