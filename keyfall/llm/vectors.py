"""Vectors of a table as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_length(vectors: DataFrame, id_col: str, vector_col: str) -> int:
    """Components of the vector with the smallest id; 0 if there is none."""
    sizes = vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull())
    return sizes.agg(F.min(F.struct(F.col(id_col), F.size(vector_col).alias("size")))["size"]).first()[0] or 0


def usable(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and components, in double precision, of the vectors of ``length`` finite components."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == length)
    parts = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = parts.to_numpy(zero_copy_only=False).reshape(len(rows), length)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], values[finite]
