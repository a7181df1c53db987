"""Conditions and conversions shared by the jobs over vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Whether a vector is there and none of its components is null, NaN or infinite."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled_cells(column: str, scale: int, largest: float) -> Column:
    """Each component x as the integer floor(scale * x); null if one of them lies beyond ``largest``."""
    return F.when(F.forall(column, lambda x: F.abs(x.cast("double")) * scale < largest),
                  F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def as_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Vectors of one length, none null, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)
