"""Reading embedding columns as dense arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a non-empty vector whose components are all finite numbers."""
    broken = F.exists(vector.cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def one_length(df: DataFrame, column: str) -> None:
    """Fail when the vectors of ``column`` differ in length."""
    shortest, longest = df.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if shortest != longest:
        raise ValueError(f"{column} holds vectors of {shortest} to {longest} components")
