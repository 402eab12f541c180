"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, of which one is not zero."""
    v = F.col(vector)
    infinite = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & ~infinite & F.exists(v, lambda x: x != 0), F.lit(False))


def of_usual_length(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors have as many components as most have."""
    return vectors.where(F.size(vector) == vectors.agg(F.mode(F.size(vector), deterministic=True)).scalar())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, all of one length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
