"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared.

    Left out are vectors without an id and those that are null, empty or zero, hold null or non-finite components, or differ in
    length from most others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
             .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    sizes = found.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return found.where(F.size("embedding") == (sizes[0]["size"] if sizes else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def sample_share(rows: int, wanted: int, column: str) -> Column:
    """Condition that keeps about ``wanted`` of ``rows`` rows, the same ones on every run."""
    return F.pmod(F.xxhash64(F.lit(11), column), F.lit(1 << 30)) < int(min(1.0, wanted / max(1, rows)) * (1 << 30))
