"""Size-checked broadcast for lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table sent whole to every executor, in rows and in bytes of
# its values written as text. Code tables hold a few hundred rows; anything
# bigger falls back to a shuffled join.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20


def _fits(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether ``df`` is within both limits; only the sizes of its rows are gathered."""
    sizes = df.select(F.octet_length(F.struct("*").cast("string")).alias("size")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count(F.lit(1)), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Measuring is a cheap action on a lookup table. A larger table is returned
    unmarked, so the join falls back to a shuffled sort-merge join.
    """
    return F.broadcast(df) if _fits(df, max_rows, max_bytes) else df


def key_set(df: DataFrame, key: str, alias: str | None = None,
            max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Distinct non-null values of ``key``, ready for a lookup join.

    Deduplicating keeps a repeated code-table key from multiplying rows. The
    size check measures the table's own keys, an upper bound on the distinct
    ones, with a plain scan and no shuffle.
    """
    name = alias or key
    keys = df.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()
    return F.broadcast(keys) if _fits(df.select(key), max_rows, max_bytes) else keys


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input with fewer partitions than the cluster has task slots.

    A delivered file with a handful of row groups would otherwise feed every
    later stage through a handful of tasks. Large inputs, which already have
    more splits than slots, are returned unchanged, with no shuffle.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
