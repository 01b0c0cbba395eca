"""Relational database target for the fact: append over JDBC and read back in parallel ranges.

Connection address, table and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import FACT_COLUMNS, FACT_SCHEMA


def append_fact(fact: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append fact rows to ``table``; earlier rows stay and repeats are not removed.

    Each task writes its partition over its own connection; the write only
    ever appends, so rerunning it adds the rows again.
    """
    fact.select(*FACT_COLUMNS).write.jdbc(url, table, mode="append", properties=properties)


def key_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               key: str = "trip_id") -> tuple[int | None, int | None]:
    """Smallest and largest ``key`` in the table, asked of the database itself."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def scan_fact(spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 8,
              key: str = "trip_id", bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a fact table in ``num_partitions`` parallel ranges of ``key``.

    Spark's range split leaves the first and last ranges open, so rows with
    keys outside the given or guessed bounds are still read, each once.
    Wall-clock timestamps are read as ``timestamp_ntz`` and every column is
    cast to the fact's type.
    """
    props = {**properties, "preferTimestampNTZ": "true"}
    lo, hi = bounds or key_bounds(spark, url, table, props, key)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, num_partitions), properties=props)
    by_name = {c.lower(): c for c in df.columns}
    return df.select([F.col(by_name[f.name.lower()]).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
