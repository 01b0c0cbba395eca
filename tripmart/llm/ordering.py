"""Running totals over a whole table in a global order, without putting the table in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new name: column`` of ``totals``, the sum of the bigint column up to and including each row.

    The table is range-partitioned by ``order`` and summed within partitions; then each partition adds
    what the ones before it hold. Rows equal in ``order`` follow each other in any order, so give enough
    columns to tell rows apart: they also let a frequent value spread over several partitions. The
    result is checkpointed, since later steps must see the same partitions.
    """
    names = list(totals)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    schema = T.StructType(sorted_rows.schema.fields + [T.StructField(n, T.LongType()) for n in names])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = dict.fromkeys(names, 0)
        for batch in batches:
            columns = list(batch.columns)
            for name in names:
                summed = before[name] + np.cumsum(batch.column(totals[name]).to_numpy(zero_copy_only=False))
                before[name] = int(summed[-1]) if len(summed) else before[name]
                columns.append(pa.array(summed, pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    local = sorted_rows.mapInArrow(add, schema).checkpoint()
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy("_part").agg(*[F.max(n).alias(f"_{n}") for n in names])
               .select("_part", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in names]))
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in names])
