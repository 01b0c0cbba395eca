"""Add columns computed from whole texts, Arrow batch by Arrow batch, with bounded memory in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 8_000_000


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with at most ``limit`` bytes of text (a longer text stands alone)."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(docs: DataFrame, added: str, compute: Callable[[], Callable[[list], Iterable[pa.Array]]],
                text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the columns of DDL string ``added``.

    ``compute`` runs once per task and returns the function that turns a list of texts (None for null)
    into one Arrow array per added column. An input column named like an added one, in any case, is
    replaced.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for part in text_slices(batch, text):
                columns = [part.column(c) for c in kept] + list(function(part.column(text).to_pylist()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)
