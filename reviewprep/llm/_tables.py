"""Free column names, and splitting of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, *columns: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` holding about ``max_bytes`` of text in ``columns``, at least a row each."""
    sizes = sum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for column in columns)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def rows_of(table: pa.Table, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a collected table in parts with about a megabyte of text."""
    for batch in table.to_batches():
        yield from slices(batch, column)
