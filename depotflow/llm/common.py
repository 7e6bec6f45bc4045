"""Small helpers the text operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from depotflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices that keep a Python worker's memory small; give back what is left over at the end."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # workers outlive tasks, and glibc keeps what they free
        trim(0)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same ``key``, one table each, from sorted batches."""
    open_parts: list[pa.RecordBatch] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.run_end_encode(batch.column(key))
        start = 0
        for end, value in zip(ends.run_ends.to_pylist(), ends.values.to_pylist()):
            if open_parts and value != open_key:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            open_key = value
            open_parts.append(batch.slice(start, end - start))
            start = end
    if open_parts:
        yield pa.Table.from_batches(open_parts)
