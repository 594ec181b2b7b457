"""Helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cadence.session import ship_package


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInArrow``, with this package at hand on the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; a null becomes the empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """A column of a batch, or ``row.text`` for a field of a struct column."""
    name, _, field = column.partition(".")
    return pc.struct_field(batch.column(name), field) if field else batch.column(name)


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text",
            most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, one row at least.

    Python's memory then follows the text in hand, not the number of rows that
    the JVM happens to send at once.
    """
    for batch in batches:
        texts = texts_of(batch, column)
        lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int = 500_000) -> Iterator[pa.Table]:
    """Gather batches that come in order of an integer ``key`` into tables of about ``most`` rows.

    Rows of equal key stay together, so a table is larger only where one key needs it.
    """
    held, count, limit = [], 0, most
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < limit:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if last:
            yield table.slice(0, last)
        held, count = table.slice(last).to_batches(), count - last
        limit = max(most, 2 * count)
    if count:
        yield pa.Table.from_batches(held)


def int_lists(blobs: list[bytes]) -> pa.Array:
    """List column whose items are the little-endian 32-bit integers of each blob."""
    offsets = np.zeros(len(blobs) + 1, dtype=np.int32)
    np.cumsum([len(b) // 4 for b in blobs], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(blobs), dtype="<i4")))


def list_blobs(column: pa.Array) -> list[memoryview]:
    """The little-endian 32-bit integers of each list of a column, as bytes."""
    values = np.ascontiguousarray(np.asarray(column.values, dtype="<i4"))
    view = memoryview(values).cast("B")
    offsets = np.asarray(column.offsets) * 4
    return [view[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
