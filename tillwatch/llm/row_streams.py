"""Rows of sorted partitions as Python tuples, in and out of Arrow batches.

For work that must see rows in order, one group after the other, without
holding a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: A batch is sent on at this many rows or characters of text.
MOST_ROWS, MOST_CHARS = 4096, 1 << 23


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Every row of the batches."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def packed(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows``, cut so that neither many nor long rows fill the memory."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= MOST_ROWS or chars >= MOST_CHARS:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
