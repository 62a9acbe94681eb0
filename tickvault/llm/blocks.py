"""Even blocks of documents, so that a task holds a bounded part of a corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of all texts; empty tables have 0."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def block_of(id_col: str, n_blocks: int) -> Column:
    """Block number of a document, by a hash of its id: no source or key is kept together."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_blocks)).cast("int")


def count_for(total: int, each: int) -> int:
    return max(1, math.ceil(total / each))


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The rows of a task in tables of about ``size`` bytes of text; no row is cut, so a longer text stands alone."""
    waiting, held = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size - held, side="right")))
            waiting.append(batch.slice(at, to - at))
            held += int(ends[to - 1]) - before
            at = to
            if held >= size or at < len(batch):
                yield pa.Table.from_batches(waiting)
                waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def in_blocks(rows: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[list[tuple]]:
    """(id, text as bytes) of distinct rows with text, in lists of about ``size`` bytes.

    For a table that takes part whole in every task: each list is small enough
    to be broadcast, however many there are.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    n_blocks = count_for(text_bytes(rows, "text"), size)
    for block in range(n_blocks):
        yield [(r["id"], r["text"].encode()) for r in
               rows.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).collect()]
