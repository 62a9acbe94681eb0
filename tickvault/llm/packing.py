"""Pack tokenised documents into training sequences of a fixed length (best-two-fit)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.bpe import FragmentEncoder

GROUP = 50_000  # pieces packed together; each group leaves about one sequence partly filled


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item.

    A bin takes the longest items that fit until none does.  If a gap is left,
    the bin's smallest item gives way to the two unpacked items that fill the
    widened gap best, if they fill it better than it did.
    """
    order = np.argsort(lengths, kind="stable")
    n = np.bincount(lengths, minlength=capacity + 1)
    top = np.cumsum(n)  # the unpacked items of length x are order[top[x] - n[x]:top[x]]
    left = n.copy()
    present = sum(1 << int(x) for x in np.flatnonzero(n))
    size = np.arange(capacity + 1)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(x: int) -> None:
        nonlocal present
        left[x] -= 1
        if not left[x]:
            present ^= 1 << x

    def give(x: int) -> None:
        nonlocal present
        left[x] += 1
        present |= 1 << x

    number = 0
    while present:
        items, gap = [], capacity
        while fit := present & ((2 << gap) - 1):
            items.append(fit.bit_length() - 1)
            take(items[-1])
            gap -= items[-1]
        if gap and len(items) > 1 and present:
            room = gap + items[-1]
            below = np.maximum.accumulate(np.where(left[:room + 1] > 0, size[:room + 1], 0))
            one = np.flatnonzero(left[:room // 2 + 1])
            one = one[(below[room - one] > one) | (left[one] > 1)]
            if len(one):
                two = below[room - one]
                best = int(np.argmax(one + two))
                if one[best] + two[best] > items[-1]:
                    give(items.pop())
                    items += [int(two[best]), int(one[best])]
                    take(items[-2])
                    take(items[-1])
        at = 0
        for x in items:
            top[x] -= 1
            bins[order[top[x]]], offsets[order[top[x]]] = number, at
            at += x
        number += 1
    return bins, offsets


def token_pieces(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Cut each document's tokens, followed by ``end_id``, into pieces of at most ``capacity``.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32``.  Only
    longer documents are cut; a null or empty text is its end token alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder.of(spec)
        for batch in batches:
            at, piece, length, crc = [], [], [], []
            for first, texts in encoder.encode(batch.column(1)):
                for i, ids in enumerate(texts.to_pylist(), first):
                    ids += end
                    for k, lo in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[lo:lo + 4 * capacity]
                        at.append(i)
                        piece.append(k)
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece),
                 pa.array(piece.astype(np.int64) * capacity), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")
            .withColumnRenamed("id", id_col))


def pack(pieces: DataFrame, capacity: int = 2048, n_groups: int = 1, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    Pieces are spread at random over ``n_groups`` groups that are packed side
    by side, so no task sees all of them; choose about one group for 50,000
    pieces.  Offsets have no gaps.  Ties between equal lengths go to any
    piece.  An empty table gives no rows.
    """
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(table: pa.Table) -> pa.Table:
        bins, offsets = best_two_fit(table[length_col].to_numpy(), capacity)
        bins += table["group"][0].as_py() << 32
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(bins)) \
            .append_column("offset", pa.array(offsets))

    group = F.pmod(F.xxhash64(*pieces.columns), F.lit(n_groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes: ``token_pieces`` with ``sequence_id`` and ``offset``."""
    n_groups = max(1, round(docs.count() / GROUP))
    return pack(token_pieces(docs, spec, id_col, text_col, end_id, capacity), capacity, n_groups)
