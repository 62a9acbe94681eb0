"""Find exact copies of documents with a minimal perfect hash over historical digests.

The distinct digests of the history are spread over buckets.  Each bucket's
hash gives every digest a slot of its own; the slot holds the full digest and
the locator (id) of the document that stays.  Digests of new documents are
looked up there and compared byte by byte: members join the historical group,
the others form groups among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickvault.llm.blocks import count_for, texts_of
from tickvault.llm.words import mix
from tickvault.session import fresh_dir

BUCKET_DIGESTS = 50_000


class PerfectHash:
    """Minimal perfect hash of distinct 32-byte digests.

    On each level the digests left over are hashed to twice as many places;
    those alone at their place stay, the others go on to the next level.  The
    slot is the number of taken places before.
    """

    def __init__(self, digests: np.ndarray):
        self.taken: list[np.ndarray] = []
        self.before: list[int] = [0]
        left = digests
        while len(left):
            size = 2 * len(left)
            at = self._places(left, len(self.taken), size)
            alone = np.bincount(at, minlength=size) == 1
            self.taken.append(alone)
            self.before.append(self.before[-1] + int(alone.sum()))
            left = left[~alone[at]]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        parts = digests.view(np.uint64)
        return (mix(parts[:, level % 4] + np.uint64(level) * parts[:, (level + 1) % 4]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; of one that isn't a member, any slot or -1."""
        out = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, taken in enumerate(self.taken):
            at = self._places(digests[left], level, len(taken))
            here = taken[at]
            rank = np.cumsum(taken) - 1
            out[left[here]] = self.before[level] + rank[at[here]]
            left = left[~here]
        return out


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the SHA-256 ``digest`` of each text with A-Z lowered; a null text counts as empty."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256((t or b"").lower()).digest() for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["id", "digest"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, digest binary"))


def _merge(history: pa.Table, new: pa.Table) -> pa.Table:
    """Groups of one bucket: new ones that are members of the history join its groups."""
    columns = ["digest", "keep_id", "group_size"]
    history = history.rename_columns([*columns, "bucket"])
    if not len(history) or not len(new):
        return pa.concat_tables([history.select(columns), new.select(columns)])
    known, asked = (np.frombuffer(b"".join(t["digest"].to_pylist()), np.uint8).reshape(-1, 32) for t in (history, new))
    index = PerfectHash(known)
    row = np.empty(len(known), np.int64)  # the slots: which digest and locator each holds
    row[index.slots(known)] = np.arange(len(known))
    slot = index.slots(asked)
    at = row[slot]
    member = (slot >= 0) & (known[at] == asked).all(axis=1)
    to = at[member]
    sizes = history["group_size"].to_numpy().copy()
    sizes[to] += new["group_size"].to_numpy()[member]
    keep, other = history["keep_id"].to_pylist(), new["keep_id"].to_pylist()
    for i, j in zip(to.tolist(), np.flatnonzero(member).tolist()):
        if keep[i] is None or other[j] is not None and other[j] > keep[i]:
            keep[i] = other[j]
    merged = pa.table([history["digest"], pa.array(keep, history["keep_id"].type), pa.array(sizes)], names=columns)
    return pa.concat_tables([merged, new.select(columns).filter(pa.array(~member))])


def mark_copies(docs: DataFrame, is_history: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same after lowering A-Z; null equals
    empty.  Of equal texts the row with the largest id stays.  ``is_history``
    tells by the id which rows are the indexed history (null: they aren't);
    the result doesn't depend on it.  Of rows repeated with their id, all are
    marked as kept.  Other columns are ignored; an empty table gives no rows.

    Groups are counted before anything is shuffled, so a text that a third of
    all rows share is one row per task.  Needs ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "digests")
    text_digests(docs, id_col, text_col).write.parquet(path)
    rows = spark.read.parquet(path)
    n_buckets = count_for(rows.count(), BUCKET_DIGESTS)
    old = F.coalesce(is_history, F.lit(False))

    def groups(part: DataFrame, digest: str) -> GroupedData:
        return (part.groupBy(digest).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                .withColumn("bucket", F.pmod(F.xxhash64(digest), F.lit(n_buckets))).groupBy("bucket"))

    named = rows.withColumnRenamed("id", id_col).withColumn("old", old).withColumnRenamed(id_col, "id")
    # The names differ, as Spark would read a column that both sides share only once.
    history = named.filter("old").withColumnRenamed("digest", "known_digest")
    merged = groups(history, "known_digest").cogroup(groups(named.filter("not old"), "digest")).applyInArrow(
        _merge, f"digest binary, keep_id {docs.schema[id_col].dataType.simpleString()}, group_size long")
    return rows.join(merged, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def older_half(docs: DataFrame, id_col: str = "doc_id") -> Column:
    """Condition for the rows up to the middle of the range of numeric ids."""
    low, high = docs.agg(F.min(id_col), F.max(id_col)).first()
    return F.col(id_col) <= F.lit(None if low is None else (low + high) // 2)
