"""Assign documents to shards by a hierarchical weighted hash tree.

A document descends from region to rack to shard.  At each node every child
makes a weighted hash draw for the document's key, and the best draw wins, so
a child gets rows in proportion to its weight.  Changing a weight moves rows
only into or out of the subtree that holds it.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Leaf = tuple[int, int, int, float]  # region, rack, shard, weight
SLOT_GROUP = 50_000


def shard_tree(n_shards: int, per_rack: int = 2, per_region: int = 4) -> list[Leaf]:
    """Shards of equal weight, filled rack by rack and region by region.

    When the shards so far fill their regions, one more starts a region of its
    own and takes rows only into itself; else it also moves rows within its region.
    """
    return [(i // per_region, i // per_rack, i, 1.0) for i in range(n_shards)]


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    """Exponential draw with the rate ``weight``; the smallest of several wins."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}-{node}"), key), 11)
    return -F.log((bits + F.lit(0.5)) * F.lit(2.0 ** -53)) / F.lit(weight)


def shard_of(key: Column, leaves: list[Leaf]) -> Column:
    """The shard that a key descends to."""
    def descend(part: list[Leaf], level: int) -> Column:
        names = ("region", "rack", "shard")
        children = [(node, list(rows)) for node, rows in groupby(sorted(part), lambda x: x[level])]
        if len(children) == 1:
            best = None
        else:
            draws = [F.struct(_draw(key, names[level], node, sum(x[3] for x in rows)).alias("draw"),
                              F.lit(node).alias("node")) for node, rows in children]
            best = F.array_min(F.array(*draws))["node"]
        if level == 2:
            return F.lit(children[0][0]) if best is None else best
        out = descend(children[-1][1], level + 1)
        for node, rows in children[:-1]:
            out = F.when(best == node, descend(rows, level + 1)).otherwise(out)
        return out

    return descend(leaves, 0)


def assign_shards(docs: DataFrame, leaves: list[Leaf], grown: list[Leaf] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    The shard follows from the id and the tree alone.  ``size`` is the bytes
    of the text plus one; a null text counts as empty.  Slots number each
    shard's rows from 0 without gaps.  ``grown_shard`` is the shard under the
    tree ``grown``, or null.  Repeated rows share a shard and have slots of
    their own; rows with a null id share a shard.  An empty table gives no rows.
    """
    key = F.col(id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        key, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, leaves).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    # Number the rows of small groups side by side, and start each group after those before it.
    n_groups = max(1, docs.count() // SLOT_GROUP)
    rows = rows.withColumn("slot_group", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(n_groups)))
    counts = (docs.select(shard_of(key, leaves).alias("shard"),
                          F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(n_groups)).alias("slot_group"))
              .groupBy("shard", "slot_group").agg(F.count("*").alias("n")))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slot_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot"))
    order = Window.partitionBy("shard", "slot_group").orderBy(id_col, "text_crc32")
    return (rows.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "slot_group"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"),
                    "grown_shard"))
