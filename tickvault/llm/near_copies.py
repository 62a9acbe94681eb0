"""Find near copies of documents with HyperMinHash signatures.

A document's set is its distinct five-word shingles.  Each of 128 registers
keeps the smallest code of one part of the set, as a count of leading zeros
and ten more bits.  Documents that agree in a band of four registers are
candidates: at a similarity of 0.75, one in 200,000 pairs is missed.  The
share of equal registers, corrected for accidental collisions, estimates the
similarity and drops what is far below the threshold; the rest is confirmed
on the full sets.

Equal sets are one node of the graph.  First each node meets the likeliest of
the smallest nodes of its bands, which joins most near copies.  Then each
band's nodes outside its largest component are compared with all of the band,
in cells of bounded size that return only which components are linked.  Where
many stay outside, as pages with a common template do, nodes meet by their
rarest shingles instead of the band.  So the components are those of all
links, and no pairs within a group are listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.blocks import texts_of
from tickvault.llm.components import components, land
from tickvault.llm.words import WordBlock, mix, sequence_codes

SHINGLE, REGISTERS, ROWS = 5, 128, 4
SHARE, OF = 75, 100  # texts are linked if OF * intersection >= SHARE * union
LEAST_ESTIMATE = SHARE / OF - 5 * (SHARE / OF * (1 - SHARE / OF) / REGISTERS) ** 0.5  # five standard deviations
COLLISION = 0.17 / 1024  # chance that two different minima are stored alike
PORTION = 4 << 20
CELL = 512  # nodes of a band compared with so many others at a time
CELLS_ROWS = 8_000  # rows of cells that are handled together
RARITY_CELLS = 1 << 20  # in which texts are counted to tell rare shingles


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted codes of each text's distinct shingles; a shorter text is one shingle as a whole."""
    block = WordBlock(texts, lower=True)
    codes = block.codes()
    by_size = {n: sequence_codes(codes, n) for n in range(1, SHINGLE + 1)}
    return [np.unique(by_size[SHINGLE][a:b - SHINGLE + 1]) if b - a >= SHINGLE else by_size[b - a][a:a + 1] if b > a
            else codes[:0] for a, b in zip(block.first, block.first[1:])]


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; an empty register copies that of another part, picked by a fixed order."""
    size = np.array([len(s) for s in sets])
    codes = mix(np.concatenate(sets))
    cell = np.repeat(np.arange(len(sets)), size) * REGISTERS + (codes % np.uint64(REGISTERS)).astype(np.int64)
    order = np.lexsort((codes, cell))
    first = order[np.append(True, np.diff(cell[order]) > 0)] if len(order) else order
    mantissa, exponent = np.frexp((codes[first] >> np.uint64(11)).astype(float) + 0.5)
    out = np.zeros(len(sets) * REGISTERS, np.uint16)
    out[cell[first]] = (53 - exponent) * 1024 + ((2 * mantissa - 1) * 1024).astype(np.int64) + 1
    out = out.reshape(-1, REGISTERS)
    bare = np.flatnonzero((out == 0).any(axis=1) & (size > 0))
    own, filled = out[bare], out[bare]
    picks = np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)
    for pick in picks.T:
        if filled.all():
            break
        filled = np.where(filled == 0, own[:, pick], filled)
    out[bare] = filled
    return out


def _signatures(docs: DataFrame, kind: str) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set, ``registers``, and ``bands``: a code for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lo, size = texts_of(batch.column(1)), 0, 0
            for hi, text in enumerate(texts, 1):
                size += len(text or b"")
                if size < PORTION and hi < len(texts):
                    continue
                sets = shingle_sets(texts[lo:hi])
                registers = registers_of(sets)
                bands = registers.view("<u8") + np.arange(REGISTERS // ROWS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([r.tobytes() for r in registers], pa.binary()),
                     pa.array(list(mix(bands).view(np.int64)), pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "digest", "registers", "bands"])
                lo, size = hi, 0

    return docs.mapInArrow(run, f"id {kind}, n_shingles long, digest binary, registers binary, bands array<long>")


def _estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less the accidental ones."""
    equal = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.uint8)
    for i in range(REGISTERS):
        equal += a[..., i] == b[..., i]
    return (equal / REGISTERS - COLLISION) / (1 - COLLISION)


def _registers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _with_estimate(pairs: DataFrame, nodes: DataFrame, kind: str) -> DataFrame:
    """Pairs (a, b) whose estimate isn't far below the threshold, with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimate = _estimate(_registers(batch.column("of_a")), _registers(batch.column("of_b")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(estimate)], names=["a", "b", "estimate"]) \
                .filter(pa.array(estimate >= LEAST_ESTIMATE))

    own = lambda x: nodes.select(F.col("node").alias(x), F.col("registers").alias(f"of_{x}"))
    return (pairs.join(own("a"), "a").join(own("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(run, f"a {kind}, b {kind}, estimate double"))


def _links(pairs: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                a, b = (shingle_sets(texts_of(part.column(c))) for c in ("of_a", "of_b"))
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)])
                union = np.array([len(x) + len(y) for x, y in zip(a, b)]) - shared
                yield part.select(["a", "b"]).filter(pa.array(OF * shared >= SHARE * union))

    own = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"of_{x}"))
    return (pairs.join(own("a"), "a").join(own("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(run, f"a {kind}, b {kind}"))


def _shared(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set of ``one`` with each of ``two``."""
    codes = np.intersect1d(np.concatenate(one), np.concatenate(two))
    out = np.zeros((len(one), len(two)), np.float32)
    for lo in range(0, len(codes), 8192):
        part = codes[lo:lo + 8192]
        held = [np.zeros((len(sets), len(part)), np.float32) for sets in (one, two)]
        for matrix, sets in zip(held, (one, two)):
            for row, own in zip(matrix, sets):
                own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], side="right")]
                at = np.searchsorted(part, own)
                row[at[part[at] == own]] = 1
        out += held[0] @ held[1].T
    return out


def _divided(bands: DataFrame) -> DataFrame:
    """The bands with several components: ``main``, the largest, and how many nodes there are in all and outside it."""
    size = bands.groupBy("band", "component").agg(F.count("*").alias("n"))
    return (size.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                     F.sum("n").alias("n_all"), (F.sum("n") - F.max("n")).alias("n_others"))
            .filter("n_others > 0"))


def _rare_shingles(texts: DataFrame, kind: str) -> DataFrame:
    """``node`` and ``band`` for each of its rarest shingles that another text may have.

    Of n shingles, the rarest n - ceil(0.75 n) + 1 are enough: two texts that
    are similar enough share one of them, given one order for all.  Template
    text is frequent and drops out.  The order is by the number of texts, added
    up in a fixed number of cells; what is alone in its cell is in one text only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, np.int64)
        for part in _parts(batches):
            total += np.bincount(np.concatenate(shingle_sets(texts_of(part.column("text")))).view(np.int64) & (RARITY_CELLS - 1),
                                 minlength=RARITY_CELLS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    found = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    n_texts = np.zeros(RARITY_CELLS, np.int64)
    n_texts[found["cell"].to_numpy()] = found["n"].to_numpy()
    n_texts = texts.sparkSession.sparkContext.broadcast(n_texts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            rare = []
            for codes in shingle_sets(texts_of(part.column("text"))):
                n = n_texts.value[codes.view(np.int64) & (RARITY_CELLS - 1)]
                order = np.lexsort((codes, n))[:len(codes) - -(-SHARE * len(codes) // OF) + 1]
                rare.append(codes[order[n[order] > 1]].view(np.int64))
            size = np.array([len(x) for x in rare], np.int64)
            yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(np.repeat(np.arange(len(size)), size))),
                                              pa.array(np.concatenate(rare))], names=["node", "band"])

    return texts.select("node", "text").mapInArrow(pick, f"node {kind}, band long")


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(lo, rows) for batch in batches for lo in range(0, len(batch), rows))


def _between_components(bands: DataFrame, nodes: DataFrame, kind: str) -> DataFrame:
    """Pairs (a, b) of components that some link between nodes of one band joins."""
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = (bands.join(_divided(bands), "band")
            .select("band", "node", "component", (F.col("component") != F.col("main")).alias("other"),
                    F.ceil(F.col("n_all") / CELL).alias("all_parts"), F.ceil(F.col("n_others") / CELL).alias("other_parts")))
    columns = ["band", "node", "component"]
    cells = land(rows.select(*columns, F.lit(False).alias("asks"), part("all_parts").alias("i"), every("other_parts").alias("j"))
                 .union(rows.filter("other").select(*columns, F.lit(True), every("all_parts"), part("other_parts"))), "cells")
    n = F.lit(max(1, cells.count() // CELLS_ROWS))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("band", "i", "j")])
        keys = np.stack([table[c].to_numpy() for c in ("band", "i", "j")])
        registers, asks = _registers(table["registers"]), table["asks"].to_numpy()
        node, component = (np.array(table[c].to_pylist()) for c in ("node", "component"))
        packed, sizes, sets = table["packed"], table["size"].to_pylist(), {}

        def sets_of(rows: np.ndarray) -> list[np.ndarray]:
            new = {node[i]: i for i in rows if node[i] not in sets}
            texts = [pa.decompress(packed[int(i)].as_buffer(), sizes[i], "zstd", asbytes=True) for i in new.values()]
            sets.update(zip(new, shingle_sets(texts)))
            return [sets[node[i]] for i in rows]

        found = set()
        cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(table)]):
            one, two = (np.flatnonzero(x) + lo for x in (asks[lo:hi], ~asks[lo:hi]))
            if not len(one) or not len(two):
                continue
            likely = _estimate(registers[one][:, None], registers[two][None]) >= LEAST_ESTIMATE
            likely &= component[one][:, None] != component[two]
            x, y = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
            if len(x):
                a, b = sets_of(one[x]), sets_of(two[y])
                shared = _shared(a, b)
                union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - shared
                i, j = np.nonzero((OF * shared >= SHARE * union) & likely[np.ix_(x, y)])
                found.update(zip(component[one[x[i]]].tolist(), component[two[y[j]]].tolist()))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, table["node"].type), "b": pa.array(b, table["node"].type)})

    return (cells.join(nodes, "node").withColumn("batch", F.pmod(F.xxhash64("band", "i", "j"), n)).groupBy("batch")
            .applyInArrow(run, f"a {kind}, b {kind}"))


def _packed(texts: DataFrame, kind: str) -> DataFrame:
    """Texts compressed one by one, with their size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())], names=["node", "size", "packed"])

    return texts.select("node", "text").mapInArrow(run, f"node {kind}, size long, packed binary")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of five-word shingles, A-Z lowered,
    have a similarity of at least 0.75.  ``component_id`` is the smallest id
    reachable over links; that document is kept.  A text of fewer words is one
    shingle as a whole.  Null texts and texts without words have no shingles
    and are linked with nothing.  Rows that share an id are one node.  Null
    ids stay alone.  Other columns are ignored; an empty table gives no rows.
    Needs ``spark.checkpoint.dir``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signatures = land(_signatures(docs, kind), "signatures")
    full = signatures.filter("n_shingles > 0 and id is not null")
    classes = full.groupBy("digest").agg(F.min("id").alias("node"))
    members = land(full.select("id", "digest").join(classes, "digest").select("id", "node").distinct(), "members")
    nodes = full.join(members.filter("id = node").select("node").distinct(), full["id"] == F.col("node"), "semi") \
        .withColumnRenamed("id", "node")

    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    bands = land(bands.join(shared, "band").select("band", "node", "first").distinct(), "bands")
    candidates = bands.select("node").distinct()
    nodes = land(nodes.join(candidates, "node").select("node", "registers"), "registers")
    texts = land(docs.filter("text is not null").withColumnRenamed("id", "node").join(candidates, "node"), "texts")

    # Each node and the likeliest of the first nodes of its bands.
    best = Window.partitionBy("b").orderBy(F.desc("estimate"), "a")
    pairs = _with_estimate(bands.filter("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), nodes, kind)
    pairs = land(pairs.withColumn("place", F.row_number().over(best)).filter("place = 1").select("a", "b"), "pairs")
    labels = components(_links(pairs, texts, kind))

    # What is still apart in a band, on the full sets.
    named = land(_label(bands.select("band", "node"), labels, "node"), "bands")
    apart = named.join(named.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y"), "band")
    few = land(texts.join(apart.select("node").distinct(), "node", "semi"), "texts-apart")
    crowded = _divided(named).filter(F.col("n_others") > CELL).select("band")
    crowd = named.join(crowded, "band", "semi").select("node", "component").distinct()
    rare = _rare_shingles(few.join(crowd, "node", "semi"), kind).join(crowd, "node").select("band", "node", "component")
    meet = land(named.join(crowded, "band", "anti").union(rare.distinct()), "meeting-places")
    joined = components(_between_components(meet, nodes.join(_packed(few, kind), "node"), kind))
    renamed = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
    labels = land(_label(candidates, labels, "node").join(renamed, "component", "left")
                  .select("node", F.coalesce("to", "component").alias("component")), "labels")

    of = _label(members, labels, "node").groupBy("id").agg(F.min("component").alias("component_id"))
    out = signatures.select("id", "n_shingles").join(of, "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))


def _label(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Add ``component``; nodes without a label are their own."""
    names = labels.select(F.col("node").alias(column), "component")
    return rows.join(names, column, "left").withColumn("component", F.coalesce("component", column))
