"""Rank documents for word queries (hybrid term-at-a-time and document-at-a-time).

Documents are indexed in blocks: per block, one posting list for every term
that some query has.  For each query and block, the short lists are summed
first, term at a time, into accumulators.  These then count as one more list
with known bounds beside the long ones, and all are read document at a time, a
range of documents after the other.  A range whose bounds add up to less than
the k-th best score so far is skipped.  All scores are whole numbers, so
nothing depends on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.blocks import in_blocks, portions, texts_of
from tickvault.llm.components import land
from tickvault.llm.words import WordBlock

QUERY_BYTES = 4 << 20  # query text that is broadcast at a time
LONG = 8  # a list is long if it has a document in so many, or more
RANGE = 64  # documents that share one bound
RANGES = 8  # ranges read at a time
# Bytes of terms once A-Z is lower-cased: digits, letters and all of UTF-8 beyond ASCII.
TERM_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def _terms(texts: list[bytes | None]) -> WordBlock:
    return WordBlock([t and t.translate(TERM_BYTES) for t in texts])


class Queries:
    """The terms of some queries: 64-bit codes in order, and numbers and repeats per query."""

    def __init__(self, queries: list[tuple]):
        texts: dict = {}
        for query, text in queries:
            texts.setdefault(query, []).append(text)
        self.ids = list(texts)
        block = _terms([b" ".join(t) for t in texts.values()])
        self.codes, numbers = np.unique(block.codes(), return_inverse=True)
        self.terms = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(block.first, block.first[1:])]


def _index(queries):
    """A row for each block of documents, with the postings of the queries' terms.

    ``ids`` are in order, so that a smaller number always means a smaller id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = queries.value.codes
        for table in portions(batches, "text"):
            table = table.sort_by("id")
            block = _terms(texts_of(table["text"]))
            size = np.diff(block.first)
            words = block.codes()
            number = np.minimum(np.searchsorted(codes, words), max(0, len(codes) - 1))
            found = codes[number] == words if len(codes) else np.zeros(len(words), bool)
            owner = np.repeat(np.arange(len(size)), size)[found]
            pairs, times = np.unique(number[found] * len(size) + owner, return_counts=True)
            term, doc = np.divmod(pairs, len(size))
            present, df = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "ids": _one_list(table["id"].combine_chunks()), "sizes": _one_list(pa.array(size)),
                "terms": _one_list(pa.array(present)), "df": _one_list(pa.array(df)),
                "docs": _one_list(pa.array(doc.astype(np.int32))), "tf": _one_list(pa.array(times))})
    return run


def _one_list(values: pa.Array) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


class _Block:
    """The posting lists of one block, with the score that each document gets for a term."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int):
        size = row["sizes"].astype(np.int64)
        norm = 100 - 75 + 75 * size * n_docs // max(1, n_terms)
        self.n, self.docs = len(size), row["docs"]
        tf = row["tf"].astype(np.int64)
        ends = np.cumsum(row["df"])
        scores = np.repeat(weights[row["terms"]], row["df"]) * (1_000_000_000 * tf // (1000 * tf + 8 * norm[self.docs]))
        is_long = row["df"] * LONG >= self.n
        self.short = {t: (self.docs[b - n:b], scores[b - n:b]) for t, n, b, far in
                      zip(row["terms"].tolist(), row["df"].tolist(), ends.tolist(), is_long.tolist()) if not far}
        self.row_of = np.full(len(weights), -1)
        self.row_of[row["terms"][is_long]] = np.arange(np.count_nonzero(is_long))
        self.long = np.zeros((np.count_nonzero(is_long), self.n), np.int64)
        in_long = np.repeat(is_long, row["df"])
        self.long[np.repeat(self.row_of[row["terms"]], row["df"])[in_long], self.docs[in_long]] = scores[in_long]
        self.starts = np.arange(0, self.n, RANGE)
        self.bounds = np.maximum.reduceat(self.long, self.starts, axis=1)

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best, and their scores; all others score below ``least`` or the k-th."""
        sums = np.zeros(self.n, np.int64)
        far = self.row_of[terms] >= 0
        for term, times in zip(terms[~far].tolist(), repeats[~far].tolist()):
            if term in self.short:
                docs, scores = self.short[term]
                sums[docs] += scores * times
        rows, times = self.row_of[terms[far]], repeats[far]
        bounds = np.maximum.reduceat(sums, self.starts) + times @ self.bounds[rows]
        least = max(1, least, _kth(sums, k))
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(self.starts), RANGES):
            live = np.flatnonzero(bounds[at:at + RANGES] >= least) + at
            if len(live):
                some = (self.starts[live][:, None] + np.arange(RANGE)).reshape(-1)
                some = some[some < self.n]
                score = sums[some] + times @ self.long[np.ix_(rows, some)]
                good = score >= least
                docs, scores = np.append(docs, some[good]), np.append(scores, score[good])
                least = max(least, _kth(scores, k))
        order = np.lexsort((docs, -scores))[:k]
        return docs[order], scores[order]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _search(queries, weights, n_docs: int, n_terms: int, k: int, kind: pa.DataType):
    """The k best documents of each query among all blocks that a task reads."""
    def order(found):
        return -found[0], found[1] is None, found[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.value.ids]
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c].slice(i, 1).flatten() for c in batch.schema.names}
                ids = row.pop("ids")
                block = _Block({c: x.to_numpy(zero_copy_only=False) for c, x in row.items()}, weights.value, n_docs, n_terms)
                for query, (terms, repeats) in enumerate(queries.value.terms):
                    had = best[query]
                    docs, scores = block.best(terms, repeats, k, had[-1][0] if len(had) == k else 0)
                    if len(docs):
                        new = zip(scores.tolist(), ids.take(pa.array(docs)).to_pylist())
                        best[query] = sorted([*had, *new], key=order)[:k]
        rows = [(query, doc, score) for query, had in enumerate(best) for score, doc in had]
        query, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc, kind), pa.array(score, pa.int64())],
                                         names=["query", "doc", "score"])
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text",
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Per query: its id, ``rank`` from 1, the document's id and its ``score``, for the k best documents.

    A document's score is the sum over the query's terms, repeats included, of
    a weight that falls with the number of documents that hold the term, times
    a share that grows with its occurrences and falls with the document's
    length.  Equal scores go by smaller document id; null ids come last.
    Documents that score 0 are left out, so a query may have fewer rows or
    none, as one without terms has.  Only A-Z is lower-cased; a term is a run
    of digits, letters and non-ASCII characters.  Null and empty texts have no
    terms and don't count as documents; repeated rows are further documents.
    Rows of one query id with different texts are one query with all their
    terms.  Queries of more than ``query_bytes`` are answered in several passes.
    """
    spark = docs.sparkSession
    id_type, query_type = docs.schema[id_col].dataType, queries.schema[query_id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = id_type.simpleString()
    out = spark.createDataFrame([], f"query_id {query_type.simpleString()}, rank int, id {kind}, score long")
    for some in in_blocks(queries, query_id_col, query_text_col, query_bytes):
        if not some:
            continue
        terms = Queries(some)
        shared = spark.sparkContext.broadcast(terms)
        index = land(rows.mapInArrow(_index(shared), f"ids array<{kind}>, sizes array<long>, terms array<long>, "
                                                     "df array<long>, docs array<int>, tf array<long>"), "postings")
        n_docs, n_terms = index.select(F.explode("sizes").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
        df = np.zeros(len(terms.codes), np.int64)
        for term, n in (index.select(F.explode(F.arrays_zip("terms", "df")).alias("x")).groupBy("x.terms")
                        .agg(F.sum("x.df")).toLocalIterator()):
            df[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        found = index.mapInArrow(
            _search(shared, spark.sparkContext.broadcast(weights), n_docs, n_terms or 0, k,
                    pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()),
            f"query int, id {kind}, score long")
        place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        names = spark.createDataFrame(list(enumerate(terms.ids)), f"query int, query_id {query_type.simpleString()}")
        found = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        out = out.union(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"))
    return out.toDF(query_id_col, "rank", id_col, "score")
