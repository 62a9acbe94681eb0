"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers.  In each block of candidates, a posting is one
component of one vector, and segments hold the postings of similar size,
largest first.  Scores grow segment by segment; what the remaining segments
can still add to a vector is bounded by the norms of the query and of the
vector's rest.  A search stops once every vector that could still be among
the best is known, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.blocks import count_for

CANDIDATES, QUERIES, AT_ONCE = 4096, 16384, 256
CUTS = (0.4, 0.2, 0.1, 0.0)  # smallest component of each segment, as a share of the largest


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the components as floor(scale * x); null and non-finite vectors are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


class ImpactIndex:
    """The postings of a block of vectors, in segments of falling impact, built once for all queries.

    A segment holds the components of one quantised size class, the others
    being 0, and ``rest`` how much of each vector the later segments hold.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        v = vectors.astype(float)
        size = np.abs(v)
        least = np.array(CUTS) * size.max(initial=0)
        impact = (size[..., None] < least).sum(axis=-1)  # 0 is the highest class
        self.segments = [np.where(impact == i, v, 0).T.copy() for i in range(len(CUTS))]
        self.rest = [np.sqrt((np.where(impact > i, v, 0) ** 2).sum(axis=1)) for i in range(len(CUTS))]
        self.length = np.sqrt((v * v).sum(axis=1))
        self.n_read = 0

    def best(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of queries, rows of vectors and scores of each query's ``k`` best, ties to smaller ids."""
        q, ids = queries.astype(float), self.ids
        length = np.sqrt((q * q).sum(axis=1))[:, None]
        scores = np.where(query_ids[:, None] == ids, -np.inf, 0.0)
        slack = 1e-12 * length * self.length + 1e-6  # for rounding
        for segment, rest in zip(self.segments, self.rest):
            scores += q @ segment
            self.n_read += 1
            more = length * rest + slack
            # the k-th best score that is certain
            least = np.partition(scores - more, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
            possible = (scores + more >= least[:, None]) & (scores > -np.inf)
            if possible.sum() <= 4 * k * len(q):
                break
        a, b = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", queries[a], self.vectors[b])
        order = np.lexsort((ids[b], -exact, a))
        a, b, exact = a[order], b[order], exact[order]
        first = np.searchsorted(a, np.arange(len(q)))
        best = np.arange(len(a)) - first[a] < k
        return a[best], b[best], exact[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors.

    Columns: ``query_id``, ``rank`` from 1, the vector's id, ``score``.  Ties
    go to smaller ids; with fewer other vectors all are returned.  Components
    become floor(scale * x); shorter vectors count as ending in zeros.  Null
    vectors and those with null or non-finite components take no part.
    Repeated rows are candidates of their own, but never for a query of their
    id.  An empty table gives no rows.

    Queries meet candidates block by block: no task holds more than one block
    of either, whatever the size of the table.
    """
    vectors = vectors.filter(F.col(id_col).isNotNull())
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    asked = whole_vectors(vectors.filter(is_query), id_col, vector_col, scale)
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    n_rows, n_columns = count_for(n, CANDIDATES), count_for(asked.count(), QUERIES)
    spread = lambda m: F.pmod(F.xxhash64("id"), F.lit(m)).cast("int")
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(found):
            q, v = _matrix(asked["v"], width), _matrix(found["v"], width)
            query_ids, index = asked["id"].to_numpy(), ImpactIndex(v, found["id"].to_numpy())
            for lo in range(0, len(q), AT_ONCE):
                a, b, score = index.best(q[lo:lo + AT_ONCE], query_ids[lo:lo + AT_ONCE], k)
                out.append((query_ids[lo + a], index.ids[b], score))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in parts], names=["query_id", "id", "score"])

    cells = (asked.withColumn("column", spread(n_columns)).withColumn("row", every(n_rows)).groupBy("row", "column")
             .cogroup(rows.withColumn("row", spread(n_rows)).withColumn("column", every(n_columns))
                      .groupBy("row", "column")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (cells.applyInArrow(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
