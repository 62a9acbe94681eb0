"""Nearest vectors against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, id string, score string"


@pytest.mark.parametrize("spread", [1.0, 0.02, 1000.0])
def test_equals_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vectors, "CANDIDATES", 40)
    monkeypatch.setattr(vectors, "QUERIES", 7)
    rnd = random.Random(5)
    rows = [(i, [rnd.gauss(0, spread) for _ in range(6)], "", "") for i in range(300)]
    rows += [(300 + i, rows[i % 4][1], "", "") for i in range(20)]  # ties
    rows += [(400, None, "", ""), (401, [1.0, None], "", ""), (402, [math.nan] * 6, "", ""), (404, [math.inf], "", ""),
             (405, [2.0, 1.0], "", ""), (410, [], "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in docs.select("vec_id", "embedding").collect()
             if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    want = set()
    for q in whole:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = vectors.top_k(docs, F.col("vec_id") % 10 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == want


def test_few_rows(spark):
    docs = spark.createDataFrame([(0, [1.0], "", ""), (1, [1.0], "", "")], SCHEMA)
    assert [tuple(r) for r in vectors.top_k(docs, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 65536)]
    assert vectors.top_k(docs.filter("false"), F.col("vec_id") == 0).collect() == []


def test_later_segments_are_skipped_once_the_best_are_certain():
    rng = np.random.default_rng(1)
    small = rng.integers(-3, 4, (400, 16))
    small[:6, :4] = 250  # made up: six vectors far ahead in their largest components
    index = vectors.ImpactIndex(small, np.arange(400))
    a, b, _ = index.best(small[:2], np.arange(2), 5)
    assert index.n_read == 1 and sorted(b[a == 0]) == [1, 2, 3, 4, 5]
    even = vectors.ImpactIndex(rng.integers(-99, 100, (400, 16)), np.arange(400))
    even.best(even.vectors[:2], np.arange(2), 5)
    assert even.n_read > 1
