"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tickvault.llm import blocks, lexical

SCHEMA = "doc_id long, text string, score string, rank string"


def _terms(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def _score_all(docs, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for query, text in queries.items():
        found = []
        for doc, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t])
            if score > 0:
                found.append((-score, doc))
        out |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("size", [8 << 20, 3000])
def test_equals_scoring_every_document(spark, monkeypatch, size):
    monkeypatch.setattr(lexical, "portions", lambda batches, column: blocks.portions(batches, column, size))
    rnd = random.Random(4)
    words = [f"W{i}" for i in range(60)] + ["é", "日本", "x1"]

    def text(n):  # made up; small numbers are frequent words
        return " ".join(words[min(int(rnd.expovariate(0.08)), 62)] + rnd.choice(["", ",", "\x7f", "_"]) for _ in range(n))

    docs = [(i * 7 % 1000, text(rnd.randrange(1, 40)), "", "") for i in range(900)]
    docs += [(2000 + i, docs[5][1], "", "") for i in range(30)]  # ties
    docs += [(3000, None, "", ""), (3001, "", "", ""), (3002, "...", "", ""), (3003, text(5000), "", "")]
    items = {i: text(rnd.randrange(1, 25)) for i in range(20)} | {30: "w0 W0 w0", 31: "unheard of", 32: "", 33: docs[5][1]}
    rows = [*items.items(), (34, None), (33, items[33])]  # a repeated row counts once
    got = lexical.rank_documents(spark.createDataFrame(docs, SCHEMA).repartition(3),
                                 spark.createDataFrame(rows, "item_id long, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == _score_all(docs, items, 7)


def test_several_passes_and_odd_rows(spark):
    docs = spark.createDataFrame([(3, "b a", "", ""), (1, "a b", "", ""), (None, "a b", "", ""), (4, "c", "", "")], SCHEMA)
    queries = spark.createDataFrame([(i, "a") for i in range(40)] + [(None, "c")], "item_id long, text string")
    got = lexical.rank_documents(docs, queries, query_bytes=9).collect()
    assert {(r.item_id, r["rank"], r.doc_id) for r in got} == {
        (i, n, d) for i in range(40) for n, d in ((1, 1), (2, 3), (3, None))} | {(None, 1, 4)}
    assert lexical.rank_documents(docs.limit(0), queries).collect() == []
    assert lexical.rank_documents(docs, queries.limit(0)).collect() == []
