"""Language-model scores against counts and expectation-maximisation in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickvault.llm.scoring import score_texts

SCHEMA = "doc_id long, text string, train string, score string, block string"


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.split(), None]


def _expected(rows):
    """Counts, base scores, and the score with weights learned from exact held-out estimates."""
    train = [_tokens(t) for i, t, *_ in rows if i % 3]
    words = Counter(w for t in train for w in t)
    pairs = Counter((a, b) for t in train for a, b in zip([None, *t], t))
    n, types = sum(words.values()), len(words)
    held = [(words[a] - 1, pairs[a, b] - 1, words[b] - 1) for t in train for a, b in zip([None, *t], t)]

    def learn(some, prior, strength):
        w = prior
        for _ in range(60):
            seen = [strength * p for p in prior]
            for h, p, c in some:
                pair = w[0] * p / h if p else 0
                if c:
                    seen[0] += pair / (pair + w[1] * c / n)
                    seen[1] += w[1] * c / n / (pair + w[1] * c / n)
                else:
                    seen[2] += 1
            w = [s / sum(seen) for s in seen]
        return w

    overall = learn([x for x in held if x[0]], [1 / 3] * 3, 3)
    weights = {}
    for size in range(20):
        w = learn([x for x in held if x[0].bit_length() == size], overall if size else [0, *overall[1:]], 10)
        weights[size] = [x / sum(w) for x in w]
    out = {}
    for i, t, *_ in rows:
        tokens = _tokens(t)
        score = 0
        for a, b in zip([None, *tokens], tokens):
            w = weights[words[a].bit_length()]
            score += math.log10(w[0] * pairs[a, b] / max(1, words[a]) + w[1] * words[b] / n if words[b] else w[2])
        out[i] = (i % 3 == 0, len(tokens), sum(words[w] > 0 for w in tokens), n,
                  sum(math.log10((words[w] + 0.1) / (n + 0.1 * (types + 1))) for w in tokens), score)
    return out


def test_equals_plain_counts(spark):
    rnd = random.Random(2)
    vocab = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(400)] + ["É", "The"]
    texts = [None, "", " \n", "new words only", *(" ".join(rnd.choices(vocab, k=rnd.randrange(1, 80))) for _ in range(200))]
    rows = [(i, t, "", "", "") for i, t in enumerate(texts)]
    got = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0, block_bytes=3000, bucket_bytes=5000)
    want = _expected(rows)
    found = {r[0]: tuple(r[1:]) for r in got.collect()}
    assert found.keys() == want.keys()
    for i, w in want.items():
        assert found[i][:4] == w[:4]
        assert found[i][4] == pytest.approx(w[4]) and found[i][5] == pytest.approx(w[5], rel=0.01)


def test_beats_single_words_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = score_texts(docs, F.col("doc_id") % 5 != 0).filter("held_out")
    base, score = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "", "", ""), (2, None, "", "", "")], SCHEMA)
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {1: (3, 0, 0), 2: (1, 0, 0)}
    assert all(math.isfinite(r.score) and r.base_score == 0 for r in rows)
    assert score_texts(docs.filter("false"), F.lit(True)).collect() == []
