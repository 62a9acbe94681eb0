"""The stages of the corpus pipeline on small tables that the tests build."""

from __future__ import annotations

import random

import corpus_pipeline
from tickvault.llm.components import land

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, kept string"


def test_each_stage_takes_effect(spark):
    # Made-up documents: plain ones, copies, near copies, a shared passage, and rows without words.
    rnd = random.Random(4)
    say = lambda n: " ".join(f"{rnd.choice('bcdfg')}{rnd.choice('aeiou')}{rnd.randrange(10**6)}" for _ in range(n))
    plain = [say(80) for _ in range(30)]
    near, passage = say(150), say(40)
    texts = [*plain, plain[0].upper(), near, near + " more", f"{say(20)} {passage} {say(20)}", f"{say(20)}\n{passage}", None, "", "12 !"]
    rows = [(i, t, "en", "s", len(t or ""), "", None) for i, t in enumerate(texts)]
    docs, sizes = spark.createDataFrame(rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, land(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == [35, 34, 33, 33]
    got = {r.doc_id: r for r in docs.collect()}
    assert 0 not in got and 30 in got and 32 not in got  # the largest id of copies, the smallest of near copies
    assert len(got[33].text.split()) == 40 and len(got[34].text.split()) == 20 and got[34].n_chars == len(got[34].text)
    assert all(got[i].text == plain[i] for i in range(1, 30))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == set(got)


def test_odd_and_empty_tables(spark):
    odd = [(1, None, None, None, None, None, None), (2, "a b", None, None, None, None, None), (2, "a b", None, None, None, None, None)]
    for rows in (odd, []):
        docs = spark.createDataFrame(rows, SCHEMA)
        for _, stage in corpus_pipeline.STAGES:
            docs = land(stage(spark, docs, ""), "stage")
        assert docs.count() == len(rows)
