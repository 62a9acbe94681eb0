"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tickvault.llm import spelling

SCHEMA = "doc_id long, text string, n string, word string"


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _all_pairs(docs, one_in):
    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m.group().lower(), run)
            code = crc32(f"{doc_id}:{run}".encode())
            if one_in and code % one_in == 0:
                at = code % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n[w], len(near[w]), n.get(form[w])


@pytest.mark.parametrize("one_in, filter_bytes", [(7, 1 << 20), (None, 300)])
def test_equals_comparing_all_pairs(spark, monkeypatch, one_in, filter_bytes):
    monkeypatch.setattr(spelling, "COUNTED", 90)
    rnd = random.Random(6)
    words = ["".join(rnd.choice("abÉéß÷") for _ in range(rnd.randrange(1, 9))) for _ in range(300)]  # made up

    def text():
        return "".join(words[min(299, int(rnd.expovariate(0.02)))] + rnd.choice([" ", "-", "7", "Ā", "日"]) for _ in range(40))

    docs = [(i, text(), "", "") for i in range(200)]
    docs += [(300, None, "", ""), (301, "", "", ""), (302, "aaaaaa " * 900 + "aaaaa " * 3, "", ""), (302, docs[0][1], "", "")]
    docs += [(400 + i, "stone " * 60 + "stonf " * 20 + "sronf " * 9 + "srqnfs srqnf " * 4, "", "") for i in range(3)]
    got = spelling.group_variants(spark.createDataFrame(docs, SCHEMA), one_in=one_in, filter_bytes=filter_bytes)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = list(_all_pairs(docs, one_in))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert any(form and form != root for _, form, root, *_ in want)  # a chain


def test_few_words(spark):
    docs = spark.createDataFrame([(1, "words words words", "", ""), (2, "short", "", "")], SCHEMA)
    assert [tuple(r) for r in spelling.group_variants(docs).collect()] == [("words", None, "words", 3, 0, None)]
    assert spelling.group_variants(docs.limit(0)).collect() == []
