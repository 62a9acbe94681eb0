"""Benchmark passages against a plain scan of all places."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tickvault.llm.benchmarks import find_benchmark_passages
from tickvault.llm.fm_index import FMIndex, suffix_array

SCHEMA = "doc_id long, text string, items string, n_words string"


def _words(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def _scan(docs, items, window):
    """Covered words and matching items of each document, by trying every place."""
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    for doc_id, text, *_ in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (key := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[key]
        yield doc_id, len(words), sorted(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("item_bytes", [1 << 20, 60])
def test_equals_a_plain_scan(spark, item_bytes):
    rnd = random.Random(3)
    letters = ["a", "b", "É", "c9", "Ab", "日本"]  # made up; few words, so that windows repeat and overlap

    def text(n):
        return "".join(rnd.choice(letters) + rnd.choice([" ", ", ", "\n", "-", "\x7f", " (x) "]) for _ in range(n))

    items = [(i, text(rnd.randrange(1, 14))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "!?"), (None, "b b b b b"), (3, items[3][1]), (20, items[3][1])]
    docs = [(i, text(rnd.randrange(60)), "", "") for i in range(150)]
    docs += [(200, None, "", ""), (201, "", "", ""), (202, items[0][1], "", ""), (202, items[0][1], "", ""),
             (203, text(4000), "", ""), (204, items[1][1].upper(), "", ""), (205, "a b " * 900, "", ""), (None, "c9 c9", "", "")]
    got = find_benchmark_passages(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"),
                                  window=5, item_bytes=item_bytes)
    assert got.columns == ["doc_id", "n_words", "spans", "items"]
    rows = []
    for r in got.collect():
        assert all(a["end"] < b["begin"] for a, b in zip(r.spans, r.spans[1:]))  # merged
        rows.append((r.doc_id, r.n_words, [i for s in r.spans for i in range(s["begin"], s["end"])], r["items"]))
    want = list(_scan(docs, items, 5))
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert any(hit for _, _, hit, _ in want) and not all(hit for _, _, hit, _ in want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    row = find_benchmark_passages(docs, items.limit(0)).first()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])


def test_index_finds_and_locates_everything():
    rnd = np.random.default_rng(2)
    for size in (1, 2, 63, 64, 65, 700):
        symbols = rnd.integers(0, 4, size)
        symbols[-1] = 0
        text = [(0, i) if s == 0 else (1, s) for i, s in enumerate(symbols.tolist())]  # separators differ, by place
        assert suffix_array(symbols).tolist() == sorted(range(size), key=lambda i: text[i:])
        index = FMIndex(symbols)
        patterns = rnd.integers(1, 5, (60, 3))
        for pattern, low, high in zip(patterns.tolist(), *index.search(patterns)):
            want = [i for i in range(size - 2) if symbols[i:i + 3].tolist() == pattern]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == want
