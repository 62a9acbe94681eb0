"""Repeated passages against a count of all windows by plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickvault.llm.substrings import remove_repeats

SCHEMA = "doc_id long, text string, block string, id string"  # further columns with clashing names


def _expected(rows, window):
    words = {r[0]: re.findall("[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    n = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    out = {}
    for key, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if n[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out[key] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def _texts(seed):
    """Made-up texts: shared passages, copies, periodic text, odd white space and letters."""
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(30)] + ["é", " x", "\x1cq", "n" * 500]
    say = lambda n: [rnd.choice(vocab) for _ in range(n)]
    shared = say(12)
    texts = [None, "", " \t\n ", "a", "b " * 40, "b\n" * 23]
    for i in range(60):
        words = say(rnd.randrange(0, 60))
        if i % 3 == 0:
            at = rnd.randrange(len(words) + 1)
            words[at:at] = shared[: rnd.randrange(5, 13)]
        texts.append(rnd.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[20:24]


@pytest.mark.parametrize("hot", [10**9, 3])
@pytest.mark.parametrize("window", [1, 4, 8])
def test_equals_count_of_all_windows(spark, window, hot):
    rows = [(i, t, "x", "y") for i, t in enumerate(_texts(window))]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), window=window, block_bytes=2000,
                         bucket_bytes=3000, hot_strings=hot)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(rows, window)


@pytest.mark.parametrize("hot", [10**9, 3])
def test_repeats_back_to_back_in_one_text_only(spark, hot):
    """Made-up texts; no word of one is in another, so each repeats only within itself."""
    line = " ".join(f"line{i}" for i in range(7))
    long_line = " ".join(f"long{i}" for i in range(31))
    texts = ["same " * 36, "once " * 35, f"{line}\n" * 6, f"{long_line}\n" * 3, " ".join(f"new{i}" for i in range(90))]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), hot_strings=hot)
    want = _expected(rows, 35)
    assert [want[i][1] for i in range(5)] == [36, 0, 42, 93, 0]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
