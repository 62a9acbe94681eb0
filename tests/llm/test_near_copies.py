"""Components of near copies against all pairs of sets in plain Python."""

from __future__ import annotations

import random

import pytest

from tickvault.llm import near_copies

SCHEMA = "doc_id long, text string, node string, band string, component string"


def _sets(rows):
    out = {}
    for i, t, *_ in rows:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()
        out[i] = {tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    return out


def _expected(rows):
    sets = _sets(rows)
    ids, root = sorted(sets), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def _edited(rnd, words, n):
    words = list(words)
    for _ in range(n):
        words[rnd.randrange(len(words))] = f"e{rnd.random()}"
    return words


@pytest.mark.parametrize("cell", [512, 7])
def test_components_of_all_links(spark, monkeypatch, cell):
    monkeypatch.setattr(near_copies, "CELL", cell)
    monkeypatch.setattr(near_copies, "CELLS_ROWS", 200)
    rnd = random.Random(cell)
    say = lambda n: [f"w{rnd.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " ", "a", "A", "a b", "a b c d e", "a b c d e", "A b c d E"]  # made up
    base = say(200)
    texts += [" ".join(_edited(rnd, base, rnd.randrange(8))) for _ in range(80)]  # a hot group at the threshold
    chain = base = say(120)
    for _ in range(15):  # neighbours are linked, the ends aren't
        chain = _edited(rnd, chain, 2)
        texts.append(" ".join(chain))
    texts += [" ".join(say(rnd.randrange(4, 60)) + base[:30]) for _ in range(60)]
    texts += texts[20:30]
    rnd.shuffle(texts)
    rows = [(i * 3, t, "", "", "") for i, t in enumerate(texts)]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", "", "", ""), (4, "a b", "", "", ""), (2, "A B", "", "", ""), (2, "A B", "", "", "")], SCHEMA)
    got = sorted((tuple(r) for r in near_copies.group_near_copies(docs).collect()), key=str)
    assert got == [(2, 1, 2, True), (2, 1, 2, True), (4, 1, 2, False), (None, 1, None, True)]
    assert near_copies.group_near_copies(docs.filter("false")).collect() == []


def test_pages_with_a_common_template(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CELL", 20)
    rows_sent, real = [], near_copies.land
    monkeypatch.setattr(near_copies, "land", lambda frame, purpose: (
        rows_sent.append(out.count()) if purpose == "cells" else None, out)[1] if (out := real(frame, purpose)) else None)
    rnd = random.Random(1)
    say = lambda n: [f"w{rnd.randrange(10 ** 9)}" for _ in range(n)]
    template = say(154)  # made up: pages share 150 of 200 shingles, a similarity of 0.6
    rows = [(i, " ".join(template + say(50)), "", "", "") for i in range(1, 700)]
    # Copies whose changed words leave them linked to one page each, and a stray page with the smallest id.
    rows += [(1000 + i, " ".join(rows[i][1].split()[:-5] + say(5)), "", "", "") for i in range(40)]
    rows += [(0, " ".join(template[:120] + say(50)), "", "", "")]
    got = {r[0]: tuple(r[1:]) for r in near_copies.group_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows)
    assert sum(rows_sent) < 100 * len(rows)  # about two rows a band, not the square of their number


def test_pairs_at_the_threshold_are_found(spark):
    rnd = random.Random(2)
    say = lambda n: [f"w{rnd.randrange(10 ** 9)}" for _ in range(n)]
    rows = []
    for size in (7, 14, 70, 350):
        for _ in range(150):  # of 7 n shingles each, 6 n are shared: 6 / 8 of the union
            words = say(size + 4)
            shared = size * 6 // 7 + 4
            for text in (words, words[:shared] + say(size // 7)):
                rows.append((len(rows), " ".join(text), "", "", ""))
    found = {r.doc_id: r.component_id for r in near_copies.group_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i - i % 2 for i in range(len(rows))}
