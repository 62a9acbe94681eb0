"""Groups of equal texts against plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickvault.llm.copies import PerfectHash, mark_copies, older_half

SCHEMA = "doc_id long, text string, digest string, bucket string, keep_id string"
TEXTS = [None, "", "a", "A", "É", "é", "a ", "x" * 100_000, "X" * 100_000, "b", "b", "b", "ß", "SS", None, "B"]  # made up


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("history", ["older", "none", "all", "odd"])
def test_groups(spark, history):
    rows = [(i * 7, t, None, "", "") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = {"older": older_half(docs), "none": F.lit(False), "all": F.lit(True), "odd": F.col("doc_id") % 2 == 1}[history]
    groups = {}
    for r in rows:
        groups.setdefault(_lower(r[1]), []).append(r[0])
    want = {(r[0], max(g := groups[_lower(r[1])]), len(g), r[0] == max(g),
             hashlib.sha256(_lower(r[1]).encode()).hexdigest()) for r in rows}
    got = mark_copies(docs, known).collect()
    kept = mark_copies(docs, known).filter("kept").select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted(max(g) for g in groups.values())
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a", "", "", ""), (1, "a", "", "", ""), (1, "a", "", "", "")], SCHEMA)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(docs, older_half(docs)).collect()}
    assert got == {(None, 1, 3, False), (1, 1, 3, True)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_copies(docs, older_half(docs)).collect() == []


def test_slots_are_minimal_and_perfect():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), dtype=np.uint8)
    assert sorted(PerfectHash(digests).slots(digests)) == list(range(5000))
