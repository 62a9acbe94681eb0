"""Shards: even, stable under growth, and numbered without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from tickvault.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size string"


def test_growth_moves_rows_only_into_the_new_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_GROUP", 700)
    texts = [None, "", "é", "long " * 10_000] + ["t"] * 7996  # made up
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    rows = sharding.assign_shards(docs, sharding.shard_tree(8), sharding.shard_tree(9)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(8000))
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(n - 1000) < 150 for n in Counter(r.shard for r in rows).values()) and len(slots) == 8
    assert abs(sum(r.grown_shard == 8 for r in rows) - 8000 / 9) < 150


def test_a_changed_weight_moves_rows_only_into_its_subtree(spark):
    tree = sharding.shard_tree(8)
    heavier = [(*leaf[:3], 3.0 if leaf[2] == 5 else 1.0) for leaf in tree]
    docs = spark.createDataFrame([(i, "", "", "") for i in range(4000)], SCHEMA)
    rows = sharding.assign_shards(docs, tree, heavier).collect()
    region = {leaf[2]: leaf[0] for leaf in tree}
    assert all(r.shard == r.grown_shard or region[r.grown_shard] == region[5] for r in rows)
    share = sum(r.grown_shard == 5 for r in rows) / 4000
    assert abs(share - 0.3) < 0.04


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a", "", ""), (None, None, "", ""), (3, "a", "", ""), (3, "a", "", "")], SCHEMA)
    rows = sharding.assign_shards(docs, sharding.shard_tree(1)).collect()
    assert sorted(r.slot for r in rows) == [0, 1, 2, 3] and {r.grown_shard for r in rows} == {None}
    assert sharding.assign_shards(docs.filter("false"), sharding.shard_tree(8)).collect() == []
