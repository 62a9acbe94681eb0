"""Formatted conversations read back exactly."""

from __future__ import annotations

import random

from tickvault.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, turns string, start string"
# Made-up turns of template marks and of what looks like escaped ones.
PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<\\s>", "<\\\\/s>", "[\\INST]", "\\", "<", "</s", "$1", "\n", "é🙂", "ok ",
         "%0A", "[", "/", "s>", "INST]", "\ufeff"]


def _said(rnd):
    return rnd.choice([None, "", "".join(rnd.choice(PARTS) for _ in range(rnd.randrange(8)))])


def test_round_trip(spark):
    rnd = random.Random(3)
    rows = [(c, t, rnd.choice(["user", "assistant", "assistant", "system", None, "a\nb<s>%0A"]), _said(rnd), "", "")
            for c in range(150) for t in range(rnd.randrange(1, 7))]
    rows += [(200, t, "assistant", "x" * 50_000, "", "") for t in range(3)]
    shuffled = rnd.sample(rows, len(rows))
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(shuffled, SCHEMA))).collect()}
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        assert [tuple(t) for t in got[c].turns] == turns
        learned = [t for role, t in turns if role == "assistant"]
        assert got[c].loss_text == "".join(learned)
        spans = [got[c].formatted[s.start:s.start + s.length] for s in got[c].loss_spans]
        assert len(spans) == len(learned)
        assert all(a == b for a, b in zip(spans, learned) if not any(p in b for p in "<["))


def test_only_conflicting_text_is_escaped(spark):
    rows = [(1, 0, "user", "a < b [x] \\ c", "", ""), (2, 0, "user", "</s>", "", "")]
    got = {r.conv_id: r.formatted for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "<s>user\na < b [x] \\ c</s>", 2: "<s>user\n<\\/s></s>"}


def test_odd_rows(spark):
    rows = [(None, None, None, None, "", ""), (1, 2, "user", "b", "", ""), (1, 2, "user", "b", "", ""), (1, None, "user", "a", "", "")]
    got = {r.conv_id: r.n_turns for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: 1, 1: 3}
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []


def test_loss_text_comes_from_the_mask(spark):
    from pyspark.sql import functions as F
    rows = [(1, 0, "user", "ask", "", ""), (1, 1, "assistant", "🙂 say </s>", "", "")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert chat.read_back(formatted).first().loss_text == "🙂 say </s>"
    moved = formatted.withColumn("loss_spans", F.transform("loss_spans", lambda s: F.struct(
        (s["start"] + 2).alias("start"), (s["length"] - 2).alias("length"))))
    assert chat.read_back(moved).first().loss_text == "say </s>"
