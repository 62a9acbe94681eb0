"""Token ids against the tokenizers library, and packing against its own rules and bounds."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tickvault.llm import bpe, packing

SCHEMA = "doc_id long, text string, ids string, length int"
# Made-up texts around every kind of boundary.
PARTS = ["it's", "IT'S", "!'s", "'ll", "''re", "a1b22", "x.y,z", "é,è", "É.À", "3é4", "×é÷", "'é", "é's", "ù!!", "...", "!!a", "<|endoftext|>", "a<|startoftext|>b",
         "<|EndOfText|>", "é", "é", "≠", "ÅNGSTRÖM", "İI", "ΣΑΣ", " ", " x", "\x85", "\x1c", "\x00a",
         "日本語", "🙂!", "©.", "¼", "٣4", "don't", "a-b_c", "www.x.com/?q=1&r=2", "﻿", "‍", "n" * 300, "</w>"]


@pytest.fixture(scope="module")
def spec():
    return bpe.tokenizer_json()


def _texts():
    rnd = random.Random(1)
    out = [None, "", " \n", *PARTS]
    for _ in range(400):
        out.append("".join(rnd.choice(PARTS) + rnd.choice(["", "", " ", "\n", "\t "]) for _ in range(12)))
    return out + out[50:60]


def test_ids_and_decoding_equal_the_library(spark, spec):
    texts = _texts()
    plain = Tokenizer.from_str(spec)
    got = bpe.encode_decode(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA), spec)
    assert got.columns == ["doc_id", "ids", "decoded"]
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        ids = plain.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids, t
        assert rows[i].decoded == plain.decode(ids, skip_special_tokens=False), t


@pytest.mark.parametrize("text", ["<|EndOfText|>", "a <|ENDOFTEXT|> b", "x<|StartOfText|>Y"])
def test_special_tokens_in_other_case_are_plain_text(spec, text):
    """Made-up texts, without an exact special token beside them."""
    texts = ["Some Words", text]
    plain = Tokenizer.from_str(spec)
    (_, ids), = bpe.FragmentEncoder(spec).encode(pa.array(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in ids.to_pylist()] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_fill_sequences_without_gaps(spark, spec):
    texts = [*_texts(), "word " * 700]
    plain = Tokenizer.from_str(spec)
    rows = packing.pack_documents(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA),
                                  spec, capacity=100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        want = [(k, lo, len(ids[lo:lo + 100]), zlib.crc32(ids[lo:lo + 100].tobytes()))
                for k, lo in enumerate(range(0, len(ids), 100))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]) == want
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(by_sequence) <= 1.03 * _least_bins(np.array([r.length for r in rows]), 100) + 1


def _least_bins(lengths, capacity):
    """A bound that no packing can beat: items over half a bin can't share one."""
    best = 0
    for small in range(capacity // 2 + 1):
        alone = (lengths > capacity - small).sum()
        half = lengths[(lengths > capacity // 2) & (lengths <= capacity - small)]
        rest = lengths[(lengths >= small) & (lengths <= capacity // 2)].sum()
        best = max(best, alone + len(half) + max(0, -(-(rest - (capacity - half).sum()) // capacity)))
    return best


def test_two_items_replace_the_smallest():
    # greedy: 6 + 3 leaves a gap of 1; 2 + 2 in place of 3 fills the bin
    bins, _ = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert bins[0] == bins[2] == bins[3] != bins[1]


@pytest.mark.parametrize("seed", range(5))
def test_all_items_packed_once(seed):
    lengths = np.random.default_rng(seed).integers(1, 65, 3000)
    bins, offsets = packing.best_two_fit(lengths, 64)
    fill = np.bincount(bins, lengths)
    assert fill.max() <= 64 and len(fill) <= np.ceil(lengths.sum() / 64) * 1.02 + 1
    order = np.lexsort((offsets, bins))
    first = np.append(True, np.diff(bins[order]) > 0)
    assert (offsets[order][first] == 0).all()
    assert (np.diff(offsets[order])[~first[1:]] == lengths[order][:-1][~first[1:]]).all()


def test_empty_tables(spark, spec):
    empty = spark.createDataFrame([], SCHEMA)
    assert bpe.encode_decode(empty, spec).collect() == []
    assert packing.pack_documents(empty, spec).collect() == []
