"""Encode and decode texts with a byte-pair vocabulary by forced-boundary splitting.

Two neighbouring bytes that occur inside no vocabulary token can't end up in
one token.  Where the tokenizer's word pattern also always ends a word between
them, the place is a certain cut: what stands left and right encodes
independently, and the ids are the concatenation.  White space is such a cut
too.  Fragments repeat far more often than texts do, so each task encodes a
fragment once and looks the rest up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED = 300_000  # fragments that a Python worker remembers
PORTION = 6 << 20  # bytes of text handled at a time


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read once by the driver; default: the word vocabulary in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as its Latin-1 letter, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def pairs_inside(spec: dict) -> np.ndarray:
    """Table [left byte, right byte] -> whether some token holds them side by side, in either case."""
    symbols, suffix = _byte_symbols(), spec["model"].get("end_of_word_suffix") or ""
    inside = np.zeros((256, 256), bool)
    tokens = [[symbols[c] for c in t.removesuffix(suffix)] for t in spec["model"]["vocab"]
              if all(c in symbols for c in t.removesuffix(suffix))]
    tokens += [list(t["content"].encode()) for t in spec["added_tokens"]]
    for t in tokens:
        inside[t[:-1], t[1:]] = True
    low = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)])
    return inside | inside[np.ix_(low, low)]


def certain_cuts(inside: np.ndarray) -> np.ndarray:
    """Table [left byte, right byte] -> whether a cut between them never changes the ids.

    Only ASCII neighbours of different kinds (letter, digit, other) or digits
    qualify, as the word pattern ends a word there; contractions such as 's
    are themselves vocabulary tokens, which keeps their bytes together.
    """
    kind = np.array([0 if not chr(b).isalnum() else 1 if chr(b).isalpha() else 2 for b in range(128)])
    cuts = np.zeros((256, 256), bool)
    cuts[:128, :128] = (kind[:, None] != kind[None, :]) | ((kind[:, None] == 2) & (kind[None, :] == 2))
    return cuts & ~inside


class FragmentEncoder:
    """Encodes texts by their fragments; holds the cache of one Python worker."""

    _own: dict[int, FragmentEncoder] = {}

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parsed = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.inside = pairs_inside(parsed)
        self.cuts = certain_cuts(self.inside).reshape(-1)
        self.signs = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        suffix = parsed["model"].get("end_of_word_suffix")
        self.ends_word = np.array([bool(suffix) and t.endswith(suffix) for t in tokens])
        self.shown = pa.array([(a + t).encode() for a in (" ", "") for t in tokens], pa.binary())
        self.special = [t["content"].encode() for t in parsed["added_tokens"]]
        self.ids: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, spec: str) -> FragmentEncoder:
        key = hash(spec)
        if key not in cls._own:
            cls._own[key] = cls(spec)
        return cls._own[key]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All fragments in order, and the number of the first one of each text (and of the end)."""
        edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = bytes(texts.buffers()[2] or b"")[edges[0]:edges[-1]]
        edges = edges - edges[0]
        low = data.lower()
        if not any(t in data or t in low for t in self.special):
            data = low  # as the normaliser does; special tokens are told by their case
        buf = np.frombuffer(data, np.uint8)
        space = (buf == 32) | ((buf >= 9) & (buf <= 13))
        pair = buf.astype(np.uint16)
        pair[1:] |= pair[:-1] << 8
        begin = self.cuts[pair]
        begin[1:] |= space[:-1]
        self._cut_latin(buf, begin)
        begin[edges[:-1][edges[:-1] < len(buf)]] = True
        begin &= ~space
        offsets = np.append(np.flatnonzero(begin[~space]), len(buf) - np.count_nonzero(space)).astype(np.int32)
        fragments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                          [None, pa.py_buffer(offsets), pa.py_buffer(buf[~space])])
        return fragments, np.searchsorted(np.flatnonzero(begin), edges)

    def _cut_latin(self, buf: np.ndarray, begin: np.ndarray) -> None:
        """Letters from U+00C0 to U+00FF (all but two signs) also end where a digit or sign begins."""
        at = np.flatnonzero(buf[:-1] == 0xC3)
        at = at[(buf[at + 1] != 0x97) & (buf[at + 1] != 0xB7)]
        before = at[at > 0]
        begin[before] |= self.signs[buf[before - 1]] & ~self.inside[buf[before - 1], 0xC3]
        after = at[at + 2 < len(buf)]
        begin[after + 2] |= self.signs[buf[after + 2]] & ~self.inside[buf[after + 1], buf[after + 2]]

    def look_up(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of distinct fragments, from the cache or, all new ones together, from the tokenizer."""
        if len(self.ids) > CACHED:
            self.ids.clear()
        found = list(map(self.ids.get, fragments))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            self._learn([fragments[i] for i in new])
            for i in new:
                found[i] = self.ids[fragments[i]]
        return found

    def _learn(self, fragments: list[bytes]) -> None:
        unseen = [(f, f.decode()) for f in fragments]
        words = [f for f in unseen if f[1].isalpha()]
        ids = self._ids(" ".join([f[1] for f in words]))
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) == len(words):  # else some letter is more than one word to the tokenizer
            data, at = ids.tobytes(), 0
            for (f, _), end in zip(words, ends.tolist()):
                self.ids[f] = data[at:end]
                at = end
        rest = [f for f in unseen if f[0] not in self.ids]
        found = self.tokenizer.encode_batch_fast([f[1] for f in rest], add_special_tokens=False)
        self.ids.update((f, np.array(e.ids, "<u4").tobytes()) for (f, _), e in zip(rest, found))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Portions of the texts: the number of the first, and the ids of each.

        Ids are binary, as little-endian unsigned 32-bit integers.
        """
        texts = pa.compute.fill_null(texts.cast(pa.binary()), b"")
        sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.searchsorted(sizes, np.arange(PORTION, sizes[-1] if len(sizes) else 0, PORTION)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
            if hi > lo:
                fragments, first = self.split(texts.slice(lo, hi - lo))
                coded = fragments.dictionary_encode()
                ids = pa.array(self.look_up(_values(coded.dictionary)), pa.binary()).take(coded.indices)
                yield lo, _regroup(ids, first)
        pa.default_memory_pool().release_unused()  # the worker lives on

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens joined by single spaces, as the library shows a vocabulary without a decoder."""
        edges = np.frombuffer(ids.buffers()[1], np.int32)[:len(ids) + 1] // 4
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4")[:edges[-1]].copy()
        tokens[edges[:-1][np.diff(edges) > 0]] += len(self.ends_word)  # no space before the first
        return _regroup(self.shown.take(pa.array(tokens)), edges).cast(pa.string())


def _values(column: pa.Array) -> list[bytes]:
    """The values of a binary array without nulls; several times as fast as ``to_pylist``."""
    edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].tolist()
    data = bytes(column.buffers()[2] or b"")
    return [data[a:b] for a, b in zip(edges, edges[1:])]


def _regroup(parts: pa.Array, first: np.ndarray) -> pa.Array:
    """Join neighbouring binary values: ``first`` has the number of the first part of each, and the end."""
    offsets = np.frombuffer(parts.buffers()[1], np.int32)[first] if len(parts) else np.zeros(len(first), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1,
                                 [None, pa.py_buffer(offsets), parts.buffers()[2] or pa.py_buffer(b"")])


def encode_decode(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.

    Both equal what the tokenizers library gives for the whole text without
    added special tokens, truncation or padding, and for decoding those ids
    with special tokens kept.  A null or empty text has no ids and an empty
    decoded text; repeated rows are encoded alike; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder.of(spec)
        for batch in batches:
            for lo, ids in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(ids)), ids, encoder.decode(ids)],
                                                 names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)
