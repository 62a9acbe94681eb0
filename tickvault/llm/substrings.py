"""Remove passages that repeat anywhere in a corpus (super-k-mer partitioning).

A window is ``window`` consecutive words of one document.  Its minimiser is
the smallest code among the short word sequences inside it.  Consecutive
windows that share a minimiser travel as one packed string to the bucket of
that minimiser, so equal windows always meet in one bucket, where sorting
counts them; equal codes are confirmed on the bytes.  The answers go back to
the blocks of documents as one bit per window.

Before that, the places of the minimisers are counted over all documents.  A
packed string whose minimiser has only one place can't hold a repeated window
and stays at home; a passage that repeats back to back gives one string whose
minimiser has several.  Where very many strings share a minimiser (near copies
of one text), windows travel one by one, spread by the code of the whole
window, so that no bucket grows with them.  Equal strings of a block travel
once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.blocks import BLOCK_BYTES, block_of, count_for, text_bytes, texts_of
from tickvault.llm.words import WordBlock, mix, sequence_codes, sliding_min

MINIMISER_WORDS = 5
BUCKET_BYTES = 16 << 20
HOT_STRINGS = 200_000  # packed strings of one minimiser beyond which its windows are spread
ALONE, SHARED, FREQUENT = 0, 1, 2


def _by_bucket(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that gets some of the keys, with their places in order."""
    if len(keys):
        bucket = (keys % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            yield int(bucket[part[0]]), part


class _Windows:
    """The windows of a block of texts: first words, minimisers, and where a run of one minimiser begins."""

    def __init__(self, block: WordBlock, window: int):
        self.block, self.window = block, window
        self.words = np.flatnonzero(block.sequence_ok(window))
        self.codes = block.codes()
        short = min(MINIMISER_WORDS, window)
        least = sequence_codes(self.codes, short)
        self.least = sliding_min(least, window - short + 1)[self.words] if len(self.words) else least[:0]
        self.new = np.ones(len(self.least), bool)
        self.new[1:] = (self.least[1:] != self.least[:-1]) | (np.diff(self.words) != 1)
        text_start = np.zeros(len(block) + 1, bool)
        text_start[block.first] = True
        self.new |= text_start[self.words]
        self.minimisers, self.n_runs = np.unique(self.least[self.new], return_counts=True)

    def counts(self) -> np.ndarray:
        """Packed strings of each minimiser; at least 2 if its short word sequence has several places."""
        if not len(self.minimisers):
            return self.n_runs
        short = min(MINIMISER_WORDS, self.window)
        places = sequence_codes(self.codes, short)[self.block.sequence_ok(short)]
        of = np.minimum(np.searchsorted(self.minimisers, places), len(self.minimisers) - 1)
        n_places = np.bincount(of[self.minimisers[of] == places], minlength=len(self.minimisers))
        return np.maximum(self.n_runs, np.minimum(n_places, 2))


class _Packed:
    """The windows that may repeat, cut into packed strings.

    ``words`` are the first words of these windows; ``string_of`` and ``at``
    give the packed string that holds each and its place there; ``strings``
    are the distinct packed strings, ``copies`` their numbers (2 for more) and
    ``keys`` the codes that choose their buckets.
    """

    def __init__(self, windows: _Windows, states: np.ndarray):
        block, window = windows.block, windows.window
        state = states[np.searchsorted(windows.minimisers, windows.least)]
        some = state != ALONE
        self.words, least, new, often = (x[some] for x in (windows.words, windows.least, windows.new,
                                                           state == FREQUENT))
        if often.any():
            new |= often
            least = np.where(often, sequence_codes(windows.codes, window)[self.words], least)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(new))[:len(heads)] - 1
        begin = block.starts[self.words[heads]].tolist()
        end = block.ends[self.words[tails] + window - 1].tolist()
        seen: dict[bytes, int] = {}
        data = block.data
        of = np.fromiter((seen.setdefault(data[a:b], len(seen)) for a, b in zip(begin, end)),
                         np.int64, len(begin))
        self.strings = list(seen)
        self.copies = np.minimum(np.bincount(of, minlength=len(seen)), 2).astype(np.uint8)
        self.keys = np.empty(len(seen), np.uint64)
        self.keys[of] = mix(least[heads])
        run = np.cumsum(new) - 1
        self.string_of = of[run]
        self.at = np.arange(len(new)) - heads[run]


def repeated_windows(lines: bytes, copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the packed strings occur more than once among all; and the string of each."""
    block = WordBlock.of_lines(lines)
    windows = np.flatnonzero(block.sequence_ok(window))
    string_of = np.repeat(np.arange(len(copies)), np.diff(block.first) - window + 1)
    codes = sequence_codes(block.codes(), window)[windows]
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    one, next_one = order[:-1][same], order[1:][same]
    again = copies[string_of] > 1
    again[one] = again[next_one] = True
    wrong = ~_equal_bytes(block, windows[one], windows[next_one], window)
    if wrong.any():  # two different windows with one code: count these by their text
        for code in np.unique(codes[one[wrong]]):
            of = np.flatnonzero(codes == code)
            text = [block.data[block.starts[w]:block.ends[w + window - 1]] for w in windows[of]]
            n = Counter()
            for t, c in zip(text, copies[string_of[of]]):
                n[t] += int(c)
            again[of] = [n[t] > 1 for t in text]
    return again, string_of


def _equal_bytes(block: WordBlock, a: np.ndarray, b: np.ndarray, window: int) -> np.ndarray:
    """Whether the windows from words ``a`` and ``b`` on are the same bytes, pair by pair."""
    size = block.ends[a + window - 1] - block.starts[a]
    out = size == block.ends[b + window - 1] - block.starts[b]
    order = np.argsort(size, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
        part = part[out[part]]
        if not len(part):
            continue
        n = int(size[part[0]])
        view = np.lib.stride_tricks.sliding_window_view(block.buf, n)
        for some in np.array_split(part, max(1, len(part) * n >> 23)):
            out[some] = (view[block.starts[a[some]]] == view[block.starts[b[some]]]).all(axis=1)
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                   block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES,
                   hot_strings: int = HOT_STRINGS, carry: Sequence[str] = ()) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window that covers it also starts anywhere else in the
    table, in the same document or another; all occurrences go.  Windows are
    judged on the input.  ``kept_text`` is the remaining words joined by one
    space.  A null or empty text has no words and an empty kept text; texts
    shorter than a window stay whole; repeated rows count as further
    documents.  The columns named in ``carry`` follow unchanged, others are
    left out; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    carried = [f"carried_{i}" for i in range(len(carry))]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *(F.col(f"`{c}`").alias(x) for c, x in zip(carry, carried)))
    total = text_bytes(rows, "text")
    n_buckets = count_for(total, bucket_bytes)
    rows = rows.withColumn("block", block_of("id", count_for(total, block_bytes)))

    def minimisers(table: pa.Table) -> pa.Table:
        windows = _Windows(WordBlock(_in_order(table)[1]), window)
        counts = windows.counts().astype(np.int64)
        return _rows(table["block"][0].as_py(), (
            (bucket, 0, windows.minimisers[part].tobytes(), counts[part].tobytes())
            for bucket, part in _by_bucket(windows.minimisers, n_buckets)))

    def share(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["strings"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in table["copies"].to_pylist()])
        _, of = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(of, counts)[of]
        state = np.where(n > hot_strings, FREQUENT, np.where(n > 1, SHARED, ALONE)).astype(np.uint8)
        return _answers(table, "minimisers", np.split(state, np.cumsum([len(x) for x in keys])[:-1]))

    def packed_of(windows: _Windows, answers: dict[int, bytes]) -> _Packed:
        states = np.empty(len(windows.minimisers), np.uint8)
        for bucket, part in _by_bucket(windows.minimisers, n_buckets):
            states[part] = np.frombuffer(answers[bucket], np.uint8)
        return _Packed(windows, states)

    def pack(table: pa.Table, answers: pa.Table) -> pa.Table:
        packed = packed_of(_Windows(WordBlock(_in_order(table)[1]), window), _read(answers)["minimisers"])
        lines = ((bucket, part, b"\n".join([packed.strings[i] for i in part.tolist()]))
                 for bucket, part in _by_bucket(packed.keys, n_buckets))
        return _rows(table["block"][0].as_py(), (
            (bucket, len(text), pa.compress(text, "zstd", asbytes=True), packed.copies[part].tobytes())
            for bucket, part, text in lines))

    def count(table: pa.Table) -> pa.Table:
        lines = b"\n".join([pa.decompress(blob, size, "zstd", asbytes=True) for size, blob in
                            zip(table["size"].to_pylist(), table["strings"].to_pylist())])
        copies = [np.frombuffer(x, np.uint8) for x in table["copies"].to_pylist()]
        again, string_of = repeated_windows(lines, np.concatenate(copies), window)
        cuts = np.searchsorted(string_of, np.cumsum([len(x) for x in copies])[:-1])
        return _answers(table, "windows", [np.packbits(x) for x in np.split(again, cuts)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, texts = _in_order(table)
        block, got = WordBlock(texts), _read(answers)
        packed = packed_of(_Windows(block, window), got["minimisers"])
        n_windows = np.zeros(len(packed.strings), np.int64)
        np.maximum.at(n_windows, packed.string_of, packed.at + 1)
        first = np.append(0, np.cumsum(n_windows))  # of each string's windows in `again`
        again = np.zeros(first[-1], bool)
        for bucket, part in _by_bucket(packed.keys, n_buckets):
            size = n_windows[part]
            to = np.repeat(first[part] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
            again[to] = np.unpackbits(np.frombuffer(got["windows"][bucket], np.uint8), count=len(to))
        hits = packed.words[again[first[packed.string_of] + packed.at]]
        edge = np.zeros(len(block) + 1, np.int64)
        np.add.at(edge, hits, 1)
        np.add.at(edge, hits + window, -1)
        gone = np.cumsum(edge[:-1]) > 0
        before = np.append(0, np.cumsum(gone))
        n_words = np.diff(block.first)
        n_removed = before[block.first[1:]] - before[block.first[:-1]]
        kept = []
        for i in range(len(texts)):
            lo, hi = block.first[i], block.first[i + 1]
            if lo == hi or n_removed[i] == hi - lo:
                kept.append(b"")
            elif not n_removed[i]:
                kept.append(block.data[block.starts[lo]:block.ends[hi - 1]])
            else:  # the runs of words that stay
                stay = np.flatnonzero(np.diff(np.concatenate(([1], gone[lo:hi], [1])))) + lo
                kept.append(b" ".join([block.data[block.starts[a]:block.ends[b - 1]]
                                       for a, b in zip(stay[::2], stay[1::2])]))
        return pa.Table.from_arrays(
            [table["id"], pa.array(n_words), pa.array(n_removed), pa.array(kept, pa.binary()).cast(pa.string()),
             *(table[c] for c in carried)], names=["id", "n_words", "n_removed", "kept_text", *carried])

    packed_type = "block int, bucket int, size long, strings binary, copies binary"
    answer_type = "block int, bucket int, kind string, answer binary"
    states = (rows.groupBy("block").applyInArrow(minimisers, packed_type)
              .groupBy("bucket").applyInArrow(share, answer_type))
    again = (rows.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(pack, packed_type)
             .groupBy("bucket").applyInArrow(count, answer_type))
    out = rows.groupBy("block").cogroup(states.union(again).groupBy("block")).applyInArrow(
        remove, ", ".join([f"id {kind}, n_words long, n_removed long, kept_text string",
                           *(f"{x} {docs.schema[c].dataType.simpleString()}" for c, x in zip(carry, carried))]))
    return out.toDF(id_col, "n_words", "n_removed", "kept_text", *carry)


def _in_order(table: pa.Table) -> tuple[pa.Table, list[bytes | None]]:
    """A block and its texts, in an order that every reading of it shares."""
    texts = texts_of(table["text"])
    ids = table["id"].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] if ids[i] is not None else 0,
                                                   texts[i] or b""))
    return table.take(pa.array(order, pa.int64())), [texts[i] for i in order]


def _rows(block: int, parts: Iterator[tuple[int, int, bytes, bytes]]) -> pa.Table:
    """What a block sends to each bucket."""
    bucket, size, strings, copies = zip(*parts) if (parts := list(parts)) else ((), (), (), ())
    return pa.table({"block": pa.array([block] * len(bucket), pa.int32()), "bucket": pa.array(bucket, pa.int32()),
                     "size": pa.array(size, pa.int64()), "strings": pa.array(strings, pa.binary()),
                     "copies": pa.array(copies, pa.binary())})


def _answers(table: pa.Table, kind: str, answers: list[np.ndarray]) -> pa.Table:
    """What a bucket sends back to each block."""
    return pa.table({"block": table["block"], "bucket": table["bucket"], "kind": [kind] * len(table),
                     "answer": pa.array([x.tobytes() for x in answers], pa.binary())})


def _read(answers: pa.Table) -> dict[str, dict[int, bytes]]:
    out: dict[str, dict[int, bytes]] = {"minimisers": {}, "windows": {}}
    for kind, bucket, answer in zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "answer"))):
        out[kind][bucket] = answer
    return out
