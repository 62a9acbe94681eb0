"""Find benchmark passages in training texts, to remove them (an FM-index per shard of texts).

A window is ``window`` consecutive words of a benchmark item; a shorter item is
one window.  Each task cuts its documents into shards of bounded size and
builds an FM-index over the words of each: backward search finds all windows,
sampled positions tell where they stand, and the spans that they cover are
merged.  Words that no item has can't be in a window, so they end a stretch of
the indexed sequence, and stretches shorter than every window are left out.
Words are told apart by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.blocks import in_blocks, portions, texts_of
from tickvault.llm.fm_index import FMIndex
from tickvault.llm.words import WordBlock, sequence_codes

ITEM_BYTES = 4 << 20  # benchmark text that is broadcast at a time
# Bytes of words once A-Z is lower-cased: digits, letters and all of UTF-8 beyond ASCII.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def _words(texts: list[bytes | None]) -> WordBlock:
    return WordBlock([t and t.translate(WORD_BYTES) for t in texts])


class Windows:
    """The distinct windows of some items, by length, and the items that have each."""

    def __init__(self, items: list[tuple], window: int):
        self.ids = sorted({str(i) for i, _ in items if i is not None})
        number = {i: n for n, i in enumerate(self.ids)}
        block = _words([text for _, text in items])
        codes, size = block.codes(), np.diff(block.first)
        self.vocabulary, symbols = np.unique(codes, return_inverse=True)
        symbols = symbols + 1
        owner = np.repeat([number.get(str(i), -1) if i is not None else -1 for i, _ in items], size)
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(np.minimum(size[size > 0], window)).tolist():
            right = block.sequence_ok(length)
            if length < window:  # whole items only
                right &= np.isin(np.arange(len(right)), block.first[:-1][size == length])
            begin = np.flatnonzero(right)
            _, one, which = np.unique(sequence_codes(codes, length)[begin], return_index=True, return_inverse=True)
            pairs = np.unique(np.stack((which, owner[begin])), axis=1)
            pairs = pairs[:, pairs[1] >= 0]
            self.by_length.append((symbols[begin[one][:, None] + np.arange(length)],
                                   np.searchsorted(pairs[0], np.arange(len(one) + 1)), pairs[1]))

    def find(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words of a block are inside a window; and the pairs of text and item that share one."""
        covered = np.zeros(len(block) + 1, np.int64)
        texts, items = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        sequence, word = self._stretches(block)
        if len(sequence):
            index = FMIndex(sequence)
            for patterns, first, of_pattern in self.by_length:
                low, high = index.search(patterns)
                n = high - low
                pattern = np.repeat(np.arange(len(n)), n)
                begin = word[index.locate(np.arange(n.sum()) + np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n))]
                np.add.at(covered, begin, 1)
                np.add.at(covered, begin + patterns.shape[1], -1)
                text = np.searchsorted(block.first, begin, side="right") - 1
                pairs = np.unique(text * len(n) + pattern)
                text, pattern = np.divmod(pairs, len(n))
                n = first[pattern + 1] - first[pattern]
                texts.append(np.repeat(text, n))
                items.append(of_pattern[np.arange(n.sum()) + np.repeat(first[pattern] - np.append(0, np.cumsum(n)[:-1]), n)])
        return np.cumsum(covered[:-1]) > 0, np.concatenate(texts), np.concatenate(items)

    def _stretches(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of stretches of known words, a 0 after each, and the word at each place."""
        if not len(block) or not len(self.vocabulary):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = block.codes()
        symbol = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        known = self.vocabulary[symbol] == codes
        head = known.copy()
        head[1:] &= ~known[:-1]
        head[block.first[:-1][np.diff(block.first) > 0]] = True  # of a text; it may be an unknown word
        heads = np.flatnonzero(head)
        n_known = np.add.reduceat(known, heads)
        heads, n_known = (x[n_known >= min(p.shape[1] for p, _, _ in self.by_length)] for x in (heads, n_known))
        ends = np.cumsum(n_known + 1)
        word = np.arange(ends[-1] if len(ends) else 0) + np.repeat(heads - (ends - n_known - 1), n_known + 1)
        sequence = np.append(symbol + 1, 0)[word]
        sequence[ends - 1] = 0
        return sequence, word


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                            item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Per document: its id, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged runs of words to remove (``begin``, ``end``,
    counted from 0, the end not included); ``items`` are the ids, as text and
    in order, of the benchmark items with a window in the document.  Only A-Z
    is lower-cased; a word is a run of digits, letters and non-ASCII
    characters.  A null or empty text has no words; an item without words has
    no window; an item without id has windows but isn't named.  Repeated rows
    and items change nothing else; an empty benchmark gives empty spans.
    Benchmarks of more than ``item_bytes`` are searched for in several passes.
    """
    context, kind = docs.sparkSession.sparkContext, docs.schema[id_col].dataType.simpleString()
    found = "n_words long, spans array<struct<begin:long,end:long>>, items array<string>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("CAST(array() AS array<struct<begin:long,end:long>>)").alias("spans"),
                       F.expr("CAST(array() AS array<string>)").alias("items"))
    for some in in_blocks(items, item_id_col, item_text_col, item_bytes):
        rows = rows.mapInArrow(_search(context.broadcast(Windows(some, window))), f"id {kind}, text string, {found}")
    return rows.select(F.col("id").alias(id_col), "n_words", "spans", F.array_sort("items").alias("items"))


def _search(windows):
    """A pass over all documents, which adds the passages of some items to those found before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in portions(batches, "text"):
            block = _words(texts_of(table["text"]))
            covered, texts, items = windows.value.find(block)
            before = table["spans"].to_pylist()
            for first, spans in zip(block.first.tolist(), before):
                for span in spans:
                    covered[first + span["begin"]:first + span["end"]] = True
            named = table["items"].to_pylist()
            for text, item in zip(*(x.tolist() for x in np.unique(np.stack((texts, items)), axis=1))):
                named[text].append(windows.value.ids[item])
            spans = _merged(covered, block.first)
            columns = {"n_words": pa.array(np.diff(block.first)), "spans": spans,
                       "items": pa.array([sorted(set(x)) for x in named], pa.list_(pa.string()))}
            yield from pa.table({c: columns.get(c, table[c]) for c in table.column_names}).to_batches()
    return run


def _merged(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """The runs of covered words of each text, which begins at word ``first``."""
    head, last = covered.copy(), covered.copy()
    begins = first[:-1][np.diff(first) > 0]
    apart = np.zeros(len(covered) + 1, bool)
    apart[begins] = apart[-1] = True
    head[1:] &= ~covered[:-1] | apart[1:-1]
    last[:-1] &= ~covered[1:] | apart[1:-1]
    begin, end = np.flatnonzero(head), np.flatnonzero(last) + 1
    text = np.searchsorted(first, begin, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(begin - first[text]), pa.array(end - first[text])], ["begin", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), runs)
