"""Group spelling variants of words (Bloom-guided neighbourhoods).

Two words are near if one inserted, deleted or replaced character turns one
into the other.  All words of the corpus are counted; those that are frequent
and long enough make up the vocabulary.  Each task generates the edits of its
words and probes them against Bloom filters of the vocabulary, one per word
length.  Only edits that may be words travel to an exact join with the
vocabulary, which removes false positives.  Insertions needn't be generated,
as they are deletions seen from the longer word, and of two words that differ
in one letter, the one with the smaller letter finds the other.

Words hold letters up to U+00FF only, so tasks handle them as bytes of Latin-1,
one per character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.components import land
from tickvault.llm.words import mix

FILTER_BYTES = 64 << 20  # of all filters that are broadcast at a time
WORD_BITS = 24  # of a filter for each of its words
COUNTED = 400_000  # distinct words that a task counts before it sends them on
CHUNK = 10_000  # words whose edits are generated at a time
BASE = 0x9E3779B97F4A7C15
# Latin-1 bytes of words once A-Z is lower-cased: a-z and all from U+00C0 on.
LETTERS = bytes(b if 97 <= b < 123 or b >= 192 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def _utf8(word: bytes) -> bytes:
    return word if word.isascii() else word.decode("latin-1").encode()


def lose_letters(doc_id: object, words: list[bytes], one_in: int) -> Iterator[tuple[bytes, bytes]]:
    """The distinct words of a document that lose a letter, before and after: one word in so many, by checksum."""
    seed = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word in set(words):
        code = crc32(_utf8(word), seed)
        if code % one_in == 0:
            at = code % len(word)
            yield word, word[:at] + word[at + 1:]


def count_words(docs: DataFrame, id_col: str, text_col: str, min_length: int, one_in: int | None) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``min_length`` letters or more.

    Tasks add up their own words before these are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                words = [w for w in words if len(w) >= min_length]
                total.update(words)
                if one_in:
                    for word, left in lose_letters(doc_id, words, one_in):
                        n = words.count(word)
                        total[word] -= n
                        total[left] += n
                if len(total) > COUNTED:
                    yield _counts(total, min_length)
                    total.clear()
        yield _counts(total, min_length)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(total: Counter[bytes], min_length: int) -> pa.RecordBatch:
    rows = [(w.decode("latin-1"), n) for w, n in total.items() if n > 0 and len(w) >= min_length]
    word, n = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as a matrix of letters, with their numbers; some thousand at a time."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(size, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
        for some in np.split(part, range(CHUNK, len(part), CHUNK)):
            data = "".join([words[i] for i in some.tolist()]).encode("latin-1")
            if data:
                yield some, np.frombuffer(data, np.uint8).reshape(len(some), -1)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, BASE, np.uint64)))


def _codes(letters: np.ndarray) -> np.ndarray:
    """A code per word, before mixing; edits change one or a few of its terms."""
    return (letters.astype(np.uint64) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _probe(codes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter cell of each code and the four bits that a word sets there."""
    code = mix(codes)
    cell = (code >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
    one, six = np.uint64(1), np.uint64(63)
    bits = one << (code & six)
    for shift in (6, 12, 18):
        bits = bits | one << (code >> np.uint64(shift) & six)
    return cell, bits


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length: cells of 64 bits, one cell to a word."""
    n_cells = {r["size"]: max(1, -(-r["n"] * WORD_BITS // 64)) for r in
               words.groupBy(F.length("word").alias("size")).agg(F.count("word").alias("n")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch[0].to_pylist()):
                size = letters.shape[1]
                cell, bits = _probe(_codes(letters), n_cells[size])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), size)), pa.array(cell.astype(np.int64)),
                                                  pa.array(bits.view(np.int64))], names=["size", "cell", "bits"])

    out = {size: np.zeros(n, np.uint64) for size, n in n_cells.items()}
    cells = (words.select("word").mapInArrow(run, "size long, cell long, bits long")
             .groupBy("size", "cell").agg(F.bit_or("bits").alias("bits")))
    for batch in cells.toArrow().to_batches():  # no more rows than the filters have cells
        size, cell, bits = (c.to_numpy() for c in batch.columns)
        for s in np.unique(size).tolist():
            out[s][cell[size == s]] = bits[size == s].view(np.uint64)
    return out


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, Callable]]:
    """Groups of edits: new length, code for each word and edit, and how to spell the edits of chosen words."""
    size = letters.shape[1]
    powers, codes = _powers(size), _codes(letters)
    terms = letters * powers
    # Without letter i, the letters after it move down by one.
    moved = np.zeros((len(letters), size + 1), np.uint64)
    moved[:, 1:size] = (letters[:, 1:] * powers[:-1])[:, ::-1].cumsum(axis=1, dtype=np.uint64)
    before = terms.cumsum(axis=1, dtype=np.uint64) - terms
    for i in range(size):
        if size > 1:
            new = np.ones(len(letters), bool) if i == 0 else letters[:, i] != letters[:, i - 1]  # else the same edit again
            yield size - 1, (before[:, i] + moved[:, size - 1 - i])[:, None], new[:, None], \
                lambda rows, _, i=i: np.delete(letters[rows], i, axis=1)
        larger = alphabet[None, :] > letters[:, i, None]
        changed = (codes - terms[:, i])[:, None] + alphabet.astype(np.uint64)[None, :] * powers[i]

        def replaced(rows, choice, i=i):
            out = letters[rows].copy()
            out[:, i] = alphabet[choice]
            return out
        yield size, changed, larger, replaced


def _candidates(filters, alphabet: np.ndarray):
    """Edits of each word that may be in the vocabulary, by the filters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for numbers, letters in _by_length(words):
                for size, codes, wanted, spell in _edits(letters, alphabet):
                    cells = filters.value.get(size)
                    if cells is None:
                        continue
                    row, choice = np.nonzero(wanted)
                    cell, bits = _probe(codes[row, choice], len(cells))
                    good = cells[cell] & bits == bits
                    if good.any():
                        row = row[good]
                        text = spell(row, choice[good]).tobytes().decode("latin-1")
                        edits = [text[a:a + size] for a in range(0, len(text), size)]
                        source = batch.take(pa.array(numbers[row]))
                        yield pa.RecordBatch.from_arrays([pa.array(edits, pa.string()), source["word"], source["n"]],
                                                         names=["edit", "word", "n"])
    return run


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, from ``word`` and ``form``: every step doubles how far each word has looked."""
    links = land(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = land(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def group_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 5,
                   min_count: int = 3, ratio: int = 2, one_in: int | None = None,
                   filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    lower-cased, that have ``min_length`` letters and ``min_count`` occurrences
    or more.  A word's form is the most frequent word near it (ties: the first
    in code-point order), if that is ``ratio`` times as frequent as the word or
    more, else null.  Its root is where following the forms ends, the word
    itself if it has none.  With ``one_in``, that share of a document's words
    loses a letter first, which tests the search on texts without typing errors.

    Null and empty texts have no words; repeated rows count again; a table
    without frequent words gives no rows; other columns are ignored.  A
    vocabulary whose filters take more than ``filter_bytes`` is searched in
    several passes, each with the filters of a part of the words.
    """
    context = docs.sparkSession.sparkContext
    counted = count_words(docs, id_col, text_col, min_length, one_in)
    words = land(counted.where(F.col("n") >= min_count), "vocabulary")
    letters = words.select(F.explode(F.split("word", "")).alias("c")).distinct().collect()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters if r["c"]), np.uint8)
    n_passes = max(1, -(-words.count() * WORD_BITS // 8 // filter_bytes))
    found = None
    for i in range(n_passes):
        some = words.where(F.pmod(F.xxhash64("word"), F.lit(n_passes)) == i)
        part = words.mapInArrow(_candidates(context.broadcast(_filters(some)), alphabet), "edit string, word string, n long")
        found = part if found is None else found.union(part)
    near = land(found.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit"), "near-words")
    both = near.select("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")).union(
        near.select("edit", "edit_n", "word", "n"))
    best = (both.groupBy("word").agg(F.count("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n")))
    is_form = F.col("near_n") >= F.lit(ratio) * F.col("n")
    out = land(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms-found")
    roots = _last_forms(out.where("form IS NOT NULL"))
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                  "n", "n_near", "form_n")
