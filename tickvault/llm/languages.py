"""Tell the language of texts by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of the letter sequences of one to three
characters, hashed to a fixed number of cells.  Document frequencies cover
all labelled texts; the weights are trained by follow-the-regularised-leader
with elastic-net penalties on a bounded sample of them, and the scores are
calibrated by a temperature on a part of the sample that training doesn't see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14
UNKNOWN = "und"
STEP = 1 << 20  # characters counted at a time
AT_ONCE = 128  # texts scored at a time


@cache
def _letters() -> np.ndarray:
    """Code of each character: the lower-case letter's, or 0 for all that isn't a letter."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(len(out)):
        if (s := chr(c)).isalpha():
            out[c] = ord(s.lower()[0])
    return out


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each cell's n-grams occur in the whole text; None if it has no letter."""
    out, any_letter = np.zeros(CELLS, np.float32), False
    carried, after_letter = np.empty(0, np.uint32), False  # from one step to the next
    for lo in range(0, len(text or ""), STEP):
        codes = _letters()[np.frombuffer(text[lo:lo + STEP].encode("utf-32-le", "surrogatepass"), np.uint32)]
        any_letter |= bool(codes.any())
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0  # of what stands between words one gap stays
        keep[0] |= after_letter
        after_letter = codes[-1] > 0
        codes = np.concatenate((carried, codes[keep] * np.uint32(0x9E3779B1)))
        gram = codes
        for n in range(3):
            if n:
                gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[n:]
            new = gram[max(0, len(carried) - n):]  # those that end in this step
            out += np.bincount(new >> np.uint32(18), minlength=CELLS)
        carried = codes[-2:]
    return out if any_letter else None


@dataclass
class LanguageModel:
    """Weights of each cell for each language; ``languages`` is empty if there was nothing to learn from."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(counts) @ self.weights / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class Sparse:
    """Rows with few values: the cells and values of each."""

    cells: list[np.ndarray]
    values: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.cells)

    def dense(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), CELLS), np.float32)
        for row, i in zip(out, rows.tolist()):
            row[self.cells[i]] = self.values[i]
        return out


def train_ftrl(x: Sparse, rows: np.ndarray, y: np.ndarray, n_classes: int, epochs: int = 8, batch: int = 16, alpha: float = 1.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 0) -> np.ndarray:
    """Follow the regularised leader on ``rows``: per-weight rates, L1 keeps weights at zero, L2 keeps them small.

    Only the rows of one step are dense at a time.
    """
    z = np.zeros((CELLS, n_classes), np.float32)
    n = np.zeros_like(z)
    weights = lambda: np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for some in np.array_split(rows[rng.permutation(len(rows))], max(1, len(rows) // batch)):
            w, dense = weights(), x.dense(some)
            error = _softmax(dense @ w)
            error[np.arange(len(some)), y[some]] -= 1
            g = dense.T @ error
            z += g - (np.sqrt(n + g * g) - np.sqrt(n)) / alpha * w
            n += g * g
    return weights()


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts with letters, and in how many of them each cell occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if (counts := ngram_counts(text)) is not None:
                    total += counts > 0
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, CELLS)), pa.array(np.append(n, total))], names=["cell", "n"])

    rows = texts.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    n = dict(map(tuple, rows))  # one number for each cell, whatever the corpus
    return n.get(-1, 0), np.array([n.get(i, 0) for i in range(CELLS)])


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 600) -> LanguageModel:
    """Learn from rows with a text and a language; at most ``per_language`` texts of each are sampled.

    The sample is drawn by a hash of the id: the smallest ones of each language.
    A bound on the hash, from the number of the language's rows, leaves little
    more than these to be sorted.  Rows without text, letter or language are
    left out; an empty table gives a model that knows nothing.
    """
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    n, frequency = _document_frequencies(rows.select("text"))
    idf = (np.log((1 + n) / (1 + frequency)) + 1).astype(np.float32)
    order = Window.partitionBy("lang").orderBy("code", "id")
    # Ten standard deviations more than needed are expected below the bound.
    share = (per_language + 10 * per_language ** 0.5 + 100) / F.count("*")
    bounds = rows.groupBy("lang").agg((F.least(share, F.lit(1.0)) * 2.0 ** 64 - 2.0 ** 63).alias("bound"))
    few = (rows.select("id", "lang", F.xxhash64("id").alias("code")).join(F.broadcast(bounds), "lang")
           .filter(F.col("code") <= F.col("bound")))
    chosen = (few.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
              .select("id", "lang").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([None if c is None else np.flatnonzero(c).astype(np.uint16).tobytes() for c in counts], pa.binary()),
                 pa.array([None if c is None else c[c > 0].tobytes() for c in counts], pa.binary())],
                names=["lang", "cells", "counts"])

    # Cells and counts of a text are bounded, and so is the number of texts.
    sample = (rows.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text")
              .mapInArrow(run, "lang string, cells binary, counts binary").filter("cells is not null").collect())
    languages = sorted({r.lang for r in sample})
    model = LanguageModel(languages, idf, np.zeros((CELLS, len(languages)), np.float32))
    if not sample:
        return model
    sample.sort(key=lambda r: (r.cells, r.counts, r.lang))
    x = Sparse([], [])
    for r in sample:
        cells = np.frombuffer(r.cells, np.uint16)
        values = np.log1p(np.frombuffer(r.counts, np.float32)) * idf[cells]
        x.cells.append(cells)
        x.values.append(values / np.sqrt((values * values).sum()))
    y = np.array([languages.index(r.lang) for r in sample])
    aside = np.random.default_rng(1).random(len(y)) < (0.2 if len(y) >= 50 else 0)
    model.weights = train_ftrl(x, np.flatnonzero(~aside), y, len(languages))
    if aside.any():
        apart = np.flatnonzero(aside)
        scores = np.concatenate([x.dense(some) @ model.weights for some in np.array_split(apart, -(-len(apart) // AT_ONCE))])
        truth = y[aside]
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_name: str = "lang_pred",
            score_name: str = "score") -> DataFrame:
    """Add the language of each whole text and its calibrated probability; all columns stay.

    A null text, or one without a letter, is ``und`` with score 0, as is
    everything if the model knows no language.  Only the text is looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            texts = batch.column(text_col)
            for lo in range(0, len(batch) if model.languages else 0, AT_ONCE):
                counts = [ngram_counts(t) for t in texts.slice(lo, AT_ONCE).to_pylist()]
                at = [i for i, c in enumerate(counts) if c is not None]
                if at:
                    p = model.probabilities(np.stack([counts[i] for i in at]))
                    for i, best, score in zip(at, p.argmax(axis=1), p.max(axis=1)):
                        names[lo + i], scores[lo + i] = model.languages[best], min(1.0, float(score))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, lang_name, score_name])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        f"`{lang_name}` string", f"`{score_name}` double"])
    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Every fourth document by the checksum of its id: never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
