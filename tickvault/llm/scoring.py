"""Score texts with a word-pair model smoothed by deleted interpolation.

The probability of a word after another mixes two maximum-likelihood
estimates, from pairs and from single words, and the share of unseen words.
The mixture weights depend on how frequent the first word is.  They are
learned by expectation-maximisation on held-out counts: each training token in
turn is taken out of the counts that predict it.

Blocks of documents send the distinct words and pairs they hold, with their
numbers, to buckets; the buckets add up and answer each block.  A frequent
word is one entry per block, so no bucket grows with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.blocks import BLOCK_BYTES, block_of, count_for, text_bytes, texts_of
from tickvault.llm.words import WordBlock, mix

BUCKET_BYTES = 16 << 20
END = np.uint64(0x454E44)  # code of the end of a text
WORDS, PAIRS, MODEL = 0, 1, 2
# Cells of the held-out counts: 4096 for each size of the context's frequency.
CELLS, UNSEEN, WORD_ONLY, MIDDLE = 4096, 0, 1, 3000
TYPES, TOKENS = -1, -2
STEPS = 8  # cells for each doubling of the ratio between the two estimates


class _Tokens:
    """Tokens of a block of texts: lower-case words, and one end after each text."""

    def __init__(self, table: pa.Table):
        words = WordBlock(texts_of(table["text"]), lower=True)
        size = np.diff(words.first)
        self.text = np.repeat(np.arange(len(size)), size + 1)
        code = np.full(len(words) + len(size), END, np.uint64)
        code[np.arange(len(words)) + np.repeat(np.arange(len(size)), size)] = words.codes()
        before = np.append(END, code[:-1])
        self.train = table["train"].to_numpy()[self.text]
        self.words, self.word = np.unique(code, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * np.uint64(0x9E3779B97F4A7C15) + code), return_inverse=True)
        self.context = np.append(np.searchsorted(self.words, END), self.word[:-1])

    def read(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each token, its pair and its context occur in all training texts."""
        found = {WORDS: [], PAIRS: []}
        for kind, bucket, n, blob in zip(*(answers[c].to_pylist() for c in ("kind", "bucket", "n", "counts"))):
            if kind != MODEL:
                found[kind].append((bucket, _unpack(blob, n)))
        words, pairs = (np.concatenate([x[1] for x in sorted(found[k], key=lambda x: x[0])]).astype(np.int64)
                        for k in (WORDS, PAIRS))
        return words[self.word], pairs[self.pair], words[self.context]


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane, which compresses what they share."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(blob: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(blob, 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").reshape(-1)


def interpolation_weights(cells: np.ndarray, n: np.ndarray, n_tokens: int, rounds: int = 60) -> np.ndarray:
    """Weights of (pair, word, unseen) for each size of the context's frequency, from held-out counts.

    Each size starts from the weights of all together and keeps them as ten
    further observations, which settles sizes with few tokens.
    """
    size, kind = np.divmod(cells, CELLS)
    ratio = np.where(kind > WORD_ONLY, n_tokens * 2.0 ** ((kind - MIDDLE) / STEPS), 0)
    known = kind != UNSEEN

    def learn(n: np.ndarray, prior: np.ndarray, strength: float) -> np.ndarray:
        w = prior
        for _ in range(rounds):
            pair = n * known * w[0] * ratio / (w[0] * ratio + w[1])
            seen = np.array([pair.sum(), (n * known - pair).sum(), (n * ~known).sum()]) + strength * prior
            w = seen / seen.sum()
        return w

    overall = learn(n * (size > 0), np.full(3, 1 / 3), 3.0)
    out = np.stack([learn(n * (size == s), overall, 10.0) for s in range(64)])
    out[0] = [0, *learn(n * (size == 0), np.array([1e-12, *overall[1:]]), 10.0)[1:]]  # no pair to go by
    return out / out.sum(axis=1, keepdims=True)


def _size(frequency: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the whole binary logarithm of its frequency."""
    return np.frexp(frequency.astype(float))[1]


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per document: its id, token counts, and the log10 probability of its text.

    Columns: ``held_out`` (not used for training), ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens`` (all of them),
    ``base_score`` (single words with 0.1 added to each count) and ``score``
    (the interpolated model).  Tokens are words with A-Z lowered and one end
    for each text; a null or empty text is its end alone.  Repeated rows count
    and are scored each.  Without training texts every token is unseen.  Other
    columns are ignored; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(is_training, F.lit(False)).alias("train"))
    total = text_bytes(rows, "text")
    n_blocks, n_buckets = count_for(total, block_bytes), count_for(total, bucket_bytes)
    rows = rows.withColumn("block", block_of("id", n_blocks))

    def send(table: pa.Table) -> pa.Table:
        tokens, out = _Tokens(table), []
        for which, keys, of in ((WORDS, tokens.words, tokens.word), (PAIRS, tokens.pairs, tokens.pair)):
            n = np.bincount(of, tokens.train, minlength=len(keys)).astype(np.int64)
            bucket = ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *np.flatnonzero(np.diff(bucket)) + 1, len(keys)]
            for lo, hi in zip(cuts, cuts[1:]):
                out.append((which, int(bucket[lo]), hi - lo, _pack(np.diff(keys[lo:hi], prepend=np.uint64(0))), _pack(n[lo:hi])))
        which, bucket, n, keys, counts = zip(*out)
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(out), pa.int32()),
                         "kind": pa.array(which, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "n": pa.array(n, pa.int64()),
                         "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(k, n)) for k, n in zip(table["keys"].to_pylist(), sizes)])
        counts = np.concatenate([_unpack(c, n) for c, n in zip(table["counts"].to_pylist(), sizes)])
        distinct, of = np.unique(keys, return_inverse=True)
        sums = np.bincount(of, counts, minlength=len(distinct)).astype(np.int64)
        types = np.zeros(len(sizes), np.int64)
        types[0] = (sums > 0).sum() if table["kind"][0].as_py() == WORDS else 0
        answers = [_pack(x) for x in np.split(sums[of], np.cumsum(sizes)[:-1])]
        return table.select(["block", "kind", "bucket", "n"]).append_column("types", pa.array(types)) \
            .append_column("counts", pa.array(answers, pa.binary()))

    def hold_out(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        word, pair, context = (x[tokens.train] - 1 for x in tokens.read(answers))
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.rint(STEPS * np.log2(pair / (context.astype(float) * word))) + MIDDLE
        cell = np.where(word == 0, UNSEEN, np.where(pair == 0, WORD_ONLY, ratio)).astype(np.int64) + CELLS * _size(context)
        cells, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": np.append(cells, [TYPES, TOKENS]),
                         "n": np.append(n, [sum(answers["types"].to_pylist()), len(word)])})

    def learn(table: pa.Table) -> pa.Table:
        cell, n = table["cell"].to_numpy(), table["n"].to_numpy()
        types, tokens = (int(n[cell == c].sum()) for c in (TYPES, TOKENS))
        weights = interpolation_weights(cell[cell >= 0], n[cell >= 0], tokens)
        return pa.table({"model": [np.append(weights.reshape(-1), [types, tokens]).tobytes()]})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        word, pair, context = tokens.read(answers)
        blob = next(c for k, c in zip(answers["kind"].to_pylist(), answers["counts"].to_pylist()) if k == MODEL)
        *weights, types, n = np.frombuffer(blob)
        w = np.reshape(weights, (64, 3))[_size(context)]
        p = np.where(word > 0, w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(n, 1), w[:, 2])
        add = lambda x: np.bincount(tokens.text, x, minlength=len(table))
        whole = lambda x: pa.array(x.astype(np.int64))
        return pa.table([table["id"], pa.array(~table["train"].to_numpy()), whole(np.bincount(tokens.text, minlength=len(table))),
                         whole(add(word > 0)), whole(np.full(len(table), n)),
                         pa.array(add(np.log10((word + 0.1) / (n + 0.1 * (types + 1))))), pa.array(add(np.log10(p)))],
                        names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answer_type = "block int, kind int, bucket int, n long, types long, counts binary"
    answers = (rows.groupBy("block").applyInArrow(send, "block int, kind int, bucket int, n long, keys binary, counts binary")
               .groupBy("kind", "bucket").applyInArrow(add_up, answer_type))
    held_out = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(hold_out, "cell long, n long")
    model = (held_out.groupBy("cell").agg(F.sum("n").alias("n"))  # some thousand cells, whatever the corpus
             .withColumn("model", F.lit(0)).groupBy("model").applyInArrow(learn, "model binary"))
    to_all = model.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.lit(MODEL).alias("kind"),
                          F.lit(0).alias("bucket"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("types"),
                          F.col("model").alias("counts"))
    has_rows = rows.select("block").distinct()
    out = rows.groupBy("block").cogroup(answers.union(to_all.join(has_rows, "block", "semi")).groupBy("block")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumnRenamed("id", id_col)
