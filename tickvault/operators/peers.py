"""Which symbols move together: correlations of daily returns between all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SYMBOLS = 1000  # symbols compared at once; a task holds two such blocks
LEAST_SPREAD = 1e-3  # a variance below this share of the mean square would lose digits as a difference of sums


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """One row of returns per symbol over ``days``, NaN where it has none."""
    out = np.full((len(rows), len(days)), np.nan)
    for i, (own_days, returns) in enumerate(zip(rows["days"], rows["returns"])):
        out[i, np.searchsorted(days, own_days)] = returns
    return out


def _exact(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlation of one series with several over their common days; NaN where a side doesn't vary."""
    out = np.full(len(others), np.nan)
    for i, y in enumerate(others):
        both = ~(np.isnan(x) | np.isnan(y))
        a, b = x[both], y[both]
        if len(a) and np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            out[i] = (a @ b) / math.sqrt((a @ a) * (b @ b))
    return out


def correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of every row of ``left`` with every row of ``right``.

    NaN stands for a missing return, and in the result for a pair with fewer
    than ``min_days`` common days or with returns that don't vary.  The sums
    over common days are matrix products.  Where returns hardly vary around a
    mean far from 0, the pair is worked out directly.
    """
    has_l, has_r = (~np.isnan(left)).astype(float), (~np.isnan(right)).astype(float)
    l, r = np.nan_to_num(left), np.nan_to_num(right)
    days = has_l @ has_r.T
    n = np.maximum(days, 1)
    sum_l, sum_r, sq_l, sq_r = l @ has_r.T, has_l @ r.T, (l * l) @ has_r.T, has_l @ (r * r).T
    var_l, var_r = sq_l - sum_l * sum_l / n, sq_r - sum_r * sum_r / n
    counted = days >= min_days
    clear = (var_l > LEAST_SPREAD * sq_l) & (var_r > LEAST_SPREAD * sq_r)
    corr = np.full(days.shape, np.nan)
    ok = counted & clear
    corr[ok] = (l @ r.T - sum_l * sum_r / n)[ok] / np.sqrt(var_l[ok] * var_r[ok])
    # A series of zeros alone has no squares and can't vary: nothing to work out.
    unclear = counted & ~clear & (sq_l > 0) & (sq_r > 0)
    for i in np.flatnonzero(unclear.any(axis=1)):
        corr[i, unclear[i]] = _exact(left[i], right[unclear[i]])
    return np.round(corr, 9), days.astype(np.int64)


def _best(names: np.ndarray, peers: np.ndarray, corr: np.ndarray, days: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` greatest correlations of each row; ``peers`` are in order, so ties go to the least."""
    order = np.argsort(-corr, axis=1, kind="stable")[:, :k]  # NaN comes last
    for i, name in enumerate(names):
        for j in order[i]:
            if not np.isnan(corr[i, j]):
                yield name, peers[j], corr[i, j], days[i, j]


def closest_peers(returns: DataFrame, n_symbols: int, k: int = 5, min_days: int = 60,
                  block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """The ``k`` other symbols whose returns correlate most with each symbol's own.

    A pair is judged on the days on which both have a finite return, and counts
    from ``min_days`` such days on.

    Each symbol's returns become one row, as long as the calendar.  Symbols are
    dealt to blocks, and each pair of blocks is one task: it compares all their
    symbols by matrix products and passes on only the best ``k`` of each, for
    both sides of a pair at once.  Every pair of symbols is compared, so the
    work grows with the square of their number, but a task's size doesn't.
    ``n_symbols``, which may be an estimate, sets the number of blocks.
    """
    series = (returns.where(F.abs("ret") < float("inf")).groupBy("simbolo")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("data").alias("day"), "ret"))).alias("s"))
              .where(F.size("s") >= min_days)
              .select("simbolo", F.col("s.day").alias("days"), F.col("s.ret").alias("returns")))
    n_blocks = max(1, math.ceil(n_symbols / block_symbols))
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    dealt = (series.withColumn("block", F.pmod(F.xxhash64("simbolo"), F.lit(n_blocks)).cast("int"))
             .withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("simbolo")  # code points, the order of UTF-8 bytes
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        days = np.unique(np.concatenate(rows["days"].to_list()))
        a, b = rows[rows["block"] == low], rows[rows["block"] == high]
        corr, common = correlations(_matrix(a, days), _matrix(b, days), min_days)
        names_a, names_b = a["simbolo"].to_numpy(), b["simbolo"].to_numpy()
        if low == high:
            # Both halves of the square take the values of the upper one; a symbol is no peer of itself.
            corr = np.triu(corr, 1) + np.triu(corr, 1).T
            np.fill_diagonal(corr, np.nan)
            found = list(_best(names_a, names_b, corr, common, k))
        else:
            found = [*_best(names_a, names_b, corr, common, k), *_best(names_b, names_a, corr.T, common.T, k)]
        return pd.DataFrame(found, columns=["simbolo", "peer", "corr", "days"])

    best = dealt.groupBy("low", "high").applyInPandas(compare, "simbolo string, peer string, corr double, days long")
    rank = F.row_number().over(Window.partitionBy("simbolo").orderBy(F.desc("corr"), "peer"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("simbolo", F.col("rank").cast("int").alias("rank"), "peer", "corr", "days"))
