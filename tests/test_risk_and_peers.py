"""Backtests, peers, tail risk and column profiles on small cases.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tickvault import schemas
from tickvault.operators import backtests, bars, peers, risk, table_profile

DAY = dt.date(2024, 1, 1)


def on(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_crossover_holds_the_step_after_a_signal(spark):
    # Means of 1 and 2 bars: a bar above the one before it signals to hold the next step.
    closes = {"A": [1.0, 2.0, 4.0, 3.0, 6.0, 5.0], "FLAT": [7.0] * 4, "SHORT": [1.0, 2.0]}
    rows = [(s, on(i), c) for s, values in closes.items() for i, c in enumerate(values)]
    random.Random(1).shuffle(rows)
    adjusted = spark.createDataFrame(rows, "simbolo string, data date, Close double")
    got = {r.simbolo: tuple(r)[1:] for r in backtests.crossover_backtest(adjusted, 1, 2).collect()}
    # Held: 2 -> 4 -> 3 in one run, then 6 -> 5.
    assert got == {"A": (on(1), on(5), 3, 2, pytest.approx(3 / 2 * 5 / 6 - 1), pytest.approx(1.5)),
                   "FLAT": (on(1), on(3), 0, 0, 0.0, 0.0)}


@pytest.mark.parametrize("block_symbols", [3, 100])
def test_peers_equal_a_comparison_of_all_pairs(spark, block_symbols):
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.01, 40)
    series = {f"S{i}": market * (i % 4) + rng.normal(0, 0.01, 40) for i in range(9)}
    series |= {"TWIN": series["S3"], "s3": series["S3"], "ZERO": np.zeros(40), "STEADY": np.full(40, 0.1),
               "HIGH": 5 + rng.normal(0, 1e-6, 40)}  # hardly varies around a mean far from 0
    series["JUMP"] = np.where(np.arange(40) == 0, 0.5, 0.1)  # varies on one day alone, which S0 lacks
    missing = {("S0", 0), *((s, int(d)) for s in series for d in rng.integers(0, 40, 8) if s != "JUMP")}
    rows = [(s, on(d), float(r)) for s, values in series.items() for d, r in enumerate(values) if (s, d) not in missing]
    returns = spark.createDataFrame(rows + [("S1", on(50), float("inf"))], "simbolo string, data date, ret double")

    by = {s: {d: r for n, d, r in rows if n == s} for s in series}
    want = []
    for s in series:
        found = []
        for p in series:
            common = sorted(by[s].keys() & by[p].keys())
            a, b = np.array([by[s][d] for d in common]), np.array([by[p][d] for d in common])
            if p != s and len(common) >= 25 and np.ptp(a) > 0 and np.ptp(b) > 0:
                found.append((-round(float(np.corrcoef(a, b)[0, 1]), 9), p, len(common)))
        want += [(s, i, p, -c, n) for i, (c, p, n) in enumerate(sorted(found)[:4], start=1)]
    got = peers.closest_peers(returns, len(series), k=4, min_days=25, block_symbols=block_symbols).collect()
    assert {(r.simbolo, r["rank"]): (r.peer, r["days"]) for r in got} == {w[:2]: (w[2], w[4]) for w in want}
    assert [r["corr"] for r in sorted(got)] == pytest.approx([w[3] for w in sorted(want)], abs=2e-9)
    assert not {"ZERO", "STEADY"} & {r.peer for r in got}


def current(spark, *rows):
    rows = [(f"{d} 00:00:00-05:00", c, c, c, c, 1, 0.0, s, dt.datetime(2025, 1, 1)) for s, d, c in rows]
    return bars.current_bars(spark.createDataFrame(rows, schemas.PRICE_FEED), with_versions=False)


def test_tail_risk_takes_the_worst_days_of_the_whole_portfolio(spark):
    prices = current(spark, ("A", "2023-12-29", 100.0), ("A", "2024-01-02", 50.0), ("A", "2024-01-03", 100.0),
                     ("A", "2024-01-04", 90.0), ("B", "2024-01-02", 10.0), ("B", "2024-01-03", 5.0),
                     ("B", "2024-01-05", 10.0), ("LATE", "2025-01-02", 9.0), ("FLAT", "2024-01-02", 8.0))
    trades = spark.createDataFrame(
        [("2024-01-02", "A", "buy", 1), ("2024-01-02", "B", "sell", 3), ("2024-01-02", "FLAT", "buy", 2),
         ("2024-01-02", "LATE", "buy", 1), ("2024-01-02", "FX", "buy", 1), ("2025-01-02", "A", "buy", 9)], schemas.OPERACOES)
    listings = spark.createDataFrame([("A", "USD"), ("B", "BRL"), ("FLAT", "USD"), ("LATE", "USD")],
                                     "simbolo string, currency string")
    quotes = spark.createDataFrame([(1, "BRL", dt.datetime(2024, 5, 1), 0.5), (2, "BRL", dt.datetime(2025, 1, 1), 9.0)],
                                   "quote_id long, currency string, quoted_at timestamp, usd double")
    held = risk.holdings_on(prices, trades, listings, quotes, "2024-12-31")
    assert {tuple(r) for r in held.collect()} == {("A", 90.0), ("B", -15.0), ("FLAT", 16.0)}
    # Losses by day: 45 on the 2nd; -90 - 7.5 on the 3rd; 9 on the 4th; 15 on the 5th.  Half of them are the tail.
    got = {r.simbolo: tuple(r)[1:] for r in risk.tail_risk(prices, held, "2024-12-31", percent=50).collect()}
    assert got == {"A": (90.0, 22.5, 30.0, 15.0), "B": (-15.0, 7.5, 30.0, 15.0), "FLAT": (16.0, 0.0, 30.0, 15.0)}
    assert {tuple(r)[2:] for r in risk.tail_risk(prices, held, "2022-12-31").collect()} == {(None, None, None)}


def test_column_profile_counts_rows_and_values(spark):
    nan = float("nan")
    table = spark.createDataFrame(
        [("a", 0.0, 1, on(0)), ("a", -0.0, None, on(0)), (" a", nan, 3, on(1)), (" \t", nan, 3, None), ("", 2.5, 3, None),
         (None, None, 3, None), ("A\r", -1.5, 3, None), ("\U0001f600b", 2.5, 3, None)],
        "`text.raw` string, x double, i int, d date")
    empty = spark.createDataFrame([], "t string, x double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in table_profile.profile_tables({"t": table, "none": empty}).collect()}
    assert got == {("t", "text.raw"): (8, 1, 0, 6, 2, 2, 2, None, None), ("t", "x"): (8, 1, 2, 4, None, None, None, -1.5, 2.5),
                   ("t", "i"): (8, 1, 0, 2, None, None, None, 1.0, 3.0), ("t", "d"): (8, 5, 0, 2, None, None, None, None, None),
                   ("none", "t"): (0, 0, 0, 0, 0, 0, None, None, None), ("none", "x"): (0, 0, 0, 0, None, None, None, None, None)}
