"""Recursive and lot-matching reports against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict, deque

import duckdb
import pytest

from tickvault.operators import series, trades
from tickvault.plans import reference_sql, reports

TABLES = ["symbol_lines", "price_feed", "price_ticks", "operacoes", "profile_feed", "info"]


def _duck_returns(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rows = con.execute(reference_sql("daily_returns")).fetchall()
    return [(d, s, r) for d, s, _c, _p, r in rows if r is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ewma_volatility_matches_recursion(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    series = defaultdict(list)
    for d, s, r in _duck_returns(base):
        series[s].append((d, r))
    want = {}
    for s, rows in series.items():
        v = None
        for d, r in sorted(rows):
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            want[(d, s)] = math.sqrt(v)
    got = {(r.data, r.simbolo): r.ewma_vol for r in reports.ewma_volatility(spark, base).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), k


def brute_fifo(rows):
    """Lot queue per symbol; per day buys are booked before sells; excess sells are dropped."""
    by_sym = defaultdict(lambda: defaultdict(lambda: [0, 0, None]))
    for sym, day, close, qty, side in rows:
        s = (side or "").strip().lower()
        if close is None or qty is None or s not in ("buy", "sell"):
            continue
        cell = by_sym[sym][day]
        cell[0 if s == "buy" else 1] += qty
        cell[2] = close
    out = {}
    for sym, days in by_sym.items():
        lots, proceeds, cost, bought, sold, matched = deque(), 0.0, 0.0, 0, 0, 0
        for day in sorted(days):
            b, q, close = days[day]
            bought, sold = bought + b, sold + q
            if b:
                lots.append([b, close])
            need = q
            while need and lots:
                take = min(need, lots[0][0])
                proceeds += take * close
                cost += take * lots[0][1]
                matched += take
                need -= take
                lots[0][0] -= take
                if lots[0][0] == 0:
                    lots.popleft()
        out[sym] = (bought, sold, matched, sold - matched, bought - matched, proceeds - cost)
    return out


def test_fifo_matches_lot_queue(spark):
    rng = random.Random(11)
    rows = []
    for sym in ["AAA", "BBB3.SA", "7203.T"]:
        for i in range(40):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
            close = round(rng.uniform(5, 50), 2)
            for _ in range(rng.randint(0, 3)):
                # Made-up trades: padded and mixed-case sides, unknown sides, null quantities.
                side = rng.choice(["buy", "sell", " Sell", "BUY ", "hold", None])
                qty = rng.choice([rng.randint(0, 29), rng.randint(0, 29), None])
                rows.append((sym, day, close, qty, side))
    valued = spark.createDataFrame(
        rows, "simbolo string, data date, valor_fechamento double, quantidade int, "
              "tipo_movimento string")
    got = {r.simbolo: (r.bought, r.sold, r.matched, r.unmatched_sold, r.open_shares,
                       r.realized_gain)
           for r in trades.fifo_realized_gain(valued, valued).collect()}
    want = brute_fifo(rows)
    assert set(got) == set(want)
    for sym, w in want.items():
        g = got[sym]
        assert g[:5] == w[:5], sym
        assert math.isclose(g[5], w[5], rel_tol=1e-9, abs_tol=1e-6), sym


def test_ewma_volatility_exact_on_long_series(spark):
    """A 30,000-day series (beyond where decay^-k overflows) matches the recursion."""
    rng = random.Random(7)
    start = dt.date(1900, 1, 1)
    rows = [(start + dt.timedelta(days=d), "LONG", rng.gauss(0, 0.02)) for d in range(30000)]
    rows[12000] = (rows[12000][0], "LONG", 0.0)
    rows += [(start, "ONE", 0.05)]
    df = spark.createDataFrame(rows, "data date, simbolo string, ret double")
    got = {(r.data, r.simbolo): r.ewma_vol for r in series.ewma_volatility(df).collect()}
    want, v = {}, None
    for d, s, r in rows[:-1]:
        v = r * r if v is None else 0.94 * v + 0.06 * r * r
        want[(d, s)] = math.sqrt(v)
    want[(start, "ONE")] = 0.05
    assert set(got) == set(want)
    for k, w in want.items():
        assert math.isclose(got[k], w, rel_tol=1e-9, abs_tol=1e-12), k


def test_fifo_counts_shares_without_a_bar(spark):
    day = dt.date(2024, 1, 2)
    schema = "simbolo string, data date, tipo_movimento string, quantidade int"
    # Made-up trades: AAA's second buy and all of BBB's trades have no bar.
    staged = spark.createDataFrame([("AAA", day, "buy", 5), ("AAA", day + dt.timedelta(days=1), "buy", 7),
                                    ("BBB", day, "sell", 3)], schema)
    valued = staged.where("simbolo = 'AAA' and quantidade = 5").selectExpr("*", "10D as valor_fechamento")
    got = {r.simbolo: (r.bought, r.sold, r.unpriced_bought, r.unpriced_sold, r.realized_gain)
           for r in trades.fifo_realized_gain(valued, staged).collect()}
    assert got == {"AAA": (5, 0, 7, 0, 0.0), "BBB": (0, 0, 0, 3, 0.0)}


def test_dividend_adjustment_of_a_long_series(spark):
    rng = random.Random(3)
    start = dt.date(1990, 1, 1)
    rows = [(start + dt.timedelta(days=i), "LONG", rng.uniform(10, 20), 0.01 if i % 60 == 7 else 0.0)
            for i in range(10_000)]
    df = spark.createDataFrame(rows, "data date, simbolo string, Close double, Dividends double")
    got = {r.data: r.adj_factor for r in series.dividend_adjusted(df).collect()}
    factor = 1.0
    for i in reversed(range(len(rows))):
        assert math.isclose(got[rows[i][0]], factor, rel_tol=1e-9)
        if i and rows[i][3]:
            factor *= 1 - rows[i][3] / rows[i - 1][2]
    assert len(got) == len(rows)


def test_asof_price_with_a_far_off_trade_day(spark):
    bars = spark.createDataFrame([(dt.date(2024, 1, 2), "AAA", 10.0), (dt.date(2024, 1, 5), "AAA", 12.0)],
                                 "data date, simbolo string, Close double")
    # Made-up trades, one with a mistyped year.
    ledger = spark.createDataFrame([(d, "AAA", "buy", 2) for d in
                                    ("2024-01-01", "2024-01-04", "2024-01-05", "9999-12-31", "9999-12-31")]
                                   + [("2024-01-04", "BBB", "buy", 1)],
                                   "Date string, simbolo string, actions string, quantity int")
    got = sorted((str(r.data), r.simbolo, r.Close, r.valor) for r in trades.trade_asof_price(bars, ledger).collect()
                 if r.Close is not None)
    assert got == [("2024-01-04", "AAA", 10.0, 20.0), ("2024-01-05", "AAA", 12.0, 24.0)] \
        + [("9999-12-31", "AAA", 12.0, 24.0)] * 2
    assert trades.trade_asof_price(bars, ledger).count() == 6
