"""Splits, dividends and currencies, with results worked out by hand.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tickvault import schemas
from tickvault.operators import bars, income

SPLITS = "split_id long, simbolo string, Date string, ratio double, fetched_at timestamp"
QUOTES = "quote_id long, currency string, quoted_at timestamp, usd double"
INF = float("inf")


def day(n: int) -> dt.date:
    return dt.date(2024, 5, n)


def feed(spark, *rows):
    """Current bars from (day of May, symbol, close[, dividend])."""
    rows = [(f"{day(d)} 00:00:00-05:00", c, c, c, c, 600, (*more, 0.0)[0], s, dt.datetime(2024, 6, 1))
            for d, s, c, *more in rows]
    return bars.current_bars(spark.createDataFrame(rows, schemas.PRICE_FEED), with_versions=False)


def test_dividends_are_paid_on_split_positions(spark):
    current = feed(spark, (1, "B3.SA", 90.0, 1.0), (6, "B3.SA", 30.0, 0.5), (8, "B3.SA", 30.0, 2.0), (9, "X", 5.0, 1.0), (9, "N", 1.0, 1.0))
    trades = spark.createDataFrame([
        ("2024-05-01", "B3.SA", "buy", 4), ("2024-05-04", "B3.SA", "buy", 2), ("2024-05-06", "B3.SA", "sell", 20),
        ("2024-05-09", "N", "buy", 1), ("2024-05-02", "X", "buy", 1), ("2024-05-03", "X", "sell", 1)], schemas.OPERACOES)
    at = dt.datetime(2024, 6, 1)
    splits = spark.createDataFrame([(1, "B3.SA", "2024-05-03", 3.0, at)], SPLITS)
    listings = spark.createDataFrame([("B3.SA", "BRL")], "simbolo string, currency string")
    quotes = spark.createDataFrame([(1, "BRL", dt.datetime(2024, 5, 7), 0.25)], QUOTES)
    got = {(r.simbolo, r.data.day): tuple(r)[2:] for r in
           income.dividend_income(current, trades, splits, listings, quotes).collect()}
    assert got == {("B3.SA", 6): (pytest.approx(14.0), 0.5, pytest.approx(7.0), "BRL", None, None),  # 4 * 3 + 2
                   ("B3.SA", 8): (pytest.approx(-6.0), 2.0, pytest.approx(-12.0), "BRL", 0.25, pytest.approx(-3.0)),
                   ("X", 9): (0.0, 1.0, 0.0, "N/A", None, None)}
