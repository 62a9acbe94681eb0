"""The mart, calendar, symbol list and staged profiles on small cases with known results.

All rows are made up for the test.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.operators import dates, marts, staging
from tickvault.session import fresh_dir
from tickvault.sources.symbols import read_symbol_text, symbol_universe

BARS = [("2024-12-02 00:00:00-05:00", 10.0, 11.0, 9.5, 10.5, "AAA"), ("2024-12-03 00:00:00-05:00", 10.5, 12.5, 10.0, 12.0, "AAA"),
        ("2024-12-04 00:00:00-05:00", 12.0, 13.0, 11.5, 12.5, "AAA"),  # later, but without a trade
        ("2024-12-03 00:00:00-03:00", 20.0, 20.5, 18.5, 19.0, "BBB.SA"), ("2024-12-03 00:00:00+09:00", 100.0, 104.0, 99.0, 102.5, "CCC.T"),
        ("2024-12-02 00:00:00-05:00", 5.0, 5.5, 4.5, 5.25, "DDD"), ("2024-12-03 00:00:00-05:00", 7.0, 7.5, 6.5, None, "EEE"),
        ("2024-12-06 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, None)]
TRADES = [("2024-12-02", "AAA", "buy", 3), ("2024-12-03", "AAA", "sell", 4), ("2024-12-03", "AAA", "buy", 2),
          ("2024-12-03", "BBB.SA", "sell", 10), ("2024-12-03", "BBB.SA", "SELL", 1), ("2024-12-03", "CCC.T", None, 2),
          ("2024-12-03", "CCC.T", "buy", 0), ("2024-12-02", "DDD", "sell", 8), ("2024-12-03", "EEE", "sell", 5),
          ("2024-12-05", "ZZZ", "buy", 1), ("2024-12-06", None, "buy", 1)]


def test_mart_of_the_latest_day_with_a_trade_and_a_bar(spark):
    bars = staging.stage_prices(spark.createDataFrame(BARS, "Date string, Open double, High double, Low double, Close double, simbolo string"))
    trades = staging.stage_trades(spark.createDataFrame(TRADES, schemas.OPERACOES))
    rows = marts.latest_day_mart(bars, trades).collect()
    assert {str(r.data) for r in rows} == {"2024-12-03"}
    assert sorted((r.simbolo, r.valor_abertura, r.quantidade, r.valor, r.ganho) for r in rows) == [
        ("AAA", 10.5, 2, 24.0, -24.0), ("AAA", 10.5, 4, 48.0, 6.0), ("BBB.SA", 20.0, 1, 19.0, -19.0),
        ("BBB.SA", 20.0, 10, 190.0, -10.0), ("CCC.T", 100.0, 0, 0.0, 0.0), ("CCC.T", 100.0, 2, 205.0, -205.0),
        ("EEE", 7.0, 5, None, None)]
    zero = next(r for r in rows if r.quantidade == 0)
    assert math.copysign(1, zero.valor) == math.copysign(1, zero.ganho) == 1
    nothing = marts.latest_day_mart(bars, trades.limit(0))
    assert nothing.isEmpty() and nothing.columns == marts.MART_COLUMNS


def test_calendar(spark):
    days = dates.calendar_dimension(spark)
    counts = days.agg(F.count("*"), F.count(F.when(F.col("is_weekend"), 1)), F.count(F.when(F.col("week") == 53, 1))).first()
    assert tuple(counts) == (2557, 730, 11)
    some = days.where("date IN ('2020-01-01', '2020-02-29', '2021-01-03', '2024-12-30', '2026-12-31')").orderBy("date").collect()
    assert [(str(r.date), *tuple(r)[1:]) for r in some] == [
        ("2020-01-01", 2020, 1, 1, "Wednesday", 3, False, 1, 1), ("2020-02-29", 2020, 2, 29, "Saturday ", 6, True, 9, 1),
        ("2021-01-03", 2021, 1, 3, "Sunday   ", 7, True, 53, 1), ("2024-12-30", 2024, 12, 30, "Monday   ", 1, False, 1, 4),
        ("2026-12-31", 2026, 12, 31, "Thursday ", 4, False, 53, 4)]
    assert dates.calendar_dimension(spark, "2024-01-01", "2024-01-01").count() == 1
    assert dates.calendar_dimension(spark, "2024-01-02", "2024-01-01").isEmpty()


def test_symbol_text_file(spark):
    path = f"{fresh_dir(spark, 'symbols')}/list"
    spark.createDataFrame([("AAA\r\n \tBBB.SA \n\nAAA",)], "value string").coalesce(1).write.text(path)
    assert sorted(r.simbolo for r in symbol_universe(read_symbol_text(spark, path)).collect()) == ["AAA", "BBB.SA"]
