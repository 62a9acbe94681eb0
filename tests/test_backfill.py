"""The history of latest-day marts, rebuilt in part.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from tickvault import schemas
from tickvault.plans.backfill import backfill_marts
from tickvault.session import fresh_dir


def _bar(day, fetched, close, symbol="A"):
    return (f"2024-05-0{day} 00:00:00+09:00", 1.0, 9.0, 1.0, close, 5, 0.0, symbol, dt.datetime(2024, 5, fetched, 23, 59))


def _land(spark, feed, trades):
    base = fresh_dir(spark, "backfill-input")
    for name, rows, schema in (("symbol_lines", [(1, " A\r")], schemas.SYMBOL_LINES),
                               ("price_feed", feed, schemas.PRICE_FEED), ("operacoes", trades, schemas.OPERACOES)):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def _values(history):
    return sorted((r.run_day.day, r.data.day, r.valor) for r in history.collect())


def test_each_run_day_sees_what_had_landed(spark):
    feed = [_bar(1, 2, 10.0), _bar(1, 3, 11.0), _bar(4, 3, 40.0), _bar(1, 6, 12.0), _bar(5, 7, 50.0), _bar(6, 7, 60.0, "B"),
            _bar(2, 1, 20.0, "B")]
    trades = [("2024-05-01", "A", "buy", 1), ("2024-05-01", "A", "buy", 1), ("2024-05-04", "A", "sell", 2),
              ("2024-05-06", "B", "buy", 1)]
    root, base = fresh_dir(spark, "backfill"), _land(spark, feed, trades)
    # The bar of the 4th was fetched on the 3rd, but no run before the 4th may see it.
    want = [(2, 1, 10.0)] * 2 + [(3, 1, 11.0)] * 2 + [(6, 4, 80.0), (7, 4, 80.0)]
    assert _values(backfill_marts(spark, base, root)) == want

    # Without the trades of the 1st, the two days built again lose their rows and the others keep theirs.
    fewer = _land(spark, feed, trades[2:])
    again = backfill_marts(spark, fewer, root, only=[dt.date(2024, 5, 2), dt.date(2024, 5, 7)])
    assert _values(again) == want[2:]
    assert _values(backfill_marts(spark, base, root, only=[dt.date(2024, 5, 2)])) == want
    assert _values(backfill_marts(spark, base, root, only=[dt.date(2024, 6, 1)])) == want  # no run day


def test_days_do_not_follow_the_session_time_zone(spark):
    base = _land(spark, [_bar(1, 2, 10.0)], [("2024-05-01", "A", "buy", 1)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = backfill_marts(spark, base, fresh_dir(spark, "backfill")).selectExpr("string(run_day)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in rows] == ["2024-05-02"]
