"""The warehouse jobs: results worked out by hand, schemas of their own, and refreshes that stop.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tickvault import schemas
from tickvault.plans import validation
from tickvault.plans.loads import EmptyInputError, load_from_provider, price_load, profile_load
from tickvault.session import fresh_dir
from tickvault.sources import catalog

AT = dt.datetime(2024, 7, 1)
PRICES = [("2024-06-03 00:00:00-05:00", 10.0, 12.0, 9.0, 11.0, 5, 0.0, "AAA", AT),
          ("2024-06-04 00:00:00-05:00", 20.0, 22.0, 19.0, 21.0, 5, 0.0, "AAA", AT),
          ("2024-06-04 00:00:00-05:00", 20.0, 22.0, 19.0, 18.0, 5, 0.0, "AAA", AT + dt.timedelta(days=1)),  # corrected
          ("2024-06-04 00:00:00-03:00", 4.0, 5.0, 3.0, float("nan"), 5, 0.0, "BBB3.SA", AT),
          ("2024-06-05 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 5, 0.0, "UNLISTED", AT),
          ("2023-12-31 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 5, 0.0, "AAA", AT)]  # a year and more before
TRADES = [("2024-06-04 00:00:00-05:00", "AAA", "sell", 3), ("2024-06-04 00:00:00-05:00", "AAA", "sell", 3),
          ("2024-06-04 00:00:00-05:00", "AAA", "SELL", 2), ("2024-06-04 00:00:00-03:00", "BBB3.SA", "buy", 1),
          ("2024-06-03 00:00:00-05:00", "AAA", "buy", 1), ("2024-06-05 00:00:00-05:00", "AAA", "buy", 1)]
INFO = [("AAA", "A, \"Co\"", "US", "Oil", "Energy", "164000.0"), ("CCC", None, "N/A", "Oil", "Energy", "N/A")]
MART = [("AAA", 20.0, 2, 36.0, -36.0), ("AAA", 20.0, 3, 54.0, -6.0), ("AAA", 20.0, 3, 54.0, -6.0), ("BBB3.SA", 4.0, 1, None, None)]


@pytest.fixture()
def tables(spark):
    return SimpleNamespace(
        symbol_lines=spark.createDataFrame([(1, " AAA\r"), (2, "BBB3.SA"), (3, ""), (4, "AAA"), (5, "NONE")], schemas.SYMBOL_LINES),
        price_feed=spark.createDataFrame(PRICES, schemas.PRICE_FEED),
        profile_feed=spark.createDataFrame([(1, "AAA", AT, '{"longName": "Ação", "fullTimeEmployees": 7}'),
                                            (2, "ZZZ", AT, '{"longName": "Z"}')], schemas.PROFILE_FEED),
        operacoes=spark.createDataFrame(TRADES, schemas.OPERACOES), info=spark.createDataFrame(INFO, schemas.INFO))


def _mart(df):
    return sorted(((r.simbolo, r.valor_abertura, r.quantidade, r.valor, r.ganho) for r in df.collect()), key=str)


def test_price_load_writes_table_and_ledger(spark, tables):
    root = fresh_dir(spark, "load-by-hand")
    got = price_load(spark, tables.symbol_lines, tables.price_feed, f"{root}/ledger", root, table="load_by_hand")
    # Draws are the first 8 hex digits of MD5('1|side|AAA|2024-06-03') and so on.
    rows = sorted((r.Date[:10], r.simbolo, r.Close, r.actions, r.quantity) for r in got.tickers.where("simbolo = 'AAA'").collect())
    from hashlib import md5

    def draw(seed, purpose, d):
        return int(md5(f"{seed}|{purpose}|AAA|{d}".encode()).hexdigest()[:8], 16)

    def drawn(seed, d):
        return ["buy", "sell"][draw(seed, "side", d) % 2], draw(seed, "qty", d) % 30

    days = ["2024-06-03", "2024-06-04"]
    assert rows == [(d, "AAA", c, *drawn(1, d)) for d, c in zip(days, (11.0, 18.0))]
    ledger = spark.read.option("header", True).csv(got.ledger_path).where("simbolo = 'AAA'").collect()
    assert sorted((r.Date[:10], r.actions, int(r.quantity)) for r in ledger) == [(d, *drawn(2, d)) for d in days]
    assert [r.simbolo for r in got.missing_symbols.collect()] == ["NONE"]


def test_profile_load_fills_gaps(spark, tables):
    root = fresh_dir(spark, "profiles-by-hand")
    got = profile_load(spark, tables.symbol_lines, tables.profile_feed, f"{root}/info", root)
    assert [tuple(r) for r in got.profiles.collect()] == [("AAA", "Ação", "N/A", "N/A", "N/A", "7")]
    assert {r.simbolo for r in got.missing_symbols.collect()} == {"BBB3.SA", "NONE"}


class Unreadable:
    def __getattr__(self, name):
        raise OSError(f"{name} can't be read")


def test_name_stays_while_a_table_is_replaced(spark, monkeypatch):
    root, seen = fresh_dir(spark, "re-pointed"), []
    catalog.replace_table(spark, spark.range(3), "repointed", root)
    real = type(spark).sql

    def watched(self, query, *args, **kwargs):
        seen.append(query.split()[0])
        return real(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", watched)
    assert catalog.replace_table(spark, spark.range(5), "repointed", root).count() == 5
    assert "DROP" not in seen


def test_failing_rows_are_kept_with_their_rule(spark, tables):
    from tickvault.operators import staging
    trades = tables.operacoes.union(spark.createDataFrame([(None, "AAA", None, 1), ("2024-06-04", None, "buy", 1)], schemas.OPERACOES))
    got = validation.check_models(spark, staging.stage_prices(tables.price_feed), staging.stage_trades(trades),
                                  staging.stage_profiles(tables.info.union(tables.info.limit(1))), fresh_dir(spark, "checks"),
                                  table="failing_by_hand")
    assert {(r.model, r.rule): r.failures for r in got.collect()} == {
        ("stg_tickers", "not_null"): 0, ("stg_tickers", "unique"): 2, ("stg_info", "unique"): 2,
        ("stg_operacoes", "not_null"): 2, ("stg_operacoes", "accepted_values"): 2, ("stg_operacoes", "has_price"): 1,
        ("stg_operacoes", "has_profile"): 1}
    row = spark.table("failing_by_hand").where("rule = 'has_price'").select(F.from_json("row", "data date, simbolo string").alias("r"))
    assert [(r.r.data, r.r.simbolo) for r in row.collect()] == [(dt.date(2024, 6, 5), "AAA")]


def test_provider_load_retries_and_reports(spark):
    root = fresh_dir(spark, "provider")
    spark.createDataFrame([("GOOD\r LATE ",), ("DOWN",), ("EMPTY",), ("SLOW",)], "line string").coalesce(1).write.text(f"{root}/list")
    calls = {}

    def fetch(request):
        import time
        symbol = request["simbolo"]
        calls[symbol] = calls.get(symbol, 0) + 1
        if symbol == "DOWN" or symbol == "LATE" and calls[symbol] == 1:
            raise ConnectionError("no answer")
        if symbol == "SLOW":
            time.sleep(3)
        return [] if symbol == "EMPTY" else [{"Date": f"2024-06-0{d} 00:00:00-05:00", "Close": 1.0} for d in (4, 3)]

    got = load_from_provider(spark, f"{root}/list", fetch, f"{root}/load", time_limit=0.5, pause=0.01, table="provider_by_hand")
    days = dt.date(2024, 6, 3), dt.date(2024, 6, 4)
    assert {tuple(r) for r in got.outcomes.collect()} == {
        ("GOOD", 1, "ok", 2, *days), ("LATE", 2, "ok", 2, *days), ("DOWN", 2, "failed", 0, None, None),
        ("EMPTY", 1, "empty", 0, None, None), ("SLOW", 2, "failed", 0, None, None)}
    assert got.bars.count() == 4
    assert {r.simbolo: r.error.split(":")[0] for r in got.failed.collect()} == {"DOWN": "ConnectionError", "SLOW": "TimeoutError"}
    spark.createDataFrame([(" ",)], "line string").write.text(f"{root}/blank")
    with pytest.raises(EmptyInputError):
        load_from_provider(spark, f"{root}/blank", fetch, f"{root}/none")
