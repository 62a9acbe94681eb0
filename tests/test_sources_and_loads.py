"""Sinks and sources round-trip exactly; loads refuse empty input before writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tickvault import schemas
from tickvault.plans import market
from tickvault.plans.loads import EmptyInputError, extract_price_bars, price_load, profile_load
from tickvault.session import fresh_dir
from tickvault.sources.catalog import replace_table
from tickvault.sources.symbol_folders import read_symbol_folders, write_symbol_folders
from tickvault.sources.tables import Feeds


def test_symbol_folders_keep_names_exactly(spark):
    rows = [("2024-01-02 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, s)
            for s in ["0050", "BRK.A", "abc", "ABC", "7203.T", "X-Y"]]
    rows.append(rows[0])  # a repeated row inside one folder is kept
    df = spark.createDataFrame(rows, "Date string, Open double, High double, Low double, "
                                     "Close double, simbolo string")
    root = f"{fresh_dir(spark, 'folders')}/bars"
    write_symbol_folders(df, root)
    back = read_symbol_folders(spark, root)
    assert back.schema["simbolo"].dataType == StringType()
    assert sorted(back.collect()) == sorted(df.collect())
    # A filter on the folder column prunes folders instead of reading them.
    plan = back.where("simbolo = '0050'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "0050" in plan


SEED_ROWS = [
    # Made up for the test: quotes, commas, line breaks, padding, empty vs null.
    ("2024-01-02", "AAA", " sell", 3),
    ("2024-01-02", "B,B", 'say "hi"', None),
    ("2024-01-03", "C\nC", "", 0),
    ("2024-01-03", None, "BUY ", 29),
    ("2024-01-03", None, "BUY ", 29),
]


def test_replace_table_keeps_only_second_write(spark):
    root = fresh_dir(spark, "replace")
    first = spark.createDataFrame([(1, "a")], "x int, y string")
    second = spark.createDataFrame([("b", 2.5), ("c", None)], "y string, z double")
    replace_table(spark, first, "replaced_twice", root)
    replace_table(spark, second, "replaced_twice", root)
    t = spark.table("replaced_twice")
    assert t.columns == ["y", "z"]
    assert sorted(t.collect(), key=str) == sorted(second.collect(), key=str)


def test_replace_table_can_read_itself(spark):
    root = fresh_dir(spark, "self-replace")
    replace_table(spark, spark.range(3).toDF("n"), "self_read", root)
    replace_table(spark, spark.table("self_read").selectExpr("n + 10 AS n"), "self_read", root)
    assert sorted(r.n for r in spark.table("self_read").collect()) == [10, 11, 12]


def _files(root: str) -> dict:
    out = {}
    for d, _, fs in os.walk(root):
        for f in fs:
            p = os.path.join(d, f)
            with open(p, "rb") as fh:
                out[p] = fh.read()
    return out


def test_loads_refuse_empty_input_before_writing(spark):
    prices = spark.createDataFrame(
        [("2024-06-03 00:00:00-05:00", 1.0, 2.0, 0.5, 1.5, 10, 0.0, "AAA", dt.datetime(2024, 6, 4))],
        schemas.PRICE_FEED)
    profiles = spark.createDataFrame(
        [(1, "AAA", dt.datetime(2024, 6, 4), '{"longName": "A"}')], schemas.PROFILE_FEED)
    good = spark.createDataFrame([(1, "AAA")], schemas.SYMBOL_LINES)
    blank = spark.createDataFrame([(1, "   "), (2, ""), (3, "\t")], schemas.SYMBOL_LINES)
    unknown = spark.createDataFrame([(1, "ZZZ")], schemas.SYMBOL_LINES)
    root = fresh_dir(spark, "guard")
    local = root.replace("file:", "")
    price_load(spark, good, prices, f"{root}/ledger", root, as_of="2024-12-31",
               table="guard_tickers")
    profile_load(spark, good, profiles, f"{root}/info", root)
    before = {p: b for p, b in _files(local).items() if "/landing/" not in p}
    for lines in (blank, unknown):
        with pytest.raises(EmptyInputError):
            price_load(spark, lines, prices, f"{root}/ledger", root, as_of="2024-12-31",
                       table="guard_tickers")
        with pytest.raises(EmptyInputError):
            profile_load(spark, lines, profiles, f"{root}/info", root)
    after = {p: b for p, b in _files(local).items() if "/landing/" not in p}
    assert after == before
    assert spark.table("guard_tickers").count() == 1


def test_blank_and_padded_symbol_lines(spark):
    from tickvault.sources.symbols import symbol_universe
    lines = spark.createDataFrame(
        [(1, " AAA "), (2, "AAA"), (3, ""), (4, " BBB3.SA\t"), (5, "   "), (6, "7203.T")],
        schemas.SYMBOL_LINES)
    assert sorted(r.simbolo for r in symbol_universe(lines).collect()) == ["7203.T", "AAA", "BBB3.SA"]


def test_validation_splits_clean_and_quarantine(spark, data_root):
    from tickvault.plans.validation import validate_price_feed, validate_profile_payloads
    from tickvault.sources.tables import Feeds
    f = Feeds(spark, f"{data_root}/odd")
    split = validate_price_feed(spark, f.price_feed, fresh_dir(spark, "validate"))
    total = f.price_feed.count()
    clean, held = split.clean.count(), split.quarantine.count()
    assert clean + held == total == split.checked.count()
    assert split.clean.where("reason IS NOT NULL").isEmpty()
    assert split.quarantine.where("reason IS NULL").isEmpty()
    counts = {r.verdict: r.rows for r in split.counts.collect()}
    assert sum(counts.values()) == total and counts.get("clean", 0) == clean
    pay = validate_profile_payloads(spark, f.profile_feed, fresh_dir(spark, "validate-pay"))
    assert pay.quarantine.where("status <> 'unparsable'").isEmpty()
    assert "payload" in pay.quarantine.columns
    assert pay.quarantine.count() + pay.clean.count() == f.profile_feed.count()


def test_trailing_filter_reaches_the_scan_below_the_aggregate(spark, data_root):
    base = f"{data_root}/sf0.001"
    _, extracted = extract_price_bars(Feeds(spark, base).symbol_lines, Feeds(spark, base).price_feed, "2024-12-31")
    for out in (market.trailing_prices(spark, base), extracted):
        execution = out._jdf.queryExecution()
        assert "GreaterThanOrEqual(Date,2024-01-01), LessThan(Date,2025-01-01)" in execution.executedPlan().toString()
        above, _, below = execution.optimizedPlan().toString().partition("Aggregate")
        assert "Filter" not in above and "Join" not in above and "Filter" in below
