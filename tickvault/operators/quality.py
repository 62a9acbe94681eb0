"""Data-quality checks over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.columns import exchange_class, nan_to_null, profile_map, strip_unicode, trading_day
from tickvault.operators.bars import newest_fetch_order

PRICE_RULES = ["symbol", "date", "price_missing", "price_range"]


def quarantine_reason(feed: DataFrame) -> DataFrame:
    """Every feed row with the first validation rule it breaks (null if clean)."""
    day = trading_day("Date")
    prices = ["Open", "High", "Low", "Close"]
    missing = None
    for p in prices:
        c = F.col(p).isNull() | F.isnan(p)
        missing = c if missing is None else (missing | c)
    nonpos = (F.col("Open") <= 0) | (F.col("High") <= 0) | (F.col("Low") <= 0) | (F.col("Close") <= 0)
    bad_range = (nonpos | (F.col("Low") > F.least("Open", "Close"))
                 | (F.col("High") < F.greatest("Open", "Close")))
    reason = (F.when(F.col("simbolo").isNull() | (strip_unicode("simbolo") == ""), "symbol")
              .when(day.isNull() | F.weekday(day).isin(5, 6), "date")
              .when(missing, "price_missing")
              .when(bad_range, "price_range"))
    return feed.select(day.alias("data"), "simbolo", *prices, "fetched_at", reason.alias("reason"))


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per quarantine reason ('clean' for rows that pass)."""
    return (checked.groupBy(F.coalesce("reason", F.lit("clean")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def universe_coverage(symbols: DataFrame, feed: DataFrame, ticks: DataFrame,
                      operacoes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per listed symbol: bar days, distinct prints, trade rows, usable profile.

    Each feed is reduced to one row per symbol by a partial aggregate before it
    meets the symbol list, so the hot symbols cost no more than the others.
    """
    bar_days = (feed.select("simbolo", trading_day("Date").alias("d"))
                .where(F.col("simbolo").isNotNull() & F.col("d").isNotNull())
                .groupBy("simbolo").agg(F.countDistinct("d").alias("bar_days")))
    tick_count = (ticks.select("simbolo", "tick_id").distinct()
                  .groupBy("simbolo").agg(F.count(F.lit(1)).alias("tick_count")))
    trade_rows = (operacoes.where(F.col("simbolo").isNotNull())
                  .groupBy("simbolo").agg(F.count(F.lit(1)).alias("trade_rows")))
    prof = (profiles.where(profile_map("payload").isNotNull())
            .select(F.col("ticker").alias("simbolo")).distinct()
            .withColumn("has_profile", F.lit(True)))
    out = symbols.select("simbolo")
    for t in (bar_days, tick_count, trade_rows, prof):
        out = out.join(t, "simbolo", "left")
    return out.select("simbolo",
                      F.coalesce("bar_days", F.lit(0)).cast("bigint").alias("bar_days"),
                      F.coalesce("tick_count", F.lit(0)).cast("bigint").alias("tick_count"),
                      F.coalesce("trade_rows", F.lit(0)).cast("bigint").alias("trade_rows"),
                      F.coalesce("has_profile", F.lit(False)).alias("has_profile"))


def price_revisions(feed: DataFrame) -> DataFrame:
    """Symbol-days delivered with differing values: first vs current close."""
    raw = ["Open", "High", "Low", "Close", "Volume", "Dividends"]
    rows = (feed.select(trading_day("Date").alias("data"), "simbolo", "fetched_at",
                        F.struct(*raw).alias("values"),
                        *[nan_to_null(p).alias(p) for p in ["Open", "High", "Low", "Close"]],
                        "Volume", "Dividends")
            .where(F.col("data").isNotNull() & F.col("simbolo").isNotNull()))
    # Distinct value tuples: grouping treats null as equal to null and NaN as
    # equal to NaN, while a NaN still differs from a null.
    first_order = F.struct("fetched_at", "Close", "High", "Low", "Open", "Volume")
    g = (rows.groupBy("data", "simbolo")
         .agg(F.count_distinct("values").alias("versions"),
              F.min_by("Close", first_order).alias("first_close"),
              F.max_by("Close", newest_fetch_order()).alias("current_close"),
              F.min("fetched_at").alias("t0"), F.max("fetched_at").alias("t1")))
    change = F.when(F.col("first_close").isNotNull() & F.col("current_close").isNotNull()
                    & (F.col("first_close") != 0),
                    F.col("current_close") / F.col("first_close") - 1)
    hours = (F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(3_600_000_000.0)
    return (g.where(F.col("versions") > 1)
            .select("data", "simbolo", "versions", "first_close", "current_close",
                    change.alias("close_change"), hours.alias("revised_after_h")))


def bar_tick_reconciliation(current: DataFrame, tick_bars: DataFrame, band: float = 0.05) -> DataFrame:
    """Provider bars against bars rolled up from prints, per symbol and day."""
    f = current.select("simbolo", F.col("data").alias("day"), F.col("Close").alias("feed_close"),
                       F.col("High").alias("feed_high"), F.col("Low").alias("feed_low"),
                       F.lit(True).alias("_f"))
    t = tick_bars.select("simbolo", "day", F.col("Close").alias("tick_close"),
                         F.col("High").alias("tick_high"), F.col("Low").alias("tick_low"),
                         F.lit(True).alias("_t"))
    j = f.join(t, ["simbolo", "day"], "full")
    any_null = (F.col("feed_high").isNull() | F.col("tick_high").isNull()
                | F.col("feed_low").isNull() | F.col("tick_low").isNull())
    status = (F.when(F.col("_t").isNull(), "feed_only")
              .when(F.col("_f").isNull(), "ticks_only")
              .when(any_null | (F.col("tick_high") > F.col("feed_high") * (1 + band))
                    | (F.col("tick_low") < F.col("feed_low") * (1 - band)), "mismatch")
              .otherwise("ok"))
    return j.select("simbolo", "day", "feed_close", "tick_close", "feed_high", "tick_high",
                    "feed_low", "tick_low", status.alias("status"))


def missing_trading_days(feed: DataFrame) -> DataFrame:
    """Weekdays between a symbol's first and last bar on which it has no bar.

    A reference day is a weekday on which some symbol of the same exchange
    class has a bar; that table is bounded by (3 classes x calendar days), so
    broadcasting it is safe at any data size.  Each symbol's span is expanded
    to days, which is the same order of size as its bars.
    """
    days = (feed.select("simbolo", trading_day("Date").alias("data"))
            .where(F.col("simbolo").isNotNull() & F.col("data").isNotNull()).distinct()
            .withColumn("cls", exchange_class("simbolo")))
    ref = (days.where(~F.weekday("data").isin(5, 6)).select("cls", "data").distinct())
    spans = days.groupBy("simbolo", "cls").agg(F.min("data").alias("a"), F.max("data").alias("b"))
    inner = spans.where(F.datediff("b", "a") >= 2).select(
        "simbolo", "cls", F.explode(F.sequence(F.date_add("a", 1), F.date_sub("b", 1))).alias("data"))
    candidates = inner.join(F.broadcast(ref), ["cls", "data"], "left_semi")
    return candidates.join(days, ["simbolo", "data"], "left_anti").select("simbolo", "data")
