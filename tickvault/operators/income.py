"""Cash that holdings earn: dividends on positions carried through stock splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.trades import daily_signed_quantity
from tickvault.operators.valuation import daily_rates, is_positive, shares_after_splits, split_lists


def dividend_income(current: DataFrame, operacoes: DataFrame, split_feed: DataFrame, listings: DataFrame,
                    fx_quotes: DataFrame) -> DataFrame:
    """Dividends earned per symbol and ex-day, in the listing currency and in US dollars.

    A dividend is paid on the shares held before its day.  Trades are restated
    to shares of one fixed day, where a running sum can add them up, and the
    sum is turned into shares of the ex-day.  Short positions pay: their amounts
    are negative.
    """
    paid = current.where(is_positive("Dividends")).select("simbolo", "data", F.col("Dividends").alias("dividend"))
    events = (daily_signed_quantity(operacoes).join(paid, ["simbolo", "data"], "full")
              .join(split_lists(split_feed), "simbolo", "left")
              .withColumn("shares", shares_after_splits("splits", F.lit("0001-01-01").cast("date"), F.col("data"))))
    before = Window.partitionBy("simbolo").orderBy("data").rowsBetween(Window.unboundedPreceding, -1)
    held = F.sum(F.col("qty") / F.col("shares")).over(before)  # null before the first trade
    earned = (events.withColumn("position", held * F.col("shares"))
              .where("dividend IS NOT NULL AND position IS NOT NULL")
              .join(listings.select("simbolo", "currency"), "simbolo", "left")
              .withColumn("currency", F.coalesce("currency", F.lit("N/A"))))
    rates = rates_on(earned.select("currency", "data").distinct(), fx_quotes)
    amount = F.col("position") * F.col("dividend") + F.lit(0.0)
    return (earned.join(rates, ["currency", "data"], "left")
            .select("data", "simbolo", "position", "dividend", amount.alias("amount"), "currency", "usd_rate",
                    (amount * F.col("usd_rate")).alias("amount_usd")))


def rates_on(days: DataFrame, fx_quotes: DataFrame) -> DataFrame:
    """``usd_rate`` for distinct (currency, data): the latest usable quote up to the end of that UTC day.

    The dollar is 1.  Windows hold days, however many rows ask for them.
    """
    asked = days.withColumn("asked", F.lit(True)).join(daily_rates(fx_quotes), ["currency", "data"], "full")
    upto = Window.partitionBy("currency").orderBy("data").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.last("usd", ignorenulls=True).over(upto))
    return asked.select("currency", "data", rate.alias("usd_rate"), "asked").where("asked").drop("asked")
