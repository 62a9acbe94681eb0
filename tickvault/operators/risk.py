"""What the ledger's holdings could lose, judged by past price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.series import close_series, returns_only
from tickvault.operators.trades import daily_signed_quantity
from tickvault.operators.valuation import MONEY, daily_rates


def holdings_on(current: DataFrame, operacoes: DataFrame, listings: DataFrame, fx_quotes: DataFrame,
                as_of: str) -> DataFrame:
    """``simbolo`` and ``value_usd`` of every position that is open at the end of day ``as_of``.

    Positions without a price, a listing currency or a rate have no value and
    are left out.
    """
    upto = F.col("data") <= F.lit(as_of).cast("date")
    positions = (daily_signed_quantity(operacoes).where(upto).groupBy("simbolo")
                 .agg(F.sum("qty").alias("position")).where("position <> 0"))
    prices = close_series(current).where(upto).groupBy("simbolo").agg(F.max_by("Close", "data").alias("price"))
    rates = daily_rates(fx_quotes).where(upto).groupBy("currency").agg(F.max_by("usd", "data").alias("usd"))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd"))
    return (positions.join(prices, "simbolo").join(listings.select("simbolo", "currency"), "simbolo")
            .join(rates, "currency", "left")
            .select("simbolo", (F.col("position") * F.col("price") * rate).alias("value_usd"))
            .where("value_usd IS NOT NULL"))


def tail_risk(current: DataFrame, holdings: DataFrame, as_of: str, months: int = 12, percent: int = 5) -> DataFrame:
    """Each holding's mean loss over the days on which the whole portfolio would have lost most.

    Every day of the ``months`` up to ``as_of`` on which a holding has a return
    is a scenario: today's holdings move as prices did on that day.  The worst
    ``percent`` of the scenarios, rounded up, are the tail.  Gains count as
    negative losses.

    Losses are added up per day as decimals, so that their order, and with it
    the choice of the tail, doesn't depend on how Spark deals the rows.  The
    list of scenarios has one entry per day and is kept as a single row.
    """
    end = F.lit(as_of).cast("date")
    returns = returns_only(current).where((F.col("data") > F.add_months(end, -months)) & (F.col("data") <= end))
    moves = (returns.select("simbolo", "data", "ret").join(holdings, "simbolo")
             .select("simbolo", "data", (-F.col("value_usd") * F.col("ret") + 0.0).alias("loss")))
    days = moves.groupBy("data").agg(F.sum(F.col("loss").cast(MONEY)).alias("loss"))
    worst_first = F.sort_array(F.collect_list(F.struct("loss", "data")), asc=False)  # ties: latest day first
    tail = (days.agg(worst_first.alias("days"))
            .select(F.slice("days", 1, F.ceil(F.size("days") * percent / 100).cast("int")).alias("tail"))
            .select(F.size("tail").alias("n"), F.col("tail.data").alias("tail_days"),
                    F.col("tail.loss").cast("array<double>").alias("losses")))
    tail_days = tail.select(F.explode("tail_days").alias("data"))  # at most a few days a year
    lost = (moves.join(F.broadcast(tail_days), "data").groupBy("simbolo").agg(F.sum("loss").alias("lost")))
    total = F.aggregate("losses", F.lit(0.0), lambda a, x: a + x)
    some = F.col("n") > 0
    return (holdings.join(lost, "simbolo", "left").crossJoin(F.broadcast(tail))  # one row
            .select("simbolo", "value_usd", F.when(some, F.coalesce("lost", F.lit(0.0)) / F.col("n")).alias("tail_loss"),
                    F.when(some, total / F.col("n")).alias("portfolio_tail_loss"),
                    F.when(some, F.array_min("losses")).alias("threshold")))
