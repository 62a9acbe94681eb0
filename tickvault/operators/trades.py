"""Ledger analytics: positions, sector and country roll-ups, as-of pricing.

Trades are skewed (hot symbols trade far more than others), so per-symbol
work first aggregates trades to one row per (symbol, day), which combines on
the map side and bounds every later window by the number of trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.columns import gain, strip_unicode, trade_value, trading_day
from tickvault.operators.bars import newest_fetch_order, typed_feed


def normalized_side(column: str = "actions") -> F.Column:
    """'buy' or 'sell' ignoring case and surrounding whitespace; null otherwise."""
    s = F.lower(strip_unicode(column))
    return F.when(s.isin("buy", "sell"), s)


def net_positions(operacoes: DataFrame) -> DataFrame:
    """Net shares per symbol: buys add, sells subtract, other sides are counted apart."""
    rows = (operacoes.where(F.col("simbolo").isNotNull() & F.col("quantity").isNotNull())
            .withColumn("side", normalized_side()))
    q = F.col("quantity").cast("bigint")
    return (rows.groupBy("simbolo")
            .agg(F.coalesce(F.sum(F.when(F.col("side") == "buy", q)), F.lit(0)).alias("bought"),
                 F.coalesce(F.sum(F.when(F.col("side") == "sell", q)), F.lit(0)).alias("sold"),
                 F.count(F.col("side")).alias("trades"),
                 F.count(F.when(F.col("side").isNull(), 1)).alias("other_rows"))
            .select("simbolo", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"),
                    "trades", "other_rows"))


def daily_signed_quantity(operacoes: DataFrame) -> DataFrame:
    """Signed traded quantity per (simbolo, data) for buy and sell rows."""
    rows = (operacoes.where(F.col("simbolo").isNotNull() & F.col("quantity").isNotNull())
            .withColumn("side", normalized_side())
            .withColumn("data", trading_day("Date"))
            .where(F.col("side").isNotNull() & F.col("data").isNotNull()))
    signed = F.when(F.col("side") == "buy", F.col("quantity")).otherwise(-F.col("quantity")).cast("bigint")
    return rows.groupBy("simbolo", "data").agg(F.sum(signed).alias("qty"))


def position_history(current: DataFrame, operacoes: DataFrame) -> DataFrame:
    """Holdings per current bar: cumulative signed quantity up to the bar's day.

    Trade days and bar days are merged in one per-symbol series (bounded by
    trading days) and a running sum carries the position forward.
    """
    daily = daily_signed_quantity(operacoes)
    bars_ = current.select("simbolo", "data", "Close", F.lit(True).alias("is_bar"))
    trades_ = daily.select("simbolo", "data", F.col("qty"), F.lit(False).alias("is_bar"))
    merged = (bars_.withColumn("qty", F.lit(None).cast("bigint"))
              .unionByName(trades_.withColumn("Close", F.lit(None).cast("double"))))
    w = (Window.partitionBy("simbolo").orderBy("data", F.col("is_bar").asc())
         .rowsBetween(Window.unboundedPreceding, 0))
    s = (merged.withColumn("position", F.sum("qty").over(w))
         .withColumn("n_trades", F.count("qty").over(w)))
    return (s.where(F.col("is_bar") & (F.col("n_trades") > 0))
            .select("data", "simbolo", F.col("position").cast("bigint").alias("position"), "Close",
                    trade_value("position", "Close").alias("value")))



def mark_to_market(history: DataFrame) -> DataFrame:
    """Daily profit and loss of held positions marked at the close, per symbol and per day.

    ``history`` is :func:`position_history`.  The mark is the latest non-null
    close on or before the bar.  Trades carry no price and are taken to fill
    at the close, so a day's P&L is what the previous bar's holding earned
    from the previous mark to this one; the first bar of a symbol has none.
    Symbol rows (``level`` 'symbol') are followed by one 'total' row per day
    summing market value and P&L over symbols.  The window reuses the
    per-symbol partitioning and order of the history, and the day totals
    combine on the map side before their small shuffle.
    """
    w = Window.partitionBy("simbolo").orderBy("data")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = history.withColumn("mark", F.last("Close", ignorenulls=True).over(upto))
    per = marked.select(
        F.lit("symbol").alias("level"), "data", "simbolo", "position", "mark",
        (F.col("position") * F.col("mark") + 0.0).alias("market_value"),
        (F.lag("position").over(w) * (F.col("mark") - F.lag("mark").over(w)) + 0.0).alias("pnl"))
    total = (per.groupBy("data")
             .agg(F.sum("market_value").alias("market_value"), F.sum("pnl").alias("pnl"))
             .select(F.lit("total").alias("level"), "data", F.lit(None).cast("string").alias("simbolo"),
                     F.lit(None).cast("bigint").alias("position"),
                     F.lit(None).cast("double").alias("mark"), "market_value", "pnl"))
    return per.unionByName(total)

def pick_info(info: DataFrame, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One info row per ticker: the greatest by ``order_cols`` (nulls lowest)."""
    return (info.groupBy("ticker")
            .agg(F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("p"))
            .select("ticker", *[f"p.{c}" for c in value_cols]))


def _known(c: str) -> F.Column:
    return F.when(F.col(c).isNull() | (F.col(c) == "N/A"), F.lit("Unknown")).otherwise(F.col(c))


def gain_by_sector(valued: DataFrame, info: DataFrame) -> DataFrame:
    """Trade value and gain over all days by sector and industry."""
    chosen = pick_info(info, ["sector", "industry"], ["sector", "industry"]).withColumnRenamed("ticker", "simbolo")
    unknown = (F.col("sector").isNull() | (F.col("sector") == "N/A")
               | F.col("industry").isNull() | (F.col("industry") == "N/A"))
    j = valued.join(chosen, "simbolo", "left")
    return (j.select(F.when(unknown, "Unknown").otherwise(F.col("sector")).alias("setor"),
                     F.when(unknown, "Unknown").otherwise(F.col("industry")).alias("industria"),
                     "valor", "ganho")
            .groupBy("setor", "industria")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.coalesce(F.sum("valor"), F.lit(0.0)).alias("valor"),
                 F.coalesce(F.sum("ganho"), F.lit(0.0)).alias("ganho")))


def exposure_by_country(mart: DataFrame, info: DataFrame) -> DataFrame:
    """Latest-day mart value and gain by company country."""
    chosen = (info.groupBy("ticker").agg(F.max("country").alias("country"))
              .withColumnRenamed("ticker", "simbolo"))
    return (mart.join(chosen, "simbolo", "left")
            .select(_known("country").alias("pais"), "valor", "ganho")
            .groupBy("pais")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.coalesce(F.sum("valor"), F.lit(0.0)).alias("valor"),
                 F.coalesce(F.sum("ganho"), F.lit(0.0)).alias("ganho")))


def daily_trade_summary(valued: DataFrame) -> DataFrame:
    """Priced trades per day, split by the gain rule's side."""
    side = F.when(F.col("tipo_movimento") == "sell", "sell").otherwise("buy")
    return (valued.withColumn("side_class", side)
            .groupBy("data", "side_class")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum("quantidade").cast("bigint").alias("quantity"),
                 F.sum("valor").alias("valor"), F.sum("ganho").alias("ganho")))


def gain_leaderboard(valued: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest total gain.

    ``orderBy().limit(k)`` plans as a distributed take-ordered: each task keeps
    its own top k and only those rows meet in the final step.
    """
    per = (valued.where(F.col("ganho").isNotNull()).groupBy("simbolo")
           .agg(F.sum("ganho").alias("ganho"), F.count(F.lit(1)).alias("trades")))
    top = per.orderBy(F.col("ganho").desc(), F.col("simbolo").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("ganho").desc(), F.col("simbolo").asc()))
                      .cast("int").alias("rank"), "simbolo", "ganho", "trades")


def trade_asof_price(current: DataFrame, operacoes: DataFrame) -> DataFrame:
    """Each trade priced at its symbol's latest bar on or before the trade day.

    Each symbol's bar days and distinct trade days form one series, over which
    the last bar is carried forward; trades then meet it in an equi-join.  No
    row is made for a day without a bar or a trade, however far apart they are.
    """
    trades = (operacoes.select(trading_day("Date").alias("data"), "simbolo", "actions", "quantity")
              .where(F.col("simbolo").isNotNull() & F.col("data").isNotNull()))
    bars = (current.where(F.col("Close").isNotNull())
            .select("simbolo", "data", F.struct(F.col("data").alias("bar_day"), "Close").alias("bar")))
    days = trades.select("simbolo", "data").distinct().withColumn("traded", F.lit(True))
    # One row per symbol and day, so a bar of the trade day itself counts.
    series = bars.join(days, ["simbolo", "data"], "full")
    upto = Window.partitionBy("simbolo").orderBy("data").rowsBetween(Window.unboundedPreceding, 0)
    asof = (series.withColumn("bar", F.last("bar", ignorenulls=True).over(upto)).where("traded")
            .select("simbolo", "data", "bar.bar_day", "bar.Close"))
    j = trades.join(asof, ["simbolo", "data"], "left")
    return j.select("data", "simbolo", "actions", "quantity", "bar_day", "Close",
                    F.datediff("data", "bar_day").cast("int").alias("stale_days"),
                    trade_value("quantity", "Close").alias("valor"))


def trades_without_bars(feed: DataFrame, operacoes: DataFrame) -> DataFrame:
    """Ledger rows that cannot be priced: bad keys or no bar for symbol and day."""
    bar_keys = (feed.select(trading_day("Date").alias("data"), "simbolo")
                .where(F.col("data").isNotNull() & F.col("simbolo").isNotNull()).distinct())
    t = operacoes.select(trading_day("Date").alias("data"), "simbolo", "actions", "quantity")
    bad = t.where(F.col("data").isNull() | F.col("simbolo").isNull()).withColumn("reason", F.lit("bad_key"))
    good = t.where(F.col("data").isNotNull() & F.col("simbolo").isNotNull())
    no_bar = good.join(bar_keys, ["data", "simbolo"], "left_anti").withColumn("reason", F.lit("no_bar"))
    return bad.unionByName(no_bar)


def _side_totals(trades: DataFrame, *keys: str) -> DataFrame:
    """Bought (``b``) and sold (``s``) quantity per key, for rows that have a quantity."""
    side, quantity = normalized_side("tipo_movimento"), F.col("quantidade").cast("bigint")
    total = lambda name: F.coalesce(F.sum(F.when(side == name, quantity)), F.lit(0))
    return (trades.where(quantity.isNotNull() & side.isNotNull()).groupBy(*keys)
            .agg(total("buy").alias("b"), total("sell").alias("s")))


def fifo_realized_gain(valued: DataFrame, staged_trades: DataFrame) -> DataFrame:
    """Realized gain per symbol with first-in-first-out lot matching at bar closes.

    Trades are valued at their bar's close and netted to one buy and one sell
    quantity per (symbol, day); within a day buys are booked before sells and
    sales beyond the shares held are not matched (no short selling).  With B
    and S the running bought and sold totals, the matched total after day d
    is ``M_d = S_d + min(0, min_{k<=d}(B_k - S_k))``; realised gain is the
    matched sale proceeds minus the cost of the first M units bought.

    Trades without a bar to price them take no part in the matching.  The
    columns ``unpriced_bought`` and ``unpriced_sold`` count them, against all
    of ``staged_trades``; a symbol with no other trades has a row of zeros.
    """
    daily = _side_totals(valued.where(F.col("valor_fechamento").isNotNull()),
                         "simbolo", "data", "valor_fechamento").withColumnRenamed("valor_fechamento", "close")
    w = Window.partitionBy("simbolo").orderBy("data")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    # Running totals get their own names: column names resolve case-insensitively.
    t = (daily.withColumn("cum_b", F.sum("b").over(run)).withColumn("cum_s", F.sum("s").over(run))
         .withColumn("short", F.least(F.lit(0), F.min(F.col("cum_b") - F.col("cum_s")).over(run)))
         .withColumn("matched_to", F.col("cum_s") + F.col("short"))
         .withColumn("matched_before", F.coalesce(F.lag("matched_to").over(w), F.lit(0)))
         .withColumn("bought_before", F.col("cum_b") - F.col("b")))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = t.withColumn("matched_total", F.last("matched_to").over(whole))
    consumed = F.greatest(F.lit(0), F.least("cum_b", "matched_total") - F.col("bought_before"))
    per = (t.groupBy("simbolo")
            .agg(F.sum("b").alias("bought"), F.sum("s").alias("sold"),
                 F.max("matched_total").alias("matched"),
                 F.sum((F.col("matched_to") - F.col("matched_before")) * F.col("close"))
                 .alias("proceeds"),
                 F.sum(consumed * F.col("close")).alias("cost"))
            .select("simbolo", "bought", "sold", "matched",
                    (F.col("sold") - F.col("matched")).alias("unmatched_sold"),
                    (F.col("bought") - F.col("matched")).alias("open_shares"),
                    "proceeds", "cost",
                    (F.col("proceeds") - F.col("cost") + F.lit(0.0)).alias("realized_gain")))
    ledger = _side_totals(staged_trades.where(F.col("simbolo").isNotNull()), "simbolo")
    out = ledger.join(per, "simbolo", "left").fillna(0, per.columns[1:])
    return out.select(*per.columns, (F.col("b") - F.col("bought")).alias("unpriced_bought"),
                      (F.col("s") - F.col("sold")).alias("unpriced_sold"))


def gain_restatement(feed: DataFrame, staged_trades: DataFrame) -> DataFrame:
    """Per day: value and gain of its trades at the first delivered and at the current bars.

    One aggregate finds both bars of each symbol and day.  ``restated`` counts
    the trades whose value or gain changed; days without a change stay.
    """
    prices = F.struct("Open", "Close")
    versions = typed_feed(feed).groupBy("data", "simbolo").agg(
        F.min_by(prices, newest_fetch_order()).alias("first"), F.max_by(prices, newest_fetch_order()).alias("current"))
    measures = {f"{name}_{bar}": column for bar in ("first", "current") for name, column in (
        ("valor", trade_value("quantidade", f"{bar}.Close")),
        ("ganho", gain("tipo_movimento", "quantidade", f"{bar}.Open", f"{bar}.Close")))}
    valued = versions.join(staged_trades, ["data", "simbolo"]).select("data", *(c.alias(n) for n, c in measures.items()))
    same = F.col("valor_first").eqNullSafe(F.col("valor_current")) & F.col("ganho_first").eqNullSafe(F.col("ganho_current"))
    return valued.groupBy("data").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(~same).alias("restated"),
        *(F.sum(c).alias(c) for c in ("valor_first", "valor_current", "ganho_first", "ganho_current")))
