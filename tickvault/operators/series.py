"""Per-symbol daily series analytics over current bars.

Windows here are partitioned by symbol and ordered by day.  A partition holds
one symbol's daily series (about 250 rows a year), so even the hottest symbol
gives a small, bounded window partition; the tick volume never reaches them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.columns import exchange_class

TRADING_DAYS_PER_YEAR = 252


def _by_symbol() -> Window:
    return Window.partitionBy("simbolo").orderBy("data")


def close_series(current: DataFrame) -> DataFrame:
    """Current bars with a usable close (non-null and positive)."""
    return current.where(F.col("Close").isNotNull() & (F.col("Close") > 0))


def daily_returns(current: DataFrame) -> DataFrame:
    """Close-to-close simple return against the symbol's previous usable close."""
    w = _by_symbol()
    prev = F.lag("Close").over(w)
    return (close_series(current)
            .select("data", "simbolo", "Close", prev.alias("prev_close"))
            .withColumn("ret", F.col("Close") / F.col("prev_close") - 1))


def returns_only(current: DataFrame) -> DataFrame:
    """Rows of ``daily_returns`` with a non-null return."""
    return daily_returns(current).where(F.col("ret").isNotNull())


def moving_average(current: DataFrame, bars: int = 20) -> DataFrame:
    """Simple moving average of the close over this and up to ``bars - 1`` earlier bars."""
    w = _by_symbol().rowsBetween(-(bars - 1), 0)
    n = F.count(F.lit(1)).over(w).cast("int")
    return (close_series(current)
            .select("data", "simbolo", "Close", n.alias("n"),
                    F.avg("Close").over(w).alias(f"sma{bars}"))
            .withColumn("full", F.col("n") == bars))


def rolling_volatility(current: DataFrame, returns: int = 20) -> DataFrame:
    """Annualised sample deviation of the trailing ``returns`` daily returns."""
    w = _by_symbol().rowsBetween(-(returns - 1), 0)
    n = F.count(F.lit(1)).over(w).cast("int")
    sd = F.stddev_samp("ret").over(w) * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR))
    return (returns_only(current)
            .select("data", "simbolo", n.alias("n"), sd.alias("sd"))
            .select("data", "simbolo", "n",
                    F.when(F.col("n") >= 2, F.col("sd")).alias(f"vol{returns}")))


def _last_close_day(current: DataFrame, positive: bool = False) -> DataFrame:
    ok = F.col("Close").isNotNull()
    if positive:
        ok = ok & (F.col("Close") > 0)
    return (current.where(ok).groupBy("simbolo")
            .agg(F.max_by("Close", "data").alias("last_close"),
                 F.max("data").alias("last_day")))


def range_52w(current: DataFrame, months: int = 12) -> DataFrame:
    """One-year high and low as of each symbol's last close, and the close's position."""
    last = _last_close_day(current)
    window = (current.join(last, "simbolo")
              .where((F.col("data") > F.add_months("last_day", -months))
                     & (F.col("data") <= F.col("last_day")))
              .groupBy("simbolo", "last_day", "last_close")
              .agg(F.max("High").alias("high_52w"), F.min("Low").alias("low_52w")))
    span = F.col("high_52w") - F.col("low_52w")
    return window.select(
        "simbolo", "last_day", "last_close", "high_52w", "low_52w",
        F.when(span != 0, (F.col("last_close") - F.col("low_52w")) / span).alias("position"))


def max_drawdown(current: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close, with the peak and trough days."""
    w = _by_symbol()
    whole = Window.partitionBy("simbolo")
    s = (close_series(current)
         .select("simbolo", "data", "Close",
                 F.max("Close").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("peak"))
         .withColumn("dd", F.col("Close") / F.col("peak") - 1)
         .withColumn("mdd", F.min("dd").over(whole)))
    s = s.withColumn("trough_day", F.min(F.when(F.col("dd") == F.col("mdd"), F.col("data"))).over(whole))
    s = s.withColumn("trough_peak", F.max(F.when(F.col("data") == F.col("trough_day"), F.col("peak"))).over(whole))
    return (s.groupBy("simbolo")
            .agg(F.first("mdd").alias("mdd"),
                 F.max(F.when((F.col("data") <= F.col("trough_day"))
                              & (F.col("Close") == F.col("trough_peak")), F.col("data"))).alias("peak_day"),
                 F.first("trough_day").alias("trough_day"))
            .select("simbolo", (F.col("mdd") + F.lit(0.0)).alias("mdd"), "peak_day", "trough_day"))


def _first_last(col: str, order: str) -> list[Column]:
    return [F.min_by(col, F.when(F.col(col).isNotNull(), F.col(order))),
            F.max_by(col, F.when(F.col(col).isNotNull(), F.col(order)))]


def monthly_bars(current: DataFrame) -> DataFrame:
    """Calendar-month bars from daily bars."""
    first_open, _ = _first_last("Open", "data")
    _, last_close = _first_last("Close", "data")
    return (current.withColumn("month", F.trunc("data", "month"))
            .groupBy("simbolo", "month")
            .agg(first_open.alias("Open"), F.max("High").alias("High"),
                 F.min("Low").alias("Low"), last_close.alias("Close"),
                 F.sum("Volume").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("days")))


def weekly_bars(current: DataFrame) -> DataFrame:
    """ISO-week bars from weekday daily bars (2024-12-30 is 2025 week 1)."""
    iso_wd = F.weekday("data") + 1
    first_open, _ = _first_last("Open", "data")
    _, last_close = _first_last("Close", "data")
    return (current.where(~iso_wd.isin(6, 7))
            .withColumn("iso_year", F.year(F.date_add("data", (F.lit(4) - iso_wd).cast("int"))).cast("int"))
            .withColumn("week", F.weekofyear("data").cast("int"))
            .withColumn("week_start", F.date_sub("data", (iso_wd - 1).cast("int")))
            .groupBy("simbolo", "iso_year", "week")
            .agg(F.min("week_start").alias("week_start"),
                 first_open.alias("Open"), F.max("High").alias("High"),
                 F.min("Low").alias("Low"), last_close.alias("Close"),
                 F.count(F.lit(1)).alias("days")))


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` largest gains ('up') and losses ('down').

    ``row_number() <= k`` lets Spark insert a partial per-day top-k before the
    shuffle, so a day's full cross-section never has to sit in one task.
    """
    day = Window.partitionBy("data")
    up = (returns.withColumn("rank", F.row_number().over(day.orderBy(F.col("ret").desc(), "simbolo")))
          .where(F.col("rank") <= k).withColumn("side", F.lit("up")))
    down = (returns.withColumn("rank", F.row_number().over(day.orderBy(F.col("ret").asc(), "simbolo")))
            .where(F.col("rank") <= k).withColumn("side", F.lit("down")))
    cols = ["data", "side", F.col("rank").cast("int").alias("rank"), "simbolo", "ret"]
    return up.select(*cols).unionByName(down.select(*cols))


def dividend_adjusted(current: DataFrame) -> DataFrame:
    """Back-adjusted closes: each close times the product of later dividend factors."""
    w = _by_symbol()
    prev = F.lag("Close").over(w)
    div = F.coalesce("Dividends", F.lit(0.0))
    raw = F.when((div > 0) & prev.isNotNull(), F.lit(1.0) - div / prev)
    s = (close_series(current).select("data", "simbolo", "Close", "Dividends", raw.alias("raw"))
         .withColumn("bad_dividend", F.coalesce(F.col("raw") <= 0, F.lit(False)))
         .withColumn("f", F.when(F.col("raw").isNull() | (F.col("raw") <= 0), F.lit(1.0))
                     .otherwise(F.col("raw"))))
    # A running product from the last day backwards, up to the day after.
    later = (Window.partitionBy("simbolo").orderBy(F.desc("data"))
             .rowsBetween(Window.unboundedPreceding, 0))
    s = s.withColumn("from_here", F.product("f").over(later))
    return (s.withColumn("adj_factor", F.coalesce(F.lead("from_here").over(w), F.lit(1.0)))
            .select("data", "simbolo", "Close", "Dividends", "adj_factor",
                    (F.col("Close") * F.col("adj_factor")).alias("adj_close"), "bad_dividend"))


def ewma_volatility(returns: DataFrame, decay: float = 0.94, block: int = 512) -> DataFrame:
    """RiskMetrics volatility: v1 = r1^2, vt = decay * v(t-1) + (1 - decay) * rt^2.

    The recursion is unrolled so no per-row loop runs.  Each symbol's returns
    are cut into blocks of ``block`` rows; inside a block the variance started
    from zero is a running sum of rj^2 / decay^i scaled back by decay^i, where
    i counts rows from the block start, so the weights stay small however long
    the series is.  What earlier blocks carry in is folded from their final
    within-block values (carry = carry * decay^block + block end), a list of
    one value per earlier block of the same symbol.  All windows share the
    per-symbol partitioning, so this adds no shuffle.
    """
    k = F.row_number().over(_by_symbol())
    s = (returns.select("data", "simbolo", "ret", k.alias("k"))
         .withColumn("b", F.floor((F.col("k") - 1) / block))
         .withColumn("i", F.col("k") - F.col("b") * block))
    lam = F.lit(decay)
    sq = F.col("ret") * F.col("ret")
    term = F.when(F.col("k") == 1, sq).otherwise(F.lit(1 - decay) * sq) * F.pow(lam, -F.col("i"))
    in_block = Window.partitionBy("simbolo", "b").orderBy("k")
    s = s.withColumn("w", F.pow(lam, F.col("i")) * F.sum(term).over(
        in_block.rowsBetween(Window.unboundedPreceding, 0)))
    block_end = F.when(F.col("i") == block, F.col("w"))
    ends = F.collect_list(block_end).over(
        Window.partitionBy("simbolo").orderBy("k").rowsBetween(Window.unboundedPreceding, -1))
    carry = F.aggregate(ends, F.lit(0.0), lambda acc, x: acc * F.lit(decay ** block) + x)
    v = F.pow(lam, F.col("i")) * carry + F.col("w")
    return s.select("data", "simbolo", "ret", F.sqrt(v).alias("ewma_vol"))


def trailing_dividend_yield(current: DataFrame, months: int = 12) -> DataFrame:
    """Dividends of the trailing year over the last positive close."""
    last = _last_close_day(current, positive=True)
    return (current.join(last, "simbolo")
            .where((F.col("data") > F.add_months("last_day", -months))
                   & (F.col("data") <= F.col("last_day")))
            .groupBy("simbolo", "last_day", "last_close")
            .agg(F.sum(F.coalesce("Dividends", F.lit(0.0))).alias("dividends"))
            .select("simbolo", "last_day", "last_close", "dividends",
                    (F.col("dividends") / F.col("last_close")).alias("yield")))


def market_beta(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Beta and correlation of each symbol to the equal-weighted market return.

    The market series has one row per day, so it is small and bounded by the
    calendar; it is joined back on the day.
    """
    market = returns.groupBy("data").agg(F.avg("ret").alias("mkt"))
    joined = returns.join(market, "data")
    g = (joined.groupBy("simbolo")
         .agg(F.count(F.lit(1)).alias("n"),
              F.covar_samp("ret", "mkt").alias("cov"),
              F.var_samp("mkt").alias("var_m"),
              F.var_samp("ret").alias("var_r"),
              F.corr("ret", "mkt").alias("corr")))
    ok = (F.col("n") >= min_days) & (F.col("var_m") != 0) & (F.col("var_r") != 0)
    return g.select("simbolo", "n",
                    F.when(ok, F.col("cov") / F.col("var_m")).alias("beta"),
                    F.when(ok, F.col("corr")).alias("corr"))


def return_quantiles(returns: DataFrame, qs=(0.01, 0.05, 0.5, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of daily returns per exchange class.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is one partial aggregation; ``accuracy`` bounds the rank error at
    ``n / accuracy``.
    """
    g = (returns.withColumn("exchange", exchange_class("simbolo"))
         .groupBy("exchange")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("ret", list(qs), accuracy).alias("vals")))
    return (g.select("exchange", "n", F.posexplode("vals").alias("i", "value"))
            .select("exchange", F.element_at(F.array(*[F.lit(float(q)) for q in qs]),
                                             F.col("i") + 1).alias("q"), "n", "value"))


def liquidity_rank(current: DataFrame, bars: int = 20) -> DataFrame:
    """Average daily traded value over each symbol's last ``bars`` bars, ranked.

    The per-symbol cut uses ``row_number() <= bars``, which Spark turns into a
    partial top-k before the shuffle.  The final ranking across symbols is a
    distributed numbering (see ``global_row_number``).
    """
    from tickvault.operators.ranking import global_row_number

    ok = current.where(F.col("Close").isNotNull() & F.col("Volume").isNotNull())
    rn = F.row_number().over(Window.partitionBy("simbolo").orderBy(F.col("data").desc()))
    recent = ok.withColumn("rn", rn).where(F.col("rn") <= bars)
    adv = (recent.groupBy("simbolo")
           .agg(F.avg(F.col("Close") * F.col("Volume")).alias("adv"),
                F.count(F.lit(1)).cast("int").alias("days")))
    return global_row_number(adv, [F.col("adv").desc(), F.col("simbolo").asc()]).select(
        "simbolo", "adv", "days", "rank")


def sector_relative_strength(current: DataFrame, info: DataFrame) -> DataFrame:
    """Each symbol's return over its bars against the mean return of its sector.

    The sector is the greatest one that the symbol's profiles name; symbols
    without one are 'Unknown' and compared with nothing.  A symbol with a
    single bar has no return and doesn't count in its sector's mean.
    """
    ends = close_series(current).groupBy("simbolo").agg(
        F.min("data").alias("first_day"), F.max("data").alias("last_day"),
        F.min_by("Close", "data").alias("first"), F.max_by("Close", "data").alias("last"))
    sectors = (info.where(F.col("sector") != "N/A").groupBy(F.col("ticker").alias("simbolo"))
               .agg(F.max("sector").alias("setor")))
    rows = ends.join(sectors, "simbolo", "left").select(
        "simbolo", F.coalesce("setor", F.lit("Unknown")).alias("setor"), "first_day", "last_day",
        F.when(F.col("first_day") < F.col("last_day"), F.col("last") / F.col("first") - 1).alias("ret"))
    means = rows.groupBy("setor").agg(F.count("ret").alias("symbols"), F.avg("ret").alias("mean"))
    sector_ret = F.when(F.col("setor") != "Unknown", F.col("mean"))
    return rows.join(means, "setor").select("simbolo", "setor", "first_day", "last_day", "ret", "symbols",
                                            sector_ret.alias("sector_ret"), (F.col("ret") - sector_ret).alias("relative"))
