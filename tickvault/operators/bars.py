"""Daily bars: resolving the landed feed and rolling prints up to bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.columns import local_day, nan_to_null, offset_text, trading_day

PRICES = ["Open", "High", "Low", "Close"]
BAR_COLUMNS = ["Date", "Open", "High", "Low", "Close", "simbolo"]


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a typed trading day ``data`` and NaN prices as null.

    Rows without a symbol or a valid day cannot be keyed and are dropped.
    """
    return (feed
            .select(trading_day("Date").alias("data"), "simbolo", "Date",
                    *[nan_to_null(p).alias(p) for p in PRICES],
                    "Volume", "Dividends", "fetched_at")
            .where(F.col("data").isNotNull() & F.col("simbolo").isNotNull()))


def newest_fetch_order_columns() -> list[str]:
    return ["fetched_at", "Close", "High", "Low", "Open", "Volume", "Dividends"]


def newest_fetch_order() -> Column:
    """Which delivery of a bar is current: latest fetch, then greatest prices.

    Struct comparison puts null fields lowest, which is the tie-break rule.
    Dividends come last so that fully tied deliveries resolve the same way on
    every run; ``current_bars`` adds the Date text after them.
    """
    return F.struct(*newest_fetch_order_columns())


def current_bars(feed: DataFrame, with_versions: bool = True) -> DataFrame:
    """One current bar per (data, simbolo): the newest fetch wins.

    A grouped ``max_by`` aggregates partially on the map side before the
    shuffle, so a bar delivered many times moves once per map task.  Keys are
    (day, symbol), which bounds a group at one bar's deliveries even for the
    hottest symbol.
    """
    rows = typed_feed(feed)
    value = F.struct("Date", *PRICES, "Volume", "Dividends", "fetched_at")
    # Deliveries equal in every ordered column may still differ in their Date
    # text (another zone offset); the greatest text wins so Date is repeatable.
    order = F.struct(*newest_fetch_order_columns(), "Date")
    aggs = [F.max_by(value, order).alias("bar")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = rows.groupBy("data", "simbolo").agg(*aggs)
    cols = ["data", "simbolo", "bar.Date", *[f"bar.{p}" for p in PRICES],
            "bar.Volume", "bar.Dividends", "bar.fetched_at"]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def current_bar_table(feed: DataFrame) -> DataFrame:
    """Current bars with the columns of the ``current_bars`` report."""
    return current_bars(feed).select(
        "data", "simbolo", *PRICES, "Volume", "Dividends", "fetched_at", "versions")


def extract_bars(current: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Current bars of the listed symbols, in provider column layout.

    The symbol list is joined as a left semi join.  Adaptive execution turns
    it into a broadcast when the list measures small at runtime and keeps a
    shuffle join when it does not, so no size is assumed here.
    """
    bars = current
    if symbols is not None:
        bars = bars.join(symbols.select("simbolo"), "simbolo", "left_semi")
    return bars.select(*BAR_COLUMNS)


def trailing(feed: DataFrame, as_of: str, months: int = 12) -> DataFrame:
    """Feed rows with ``as_of - months < day <= as_of`` (calendar-month arithmetic).

    Deliveries of one bar share its day, so cutting the feed before bars are
    resolved gives the same bars and sorts and shuffles only the window.  The
    range on the raw text reaches the Parquet scan, which skips row groups.
    """
    end = F.lit(as_of).cast("date")
    start = F.add_months(end, -months)
    day, text = trading_day("Date"), F.col("Date")
    return feed.where((text >= F.date_add(start, 1).cast("string")) & (text < F.date_add(end, 1).cast("string"))
                      & (day > start) & (day <= end))


def usable_prints(ticks: DataFrame, require_positive_size: bool = False) -> DataFrame:
    """Prints with a finite positive price (and optionally a positive size)."""
    ok = F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0)
    if require_positive_size:
        ok = ok & F.col("size").isNotNull() & (F.col("size") > 0)
    return ticks.where(ok)


def dedup_prints(ticks: DataFrame) -> DataFrame:
    """Keep one copy of each redelivered print.

    Copies share every column, so any copy will do; the shuffle is on
    ``tick_id``, which spreads evenly no matter how hot a symbol is.
    """
    return ticks.dropDuplicates(["tick_id"])


def roll_daily_bars(prints: DataFrame) -> DataFrame:
    """OHLC bar per (simbolo, exchange-local day) from deduplicated prints.

    Open is the earliest print by (ts, tick_id), Close the latest; min_by and
    max_by are partial aggregates, so the hot symbol's prints are combined on
    the map side and only one row per map task and (symbol, day) shuffles.
    """
    order = F.struct("ts", "tick_id")
    return (prints
            .withColumn("day", local_day("ts", "simbolo"))
            .groupBy("simbolo", "day")
            .agg(F.min_by("price", order).alias("Open"),
                 F.max("price").alias("High"),
                 F.min("price").alias("Low"),
                 F.max_by("price", order).alias("Close"),
                 F.sum("size").cast("bigint").alias("volume"),
                 F.count(F.lit(1)).alias("prints"))
            .select(F.concat(F.col("day").cast("string"), F.lit(" 00:00:00"),
                             offset_text("simbolo")).alias("Date"),
                    "simbolo", "day", "Open", "High", "Low", "Close",
                    "volume", "prints"))


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Daily bars rolled up from raw prints: usable, deduplicated, aggregated."""
    return roll_daily_bars(dedup_prints(usable_prints(ticks)))


def backfilled(current: DataFrame, tick_bars: DataFrame) -> DataFrame:
    """Current bars, with those that are absent or lack a price taken whole from prints where there are any.

    ``source`` says where a bar comes from; prices of both sides are never mixed.
    """
    feed = current.select("data", "simbolo", F.struct(*PRICES, F.col("Volume").alias("volume")).alias("feed"))
    ticks = tick_bars.select(F.col("day").alias("data"), "simbolo", F.struct(*PRICES, "volume").alias("ticks"))
    prices = F.array(*[F.col(f"feed.{p}") for p in PRICES])
    from_feed = F.col("ticks").isNull() | F.forall(prices, lambda p: p.isNotNull())
    bar = F.when(from_feed, F.col("feed")).otherwise(F.col("ticks"))
    return (feed.join(ticks, ["data", "simbolo"], "full")
            .select("data", "simbolo", bar.alias("bar"), F.when(from_feed, "feed").otherwise("ticks").alias("source"))
            .select("data", "simbolo", "bar.*", "source"))
