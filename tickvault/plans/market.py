"""Reports over the price feed, the trade ledger and the symbol list.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the raw
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import assign, bars, dates, marts, staging
from tickvault.functions.columns import trading_day
from tickvault.sources.symbols import audit_symbol_lines, symbol_universe
from tickvault.sources.tables import Feeds


def listed_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean set of listed symbols from the symbol list lines."""
    return symbol_universe(Feeds(spark, base_dir).symbol_lines)


def symbol_list_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every symbol list line with its stripped symbol and a status."""
    return audit_symbol_lines(Feeds(spark, base_dir).symbol_lines)


def current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current bar per symbol and trading day, with its delivery count."""
    return bars.current_bar_table(Feeds(spark, base_dir).price_feed)


def price_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars of exactly the listed symbols, in provider layout."""
    f = Feeds(spark, base_dir)
    # The list cuts the feed before its deliveries are resolved to bars.
    listed = f.price_feed.join(symbol_universe(f.symbol_lines), "simbolo", "left_semi")
    return bars.extract_bars(bars.current_bars(listed, with_versions=False))


def all_extracted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars of every symbol, in provider layout."""
    return bars.extract_bars(
        bars.current_bars(Feeds(spark, base_dir).price_feed, with_versions=False))


def trailing_prices(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31",
                    months: int = 12) -> DataFrame:
    """Current bars (all symbols) inside the look-back ending at ``as_of``."""
    feed = bars.trailing(Feeds(spark, base_dir).price_feed, as_of, months)
    return bars.extract_bars(bars.current_bars(feed, with_versions=False))


def missing_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols with no usable bar in the feed (exact match)."""
    f = Feeds(spark, base_dir)
    usable = (f.price_feed.select("simbolo", trading_day("Date").alias("d"))
              .where(F.col("simbolo").isNotNull() & F.col("d").isNotNull())
              .select("simbolo"))
    return symbol_universe(f.symbol_lines).join(usable, "simbolo", "left_anti")


def keyed_assignment(spark: SparkSession, base_dir: str, seed: int = 1) -> DataFrame:
    """Current bars (all symbols) with a repeatable side and quantity."""
    return assign.assign_side_and_quantity(all_extracted_bars(spark, base_dir), seed)


def derived_ledger(spark: SparkSession, base_dir: str, seed: int = 2) -> DataFrame:
    """One synthetic trade per current bar, drawn under its own seed."""
    return assign.derive_ledger(all_extracted_bars(spark, base_dir), seed)


def staged_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price staging over every landed bar."""
    return staging.stage_prices(Feeds(spark, base_dir).price_feed)


def staged_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade staging over every ledger row."""
    return staging.stage_trades(Feeds(spark, base_dir).operacoes)


def staged_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile staging over every seed row."""
    return staging.stage_profiles(Feeds(spark, base_dir).info)


def _current_staged(spark: SparkSession, base_dir: str, listed: bool) -> DataFrame:
    f = Feeds(spark, base_dir)
    current = bars.current_bars(f.price_feed, with_versions=False)
    if listed:
        current = current.join(symbol_universe(f.symbol_lines), "simbolo", "left_semi")
    return current.select(
        "data", F.col("Open").alias("valor_abertura"), F.col("High").alias("maior_valor"),
        F.col("Low").alias("menor_valor"), F.col("Close").alias("valor_fechamento"),
        "simbolo")


def valued_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade joined to the current bar of its symbol and day."""
    stg_t = _current_staged(spark, base_dir, listed=False)
    stg_o = staging.stage_trades(Feeds(spark, base_dir).operacoes)
    return marts.value_trades(stg_t, stg_o)


def latest_trade_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest day on which a trade meets a current bar of a listed symbol."""
    stg_t = _current_staged(spark, base_dir, listed=True)
    stg_o = staging.stage_trades(Feeds(spark, base_dir).operacoes)
    return marts.latest_trade_date(stg_t, stg_o)


def latest_day_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: value and gain of every trade on the latest joined day."""
    stg_t = _current_staged(spark, base_dir, listed=True)
    stg_o = staging.stage_trades(Feeds(spark, base_dir).operacoes)
    return marts.latest_day_mart(stg_t, stg_o)


def calendar_from_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar spanning the least to the greatest valid day of the feed."""
    days = Feeds(spark, base_dir).price_feed.select(trading_day("Date").alias("d"))
    bounds = days.agg(F.min("d").alias("start_date"), F.max("d").alias("end_date"))
    return dates.calendar_between(bounds)


def calendar_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default calendar dimension, 2020-01-01 to 2026-12-31."""
    return dates.calendar_dimension(spark)
