"""Analytic reports over the raw tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the raw
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import (
    backtests, bars, income, learners, marts, peers, profiles, quality, risk, series, table_profile, ticks, trades,
    valuation,
)
from tickvault.plans import market
from tickvault.sources.symbols import symbol_universe
from tickvault.sources.tables import FEED_TABLES, Feeds


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars.current_bars(Feeds(spark, base_dir).price_feed, with_versions=False)


def _returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.returns_only(_current(spark, base_dir))


# Price series -------------------------------------------------------------

def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close return per symbol and day."""
    return series.daily_returns(_current(spark, base_dir))


def moving_average_20d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-bar moving average of the close."""
    return series.moving_average(_current(spark, base_dir), 20)


def rolling_volatility_20d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised twenty-return volatility."""
    return series.rolling_volatility(_current(spark, base_dir), 20)


def rolling_52w_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-year high/low range at each symbol's last close."""
    return series.range_52w(_current(spark, base_dir))


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough fall per symbol."""
    return series.max_drawdown(_current(spark, base_dir))


def monthly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar-month bars."""
    return series.monthly_bars(_current(spark, base_dir))


def weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """ISO-week bars."""
    return series.weekly_bars(_current(spark, base_dir))


def top_movers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five biggest gainers and losers per day."""
    return series.top_movers(_returns(spark, base_dir), 5)


def dividend_adjusted_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividend back-adjusted closes."""
    return series.dividend_adjusted(_current(spark, base_dir))


def adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars back-adjusted for stock splits and cash dividends."""
    return valuation.adjusted_bars(_current(spark, base_dir), Feeds(spark, base_dir).split_feed)


def ewma_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially weighted volatility, decay 0.94."""
    return series.ewma_volatility(_returns(spark, base_dir), 0.94)


def trailing_dividend_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing twelve-month dividend yield."""
    return series.trailing_dividend_yield(_current(spark, base_dir))


def market_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beta and correlation to the equal-weighted market."""
    return series.market_beta(_returns(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate return percentiles per exchange class."""
    return series.return_quantiles(_returns(spark, base_dir))


def crossover_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a 20/50-bar moving-average crossover rule earned per symbol, against holding it."""
    return backtests.crossover_backtest(adjusted_bars(spark, base_dir), 20, 50)


def closest_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five symbols whose daily returns correlate most with each symbol's own."""
    n_symbols = Feeds(spark, base_dir).price_feed.agg(F.approx_count_distinct("simbolo")).first()[0]
    return peers.closest_peers(_returns(spark, base_dir), n_symbols, k=5, min_days=60)


def liquidity_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols ranked by average daily traded value over their last twenty bars."""
    return series.liquidity_rank(_current(spark, base_dir), 20)


def missing_trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekdays inside a symbol's span with no bar."""
    return quality.missing_trading_days(Feeds(spark, base_dir).price_feed)


# Prints -------------------------------------------------------------------

def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily OHLC bars rolled up from prints."""
    return bars.daily_bars_from_ticks(Feeds(spark, base_dir).price_ticks)


def tick_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prints with redeliveries removed."""
    return ticks.tick_dedup(Feeds(spark, base_dir).price_ticks)


def daily_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    """VWAP per symbol and local day."""
    return ticks.daily_vwap(Feeds(spark, base_dir).price_ticks)


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival lateness per symbol and local day."""
    return ticks.late_tick_report(Feeds(spark, base_dir).price_ticks, 60)


def intraday_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-hour activity shares per exchange class."""
    return ticks.intraday_activity_profile(Feeds(spark, base_dir).price_ticks)


def tick_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prints far from their symbol-day median."""
    return ticks.tick_outliers(Feeds(spark, base_dir).price_ticks)


def approx_symbols_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct printing symbols per UTC day."""
    return ticks.symbols_per_day(Feeds(spark, base_dir).price_ticks)


def approx_heavy_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols with at least 1% of all print rows."""
    return ticks.heavy_symbols(Feeds(spark, base_dir).price_ticks)


def bar_tick_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider bars against print-derived bars."""
    f = Feeds(spark, base_dir)
    return quality.bar_tick_reconciliation(
        bars.current_bars(f.price_feed, with_versions=False), bars.daily_bars_from_ticks(f.price_ticks))


# Quality ------------------------------------------------------------------

def price_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row with the first rule it breaks; clean and quarantined rows
    are also published as the tables price_feed_clean and price_feed_quarantine."""
    from tickvault.plans.validation import validate_price_feed
    from tickvault.session import fresh_dir
    return validate_price_feed(spark, Feeds(spark, base_dir).price_feed,
                               fresh_dir(spark, "price-validation")).checked


def price_revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol-days whose bar was revised."""
    return quality.price_revisions(Feeds(spark, base_dir).price_feed)


def universe_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which feeds hold each listed symbol."""
    f = Feeds(spark, base_dir)
    return quality.universe_coverage(symbol_universe(f.symbol_lines), f.price_feed,
                                     f.price_ticks, f.operacoes, f.profile_feed)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, distinct values, padding and range of every column of the landed tables."""
    f = Feeds(spark, base_dir)
    return table_profile.profile_tables({name: getattr(f, name) for name in FEED_TABLES})


def trades_without_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows that cannot be priced."""
    f = Feeds(spark, base_dir)
    return trades.trades_without_bars(f.price_feed, f.operacoes)


# Ledger -------------------------------------------------------------------

def net_position_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net shares per symbol after all trades."""
    return trades.net_positions(Feeds(spark, base_dir).operacoes)


def position_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily holdings valued at the close."""
    f = Feeds(spark, base_dir)
    return trades.position_history(bars.current_bars(f.price_feed, with_versions=False), f.operacoes)


def daily_mark_to_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily P&L of the ledger's holdings marked at each close, per symbol and in total."""
    return trades.mark_to_market(position_history(spark, base_dir))


def portfolio_value_usd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily value of the ledger's holdings per currency, converted to US dollars."""
    f = Feeds(spark, base_dir)
    return valuation.portfolio_value(_current(spark, base_dir), f.operacoes, f.listings, f.fx_quotes)


def portfolio_tail_risk(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31", percent: int = 5) -> DataFrame:
    """What the holdings of day ``as_of`` would lose on the worst days of the year before it."""
    f, current = Feeds(spark, base_dir), _current(spark, base_dir)
    holdings = risk.holdings_on(current, f.operacoes, f.listings, f.fx_quotes, as_of)
    return risk.tail_risk(current, holdings, as_of, percent=percent)


def dividend_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash dividends earned by the ledger's holdings, per symbol and ex-day."""
    f = Feeds(spark, base_dir)
    return income.dividend_income(_current(spark, base_dir), f.operacoes, f.split_feed, f.listings, f.fx_quotes)


def gain_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade value and gain by sector and industry."""
    return trades.gain_by_sector(market.valued_trades(spark, base_dir), Feeds(spark, base_dir).info)


def exposure_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-day mart totals by country."""
    return trades.exposure_by_country(market.latest_day_mart(spark, base_dir), Feeds(spark, base_dir).info)


def daily_trade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced trades per day and side."""
    return trades.daily_trade_summary(market.valued_trades(spark, base_dir))


def gain_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten symbols with the largest total gain."""
    return trades.gain_leaderboard(market.valued_trades(spark, base_dir), 10)


def trade_asof_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades priced at the latest bar on or before their day."""
    f = Feeds(spark, base_dir)
    return trades.trade_asof_price(bars.current_bars(f.price_feed, with_versions=False), f.operacoes)


def gain_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How later price corrections changed each day's trade value and gain."""
    return trades.gain_restatement(Feeds(spark, base_dir).price_feed, market.staged_trades(spark, base_dir))


def sector_relative_strength(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31",
                             months: int = 12) -> DataFrame:
    """Each symbol's trailing return against its sector's mean."""
    f = Feeds(spark, base_dir)
    current = bars.current_bars(bars.trailing(f.price_feed, as_of, months), with_versions=False)
    return series.sector_relative_strength(current, f.info)


def fifo_realized_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realized gain per symbol under FIFO lot matching."""
    return trades.fifo_realized_gain(market.valued_trades(spark, base_dir), market.staged_trades(spark, base_dir))


# Profiles -----------------------------------------------------------------

def profile_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest usable profile of each listed symbol, six fields."""
    f = Feeds(spark, base_dir)
    return profiles.extract_profiles(f.profile_feed, symbol_universe(f.symbol_lines))


def keyed_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed symbol: latest payload or the reason its fetch failed."""
    f = Feeds(spark, base_dir)
    return profiles.fetch_results(f.profile_feed, symbol_universe(f.symbol_lines))


def profile_payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every profile payload; unparsable payloads are also set aside in
    the table profile_feed_quarantine."""
    from tickvault.plans.validation import validate_profile_payloads
    from tickvault.session import fresh_dir
    split = validate_profile_payloads(spark, Feeds(spark, base_dir).profile_feed,
                                      fresh_dir(spark, "payload-validation"))
    return split.checked.select("fetch_id", "ticker", "status", "missing", "symbol_mismatch")


def profile_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated history of profile versions."""
    return profiles.profile_history(Feeds(spark, base_dir).profile_feed)


def profile_seed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed fields that disagree with the latest provider profiles."""
    f = Feeds(spark, base_dir)
    return profiles.seed_drift(f.info, f.profile_feed)


def sector_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and employees by country, sector and industry with subtotals."""
    from tickvault.operators.staging import stage_profiles
    from tickvault.operators.rollups import sector_rollup as rollup
    return rollup(stage_profiles(Feeds(spark, base_dir).info))



# Learned reports ----------------------------------------------------------

def return_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols grouped by k-means over their year of daily-return behaviour."""
    return learners.return_clusters(_returns(spark, base_dir))


def next_day_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each symbol's next close is above its latest close."""
    return learners.next_day_direction(_current(spark, base_dir))


def sector_from_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector predicted from summary text for profiles that name none."""
    return learners.sector_from_summary(
        profiles.parsed_profiles(Feeds(spark, base_dir).profile_feed))
