"""Load jobs: symbol list + landed feeds -> tickers table and seed CSVs.

Each load lands its extracted rows in a fresh folder, checks that the symbol
list and the extraction are non-empty, and only then replaces anything, so an
empty or failed extraction leaves the previous outputs untouched.  Landing
also cuts the lineage: both sinks read the landed copy instead of
recomputing the extraction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvault import schemas
from tickvault.functions.columns import trading_day
from tickvault.operators import assign, bars, profiles, valuation
from tickvault.operators.fetch import fetch_with_retries
from tickvault.session import fresh_dir
from tickvault.sources.catalog import replace_table
from tickvault.sources.csv_io import write_csv
from tickvault.sources.symbols import read_symbol_text, symbol_universe
from tickvault.sources.tables import Feeds


class EmptyInputError(RuntimeError):
    """A load found nothing to write; nothing was overwritten."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise ``EmptyInputError`` when ``df`` has no rows (one-row probe job)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty; nothing was written")
    return df


@dataclass
class PriceLoadResult:
    tickers: DataFrame          # the replaced tickers table
    ledger_path: str            # folder of the exported ledger CSV
    missing_symbols: DataFrame  # listed symbols that yielded no bars


@dataclass
class ProfileLoadResult:
    profiles: DataFrame
    csv_path: str
    missing_symbols: DataFrame


def land(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``root`` and read it back.

    Each run lands in its own folder, so a run that fails its checks leaves
    every earlier landing as it was.
    """
    path = f"{root.rstrip('/')}/landing/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def extract_price_bars(symbol_lines: DataFrame, price_feed: DataFrame, as_of: str,
                       months: int = 12) -> tuple[DataFrame, DataFrame]:
    """Listed symbols, and their current bars inside the trailing window.

    Both filters cut the feed before its deliveries are resolved to bars.
    """
    symbols = symbol_universe(symbol_lines)
    listed = bars.trailing(price_feed, as_of, months).join(symbols.select("simbolo"), "simbolo", "left_semi")
    return symbols, bars.extract_bars(bars.current_bars(listed, with_versions=False))


def price_load(spark: SparkSession, symbol_lines: DataFrame, price_feed: DataFrame,
               ledger_path: str, root: str, as_of: str = "2024-12-31",
               seed_tickers: int = 1, seed_ledger: int = 2,
               table: str = "tickers") -> PriceLoadResult:
    """Replace ``table`` with a year of listed bars plus side and quantity,
    and export the derived trade ledger as CSV."""
    symbols, extracted = extract_price_bars(symbol_lines, price_feed, as_of)
    require_rows(symbols, "symbol list")
    landed = land(spark, extracted, root, "bars")
    require_rows(landed, "extracted bars")
    tickers = replace_table(spark, assign.assign_side_and_quantity(landed, seed_tickers),
                            table, f"{root}/tables")
    write_csv(assign.derive_ledger(landed, seed_ledger), ledger_path)
    missing = symbols.join(landed.select("simbolo"), "simbolo", "left_anti")
    return PriceLoadResult(tickers, ledger_path, missing)


def profile_load(spark: SparkSession, symbol_lines: DataFrame, profile_feed: DataFrame,
                 csv_path: str, root: str) -> ProfileLoadResult:
    """Export the six-field profile of every listed symbol as the profile seed CSV."""
    symbols = symbol_universe(symbol_lines)
    require_rows(symbols, "symbol list")
    landed = land(spark, profiles.extract_profiles(profile_feed, symbols), root, "profiles")
    require_rows(landed, "extracted profiles")
    write_csv(landed, csv_path)
    missing = symbols.join(landed.selectExpr("ticker AS simbolo"), "simbolo", "left_anti")
    return ProfileLoadResult(landed, csv_path, missing)


@dataclass
class ProviderLoadResult:
    outcomes: DataFrame  # one row per listed symbol
    bars: DataFrame      # the fetched bars, read by name
    failed: DataFrame    # symbols without an answer, with their last error, read by name


def load_from_provider(spark: SparkSession, symbol_path: str, fetch: Callable[[dict], list[dict]], root: str,
                       details: DataFrame | None = None, retries: int = 1, time_limit: float = 30.0,
                       pause: float = 1.0, table: str = "provider_bars") -> ProviderLoadResult:
    """Fetch the bars of every symbol in a text file from a provider whose calls may fail.

    ``fetch`` gets a dict with ``simbolo`` and the symbol's row of ``details``,
    if given, and returns bars in provider layout.  All answers land once,
    before the bars and the failed symbols are written as ``table`` and
    ``<table>_failed``, so no call is repeated for a second output.  An empty
    list fails before anything is written.
    """
    symbols = require_rows(symbol_universe(read_symbol_text(spark, symbol_path)), "symbol list")
    requests = symbols.repartition("simbolo")  # calls, not bytes, are what takes time
    if details is not None:
        requests = requests.join(details, "simbolo", "left")
    record = StructType([f for f in schemas.TICKERS.fields if f.name in bars.BAR_COLUMNS and f.name != "simbolo"])
    landed = land(spark, fetch_with_retries(requests, fetch, record, retries, time_limit, pause)
                  .select("simbolo", "attempts", "records", "error"), root, "answers")
    rows = landed.select("simbolo", F.explode("records").alias("r")).select("r.*", "simbolo").select(*bars.BAR_COLUMNS)
    days = F.transform("records", lambda r: trading_day(r["Date"]))
    n = F.coalesce(F.size("records"), F.lit(0)).cast("long")
    status = F.when(F.col("records").isNull(), "failed").when(n == 0, "empty").otherwise("ok")
    outcomes = landed.select("simbolo", "attempts", status.alias("status"), F.greatest(n, F.lit(0)).alias("bars"),
                             F.array_min(days).alias("first_day"), F.array_max(days).alias("last_day"))
    tables = f"{root}/tables"
    return ProviderLoadResult(
        outcomes, replace_table(spark, rows, table, tables),
        replace_table(spark, landed.where("records IS NULL").select("simbolo", "attempts", "error"), f"{table}_failed", tables))


def load_daily_rates(spark: SparkSession, fx_quotes: DataFrame, root: str, table: str = "fx_rates") -> DataFrame:
    """Replace ``table`` with one dollar rate per currency and UTC day, gaps carried forward."""
    return replace_table(spark, valuation.carried_rates(fx_quotes), table, f"{root}/tables")


def backfilled_bars(spark: SparkSession, base_dir: str, table: str = "backfilled_bars") -> DataFrame:
    """Replace ``table`` with the current bars, gaps filled from intraday prints."""
    f = Feeds(spark, base_dir)
    rows = bars.backfilled(bars.current_bars(f.price_feed, with_versions=False), bars.daily_bars_from_ticks(f.price_ticks))
    return replace_table(spark, rows, table, fresh_dir(spark, "backfilled-bars"))


def run_price_load(spark: SparkSession, base_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Price load over the raw tables in ``base_dir``; returns the tickers table."""
    f = Feeds(spark, base_dir)
    root = fresh_dir(spark, "price-load")
    return price_load(spark, f.symbol_lines, f.price_feed, f"{root}/operacoes_csv", root,
                      as_of).tickers


def run_profile_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile load over the raw tables in ``base_dir``; returns the exported rows."""
    f = Feeds(spark, base_dir)
    root = fresh_dir(spark, "profile-load")
    res = profile_load(spark, f.symbol_lines, f.profile_feed, f"{root}/info_csv", root)
    return res.profiles
