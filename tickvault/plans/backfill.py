"""The latest-day mart as it stood on every past run day, kept as one history.

A run on day r saw the bars fetched by the end of r for trading days up to r.
All run days are built in one pass: each bar is resolved to its versions by
fetch day, and a run day takes the version that was newest then.  No feed is
read once per run day.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.columns import gain, trade_value
from tickvault.operators.bars import PRICES, newest_fetch_order, typed_feed
from tickvault.operators.marts import MART_COLUMNS
from tickvault.operators.staging import stage_trades
from tickvault.session import fresh_dir
from tickvault.sources.folders import FolderTable
from tickvault.sources.symbols import symbol_universe
from tickvault.sources.tables import Feeds


def utc_day(instant: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def run_days(price_feed: DataFrame) -> DataFrame:
    """``run_day``: every UTC day on which the feed delivered anything."""
    return price_feed.select(utc_day("fetched_at").alias("run_day")).distinct()


def bar_versions(feed: DataFrame) -> DataFrame:
    """Each bar's versions: the staged prices, and the run days ``since`` (included) to ``until`` (not) that saw them.

    ``until`` is null for the version that is still current.  Deliveries of one
    day combine before the shuffle; a window holds one bar's fetch days.  No
    run sees a bar before the bar's own day.
    """
    price = F.struct(*PRICES)
    daily = (typed_feed(feed).groupBy("data", "simbolo", utc_day("fetched_at").alias("fetched"))
             .agg(F.max_by(price, newest_fetch_order()).alias("p")))
    until = F.lead("fetched").over(Window.partitionBy("data", "simbolo").orderBy("fetched"))
    return (daily.withColumn("until", until).withColumn("since", F.greatest("fetched", "data"))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until")))
            .select("data", "simbolo", F.col("p.Open").alias("valor_abertura"), F.col("p.High").alias("maior_valor"),
                    F.col("p.Low").alias("menor_valor"), F.col("p.Close").alias("valor_fechamento"), "since", "until"))


def marts_by_run_day(days: DataFrame, versions: DataFrame, stg_operacoes: DataFrame) -> DataFrame:
    """``run_day`` and the mart's columns for each of the run ``days``.

    A trading day can be reported from the first run on that sees a bar with a
    trade.  One row lists these firsts, one for each trading day, so it grows
    with the calendar alone; each run day picks its latest from the list.
    """
    traded = stg_operacoes.select("data", "simbolo").where("data IS NOT NULL AND simbolo IS NOT NULL").distinct()
    firsts = (versions.select("data", "simbolo", "since").join(traded, ["data", "simbolo"], "left_semi")
              .groupBy("data").agg(F.min("since").alias("since"))
              .agg(F.collect_list(F.struct("data", "since")).alias("firsts")))
    seen = F.filter("firsts", lambda d: d["since"] <= F.col("run_day"))
    latest = (days.crossJoin(F.broadcast(firsts))  # one row
              .select("run_day", F.array_max(F.transform(seen, lambda d: d["data"])).alias("data")))
    bars = (versions.join(latest, "data")
            .where((F.col("since") <= F.col("run_day")) & (F.col("until").isNull() | (F.col("run_day") < F.col("until")))))
    return (bars.join(stg_operacoes, ["data", "simbolo"])
            .select("run_day", "data", "simbolo", "valor_abertura", "maior_valor", "menor_valor", "quantidade",
                    trade_value("quantidade", "valor_fechamento").alias("valor"),
                    gain("tipo_movimento", "quantidade", "valor_abertura", "valor_fechamento").alias("ganho")))


def backfill_marts(spark: SparkSession, base_dir: str, root: str, only: list[dt.date] | None = None) -> DataFrame:
    """Build the marts of all run days, or of those in ``only``, into the history below ``root``; returns the history.

    The days built replace their own earlier rows and leave all others as they
    were; a stopped run leaves the whole history as it was.  A day without a
    mart is stored as a row without values, which replaces its earlier rows too
    and is left out when the history is read.
    """
    f = Feeds(spark, base_dir)
    days = run_days(f.price_feed)
    if only is not None:
        days = days.where(F.col("run_day").isin(only))
    listed = f.price_feed.join(symbol_universe(f.symbol_lines), "simbolo", "left_semi")
    marts = marts_by_run_day(days, bar_versions(listed), stage_trades(f.operacoes))
    rows = days.join(marts, "run_day", "left").select("run_day", *MART_COLUMNS)
    history = FolderTable(spark, f"{root}/mart_history", "run")
    built = [str(r.run_day) for r in days.collect()]  # one entry for each day that anything was fetched
    if built:
        # Rebalancing keeps a run day in few files and still splits one that is large.
        history.add(rows.withColumn("run", F.col("run_day").cast("string")).hint("rebalance", F.col("run")),
                    "backfill", uuid.uuid4().hex[:12], built)
    return history.read(rows.schema).where("data IS NOT NULL")


def mart_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-day mart of every past run day, built into a new history."""
    return backfill_marts(spark, base_dir, fresh_dir(spark, "mart-backfill"))
