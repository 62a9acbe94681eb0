"""Intraday print processing: redeliveries, VWAP, lateness, activity, outliers.

Prints are the largest table and one symbol holds about a tenth of them, so
nothing here groups by symbol alone: deduplication shuffles on ``tick_id``
(uniform), and per-(symbol, day) aggregates are partial aggregates that
combine on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.columns import exchange_class, local_day, local_seconds
from tickvault.operators.bars import dedup_prints, usable_prints


def tick_dedup(ticks: DataFrame) -> DataFrame:
    """One row per tick_id: the earliest-received copy, with the copy count."""
    row = F.struct("simbolo", "ts", "price", "size", "received_at")
    return (ticks.groupBy("tick_id")
            .agg(F.min_by(row, F.col("received_at")).alias("r"),
                 F.count(F.lit(1)).alias("copies"))
            .select("tick_id", "r.simbolo", "r.ts", "r.price", "r.size", "r.received_at",
                    "copies"))


def daily_vwap(ticks: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and exchange-local day."""
    prints = dedup_prints(usable_prints(ticks, require_positive_size=True))
    return (prints.withColumn("day", local_day("ts", "simbolo"))
            .groupBy("simbolo", "day")
            .agg(F.sum("size").cast("bigint").alias("shares"),
                 F.sum(F.col("price") * F.col("size")).alias("notional"))
            .withColumn("vwap", F.col("notional") / F.col("shares")))


def late_tick_report(ticks: DataFrame, threshold_s: int = 60) -> DataFrame:
    """Prints, late prints and the worst delay per symbol and local day."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return (dedup_prints(ticks)
            .withColumn("day", local_day("ts", "simbolo"))
            .withColumn("delay_us", delay)
            .groupBy("simbolo", "day")
            .agg(F.count(F.lit(1)).alias("prints"),
                 F.count(F.when(F.col("delay_us") > threshold_s * 1_000_000, 1)).alias("late"),
                 F.max("delay_us").alias("max_us"))
            .select("simbolo", "day", "prints", "late",
                    F.when(F.col("max_us") >= 0, F.floor(F.col("max_us") / 1_000_000))
                    .otherwise(F.ceil(F.col("max_us") / 1_000_000)).cast("bigint").alias("max_delay_s")))


def intraday_activity_profile(ticks: DataFrame, bucket_minutes: int = 30) -> DataFrame:
    """Share of prints and shares in each local half-hour, per exchange class.

    The bucket counts have at most (classes x buckets per day) rows, so the
    per-class totals are a tiny second aggregation joined back.
    """
    secs = F.pmod(local_seconds("ts", "simbolo"), F.lit(86400))
    b = F.floor(secs / (bucket_minutes * 60)) * bucket_minutes
    bucket = F.concat(F.lpad((F.floor(b / 60)).cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((b % 60).cast("string"), 2, "0"))
    counts = (dedup_prints(ticks)
              .select(exchange_class("simbolo").alias("exchange"), bucket.alias("bucket"), "size")
              .groupBy("exchange", "bucket")
              .agg(F.count(F.lit(1)).alias("prints"), F.sum("size").cast("bigint").alias("shares")))
    total = F.sum("prints").over(Window.partitionBy("exchange"))
    return counts.withColumn("share_of_prints", F.col("prints") / total)


def lower_median(prints: DataFrame, keys: list[str], value: str = "price") -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group.

    Values are first counted per (group, value); that partial aggregate
    collapses a hot group's millions of prints to its distinct prices, so the
    ordered window that finds the middle value only sees distinct values.
    """
    counts = prints.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    g = Window.partitionBy(*keys)
    run = F.sum("_c").over(g.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumn("_run", run)
            .withColumn("_n", F.sum("_c").over(g))
            .where(F.col("_run") >= F.ceil(F.col("_n") / 2))
            .groupBy(*keys).agg(F.min(value).alias("median")))


def tick_outliers(ticks: DataFrame, band: float = 0.10) -> DataFrame:
    """Prints more than ``band`` away from their symbol-day lower median."""
    prints = (dedup_prints(ticks)
              .where(F.col("price").isNotNull() & ~F.isnan("price"))
              .withColumn("day", local_day("ts", "simbolo")))
    med = lower_median(prints, ["simbolo", "day"])
    dev = F.col("price") / F.col("median") - 1
    return (prints.join(med, ["simbolo", "day"])
            .where(((F.col("median") > 0) & (F.abs(dev) > band)) | (F.col("price") <= 0))
            .select("tick_id", "simbolo", "day", "price", "median",
                    F.when(F.col("median") != 0, dev).alias("deviation")))


def symbols_per_day(ticks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct symbols printing per UTC day (HyperLogLog++)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return (ticks.select(day.alias("day"), "simbolo")
            .groupBy("day").agg(F.approx_count_distinct("simbolo", rsd).alias("symbols")))


def heavy_symbols(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all print rows, with their counts.

    Per-symbol counts are combined on the map side, so the shuffle moves one
    row per symbol per task; the counts reported are exact, which is within
    any stated approximation bound.
    """
    counts = ticks.groupBy("simbolo").agg(F.count(F.lit(1)).alias("prints"))
    total = ticks.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("prints") >= total * F.lit(share))
