"""Calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2026-12-31"


def calendar_fields(d: Column) -> list[Column]:
    """The calendar columns of a date column ``d``.

    Calendar year beside the ISO week (2021-01-03 is year 2021, week 53);
    ISO weekday Monday=1..Sunday=7; English day name padded to nine characters.
    """
    iso_weekday = (F.weekday(d) + 1).cast("int")
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        iso_weekday.alias("iso_weekday"),
        iso_weekday.isin(6, 7).alias("is_weekend"),
        F.weekofyear(d).alias("week"),
        F.quarter(d).alias("quarter"),
    ]


def calendar_dimension(spark: SparkSession, start_date: str = DEFAULT_START,
                       end_date: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start_date`` to ``end_date``, both included.

    Reversed bounds give no rows.  The day count is computed from the literal
    bounds, so ``spark.range`` generates the days in parallel.
    """
    start = dt.date.fromisoformat(str(start_date)[:10])
    end = dt.date.fromisoformat(str(end_date)[:10])
    n = (end - start).days
    days = spark.range(0, max(n + 1, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return days.select(*calendar_fields(F.col("d")))


def calendar_between(bounds: DataFrame, start_col: str = "start_date",
                     end_col: str = "end_date") -> DataFrame:
    """Calendar rows for bounds held in a one-row DataFrame.

    The guard returns no rows for reversed or null bounds; ``sequence`` alone
    would count backwards.  The row count is bounded by the date span.
    """
    s, e = F.col(start_col), F.col(end_col)
    days = bounds.select(F.explode(
        F.when(e >= s, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))).alias("d"))
    return days.select(*calendar_fields(F.col("d")))
