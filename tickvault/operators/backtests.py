"""Trading rules tried on past prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_LEAD = 1e-9  # how far the short mean must lead, as a share of the long one: more than rounding


def crossover_backtest(adjusted: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """What holding a symbol only while its short moving average leads would have earned.

    ``adjusted`` holds closes that compare over the whole period
    (``valuation.adjusted_bars``).  From a symbol's bar number ``long`` on, a bar
    whose mean close of ``short`` bars exceeds that of ``long`` bars means to
    hold the symbol until the next bar; otherwise cash is held.  Symbols with no
    bar after their first signal are left out.

    All windows share one partitioning and order, and hold one symbol's daily
    bars, so the bars are shuffled and sorted once.
    """
    by_day = Window.partitionBy("simbolo").orderBy("data")
    mean = {n: F.avg("Close").over(by_day.rowsBetween(1 - n, 0)) for n in (short, long)}
    signal = (F.col("bar") >= long) & (mean[short] > mean[long] * (1 + LEAST_LEAD))
    steps = (adjusted.select("simbolo", "data", "Close", F.row_number().over(by_day).alias("bar"))
             .withColumn("signal", signal)
             .withColumn("held", F.lag("signal", 1, False).over(by_day))
             .withColumn("entered", F.col("held") & ~F.lag("signal", 2, False).over(by_day))
             .withColumn("growth", F.col("Close") / F.lag("Close").over(by_day))
             .where(F.col("bar") >= long))
    first, last = F.min_by("Close", "data"), F.max_by("Close", "data")
    return (steps.groupBy("simbolo")
            .agg(F.min("data").alias("first_day"), F.max("data").alias("last_day"),
                 F.count_if("held").alias("bars_held"), F.count_if("entered").alias("entries"),
                 (F.coalesce(F.product(F.when(F.col("held"), F.col("growth"))), F.lit(1.0)) - 1).alias("rule_return"),
                 (last / first - 1).alias("hold_return"))
            .where(F.col("first_day") < F.col("last_day")))
