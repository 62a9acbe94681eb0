"""Ranking helpers that scale past one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows to one task.

    An unpartitioned window would sort the whole table in a single task.
    Instead the rows are range-partitioned and sorted by ``order``, the result
    is checkpointed (so both passes below see the same partitions even if a
    task is retried), each partition's row count becomes an offset, and the
    rank is offset plus the row's position inside its partition.  The offset
    table has one row per partition, so joining it back is bounded.
    """
    ordered = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + within).cast("int"))
            .drop("_part", "_offset"))
