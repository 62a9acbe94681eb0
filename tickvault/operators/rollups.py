"""Grouping-set roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sector_rollup(stg_info: DataFrame) -> DataFrame:
    """Companies and employees by (country, sector, industry) with subtotals.

    One staged row per symbol (greatest employee count, then name), then a
    ``ROLLUP`` grouping set; ``grouping_id`` tells a rolled-up null from a
    null value, which forms its own group.
    """
    one = (stg_info.groupBy("simbolo")
           .agg(F.max_by(F.struct("pais", "setor", "industria", "colaboradores"),
                         F.struct("colaboradores", "nome")).alias("p"))
           .select("simbolo", "p.*"))
    g = (one.rollup("pais", "setor", "industria")
         .agg(F.count(F.lit(1)).alias("companies"), F.sum("colaboradores").alias("employees"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return g.select("pais", "setor", "industria", level.cast("int").alias("level"),
                    "companies", F.col("employees").cast("bigint").alias("employees"))
