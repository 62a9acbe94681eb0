"""Per-symbol bar series kept as one folder per symbol.

A series store holds ``<root>/simbolo=<symbol>/`` folders of Parquet files
with the bar columns only; the symbol lives in the folder name.  Reading the
root as one partitioned dataset stacks every folder into a single table in
one distributed scan: the file listing is parallel, each file is a task, and
a filter on ``simbolo`` prunes whole folders without opening them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tickvault import schemas

SERIES_COLUMNS = ["Date", "Open", "High", "Low", "Close"]


def series_schema(symbol_column: str = "simbolo") -> StructType:
    """Bar columns plus the folder-name column, declared as text.

    Declaring the folder column as text keeps the name exactly as written:
    without it, partition discovery would read a folder ``simbolo=0050`` as
    the integer 50.
    """
    fields = [f for f in schemas.PRICE_FEED.fields if f.name in SERIES_COLUMNS]
    return StructType(fields + [StructField(symbol_column, StringType(), True)])


def read_symbol_folders(spark: SparkSession, root: str,
                        symbol_column: str = "simbolo") -> DataFrame:
    """Every stored bar of every symbol folder under ``root``, tagged with its symbol."""
    return (spark.read.schema(series_schema(symbol_column))
            .option("basePath", root).parquet(root)
            .select(*SERIES_COLUMNS, symbol_column))


def write_symbol_folders(bars: DataFrame, root: str, symbol_column: str = "simbolo") -> None:
    """Store ``bars`` as one folder per symbol, replacing the folders of the symbols it holds.

    The rows are clustered by symbol first so each task writes the files of a
    few folders instead of every task opening a file in every folder.
    """
    (bars.select(*SERIES_COLUMNS, symbol_column)
     .repartition(symbol_column)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(symbol_column).parquet(root))
