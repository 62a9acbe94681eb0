"""Catalog tables and views: replace, publish, list and drop.

A table is replaced by writing the new rows to a fresh folder first and only
then pointing the table name at it.  A failed write therefore leaves the old
table readable, and a table can be replaced from a query that reads itself.
Where the columns stay the same, the name is never dropped either: at any
moment it holds the old rows or the new ones.

Names may be qualified by a schema (``public.tickers``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Replace catalog table ``name`` with the rows of ``df``; returns the table.

    Data lands in ``<root>/<name>/v-<id>`` as Parquet, then the name points there.
    """
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return point_table(spark, name, path)


def point_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make catalog table ``name`` the rows of the Parquet folder ``path``, without copying them."""
    columns = [(f.name, f.dataType) for f in spark.read.parquet(path).schema]
    if _is_table(spark, name) and columns == [(f.name, f.dataType) for f in spark.table(name).schema]:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:  # other columns make it another table
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def _is_table(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType in ("EXTERNAL", "MANAGED")


def publish_view(df: DataFrame, name: str) -> None:
    """Make ``df`` queryable by ``name`` for this session."""
    df.createOrReplaceTempView(name)


def publish_persistent(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Publish ``df`` as a table that outlives the session (materialised)."""
    spark.catalog.dropTempView(name)
    return replace_table(spark, df, name, root)


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Store ``query`` as a view that outlives the session and reads its tables anew each time."""
    if _is_table(spark, name):
        spark.sql(f"DROP TABLE {quoted(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {query}")


def drop_owned(spark: SparkSession, views: list[str], tables: list[str], schema: str | None = None) -> None:
    """Drop the named objects, views before tables; others are untouched.

    A model may be stored as a view or as a table, so each is dropped as what
    it is.  With ``schema``, only objects of that schema go, and no temporary
    view does.
    """
    names = [*views, *tables]
    if schema is None:
        for v in views:
            spark.catalog.dropTempView(v)
    else:
        names = [f"{schema}.{n}" for n in names]
    kinds = {n: spark.catalog.getTable(n).tableType for n in names if spark.catalog.tableExists(n)}
    for name in sorted(kinds, key=lambda n: kinds[n] != "VIEW"):
        spark.sql(f"DROP {'VIEW' if kinds[name] == 'VIEW' else 'TABLE'} IF EXISTS {quoted(name)}")


def list_objects(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """The tables and views of a schema: name, kind and whether temporary.

    Without ``schema``, those of the current one and the session's temporary
    views.  Built from ``SHOW TABLES`` (tables and views) and ``SHOW VIEWS``
    (views only), both catalog scans that return DataFrames.
    """
    where = f" IN {quoted(schema)}" if schema else ""
    tables = spark.sql(f"SHOW TABLES{where}").select(F.col("tableName").alias("name"), "isTemporary")
    views = spark.sql(f"SHOW VIEWS{where}").select(F.col("viewName").alias("name"))
    kind = F.when(F.col("v").isNotNull(), F.lit("view")).otherwise(F.lit("table"))
    out = (tables.join(views.withColumn("v", F.lit(True)), "name", "left")
           .select("name", kind.alias("kind"), F.col("isTemporary").alias("temporary")))
    return out.where("NOT temporary") if schema else out


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)
