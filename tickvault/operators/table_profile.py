"""Column profiles: what the values of landed tables look like."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, FloatType, IntegralType, NumericType, StringType, StructField, TimestampNTZType,
    TimestampType,
)

from tickvault.functions.columns import strip_unicode

VALUE = "table_name string, column_name string, kind string, text string, whole long, real double, n long"


def _kind(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return "text"
    return "number" if isinstance(field.dataType, NumericType) else "other"


def _value(field: StructField) -> Column:
    """A value as text, whole or real number, so that different values stay different and null is null in all three."""
    v, kind = F.col(f"`{field.name}`"), field.dataType
    text = whole = real = None
    if isinstance(kind, IntegralType):
        whole = v
    elif isinstance(kind, (DoubleType, FloatType)):
        real = v
    elif isinstance(kind, DateType):
        whole = F.unix_date(v)
    elif isinstance(kind, TimestampType):
        whole = F.unix_micros(v)
    elif isinstance(kind, TimestampNTZType):
        text = v.cast("string")
    else:
        text, real = v.cast("string"), v if isinstance(kind, DecimalType) else None
    parts = [("text", text, "string"), ("whole", whole, "long"), ("real", real, "double")]
    return F.struct(F.lit(field.name).alias("column_name"), F.lit(_kind(field)).alias("kind"),
                    *[(F.lit(None) if c is None else c).cast(t).alias(name) for name, c, t in parts])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, padding and range of every column of the named tables.

    Each table is scanned once and its values are grouped by column and value,
    which combines repeats before the shuffle.  All measures then follow from
    the distinct values and their counts.  A column of a table without rows has
    a row too: every column starts with a null that counts as no row.
    """
    spark = next(iter(tables.values())).sparkSession
    start = [(name, f.name, _kind(f), None, None, None, 0) for name, table in tables.items() for f in table.schema]
    values = [table.select(F.lit(name).alias("table_name"), F.inline(F.array(*[_value(f) for f in table.schema])))
              .withColumn("n", F.lit(1).cast("long")) for name, table in tables.items()]
    counted = (reduce(DataFrame.unionByName, values, spark.createDataFrame(start, VALUE))
               .groupBy("table_name", "column_name", "kind", "text", "whole", "real").agg(F.sum("n").alias("n")))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    is_text, is_nan, stripped = F.col("kind") == "text", F.isnan("real"), strip_unicode("text")
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    number = F.when(~is_nan, F.coalesce("real", F.col("whole").cast("double")))
    measures = {"rows": F.sum("n"), "nulls": rows_where(is_null), "nans": rows_where(is_nan),
                "distinct_values": F.count_if(~is_null)}
    of_text = {"blanks": rows_where(stripped == ""), "padded": rows_where((stripped != "") & (stripped != F.col("text"))),
               "longest": F.max(F.char_length("text")).cast("long")}
    of_numbers = {"least": F.min(number), "greatest": F.max(number)}
    profiles = counted.groupBy("table_name", "column_name", "kind").agg(
        *[c.alias(name) for name, c in {**measures, **of_text, **of_numbers}.items()])
    return profiles.select("table_name", "column_name", *measures, *[F.when(is_text, F.col(c)).alias(c) for c in of_text],
                           *[F.when(F.col("kind") == "number", F.col(c)).alias(c) for c in of_numbers])
