"""The symbol list: raw text lines to a clean universe of symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.columns import strip_unicode


def read_symbol_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 symbol file (or folder of files) as ``(line_no, line)``.

    ``spark.read.text`` splits on LF, CR and CRLF on any Hadoop filesystem.
    ``line_no`` is a unique increasing id in file order, enough to tell which
    of two equal lines came first.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("line_no"),
                    F.col("value").alias("line")))


def symbol_universe(lines: DataFrame, keep_blank_and_repeats: bool = False) -> DataFrame:
    """One row per listed symbol from ``(line_no, line)`` rows.

    Lines are stripped of surrounding Unicode whitespace; blank lines are
    dropped and a symbol listed twice appears once, unless
    ``keep_blank_and_repeats`` asks for every line as written.  Case and inner
    characters are kept ('qzx' and 'QZX' are different symbols).
    """
    stripped = lines.select(strip_unicode("line").alias("simbolo"))
    if keep_blank_and_repeats:
        return stripped
    return stripped.where(F.col("simbolo") != "").distinct()


def audit_symbol_lines(lines: DataFrame) -> DataFrame:
    """Explain every line: 'ok', 'padded', 'blank' or 'duplicate'.

    A line is a duplicate when a line with a smaller ``line_no`` strips to the
    same symbol.  The first line of each symbol is found with a grouped min,
    which partially aggregates before the shuffle, instead of a window that
    would sort every line of a symbol together.
    """
    stripped = lines.select("line_no", "line", strip_unicode("line").alias("simbolo"))
    first = (stripped.where(F.col("simbolo") != "")
             .groupBy("simbolo").agg(F.min("line_no").alias("first_line_no")))
    return (stripped.join(first, "simbolo", "left")
            .select(
                "line_no", "simbolo",
                F.when(F.col("simbolo") == "", "blank")
                 .when(F.col("line_no") > F.col("first_line_no"), "duplicate")
                 .when(F.col("line") != F.col("simbolo"), "padded")
                 .otherwise("ok").alias("status")))
