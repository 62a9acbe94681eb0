"""Parquet table scans of the landed feeds.

Scans read through ``spark.read.parquet`` so that column pruning and filter
pushdown reach the files; callers select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ["symbol_lines", "price_feed", "price_ticks", "operacoes", "profile_feed", "info", "split_feed",
               "listings", "fx_quotes"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(base_dir, name))


class Feeds:
    """Lazy accessors for the raw market tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def symbol_lines(self) -> DataFrame:
        return self._t("symbol_lines")

    @property
    def price_feed(self) -> DataFrame:
        return self._t("price_feed")

    @property
    def price_ticks(self) -> DataFrame:
        return self._t("price_ticks")

    @property
    def operacoes(self) -> DataFrame:
        return self._t("operacoes")

    @property
    def profile_feed(self) -> DataFrame:
        return self._t("profile_feed")

    @property
    def info(self) -> DataFrame:
        return self._t("info")

    @property
    def split_feed(self) -> DataFrame:
        return self._t("split_feed")

    @property
    def listings(self) -> DataFrame:
        return self._t("listings")

    @property
    def fx_quotes(self) -> DataFrame:
        return self._t("fx_quotes")
