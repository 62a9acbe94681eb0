"""Staging models: typed days and renamed columns, no filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.columns import nan_to_null, trading_day


def stage_prices(tickers: DataFrame) -> DataFrame:
    """``stg_tickers``: one row per landed bar, repeats and revisions kept."""
    return tickers.select(
        trading_day("Date").alias("data"),
        nan_to_null("Open").alias("valor_abertura"),
        nan_to_null("High").alias("maior_valor"),
        nan_to_null("Low").alias("menor_valor"),
        nan_to_null("Close").alias("valor_fechamento"),
        "simbolo")


def stage_trades(operacoes: DataFrame) -> DataFrame:
    """``stg_operacoes``: typed day; side kept exactly as written."""
    return operacoes.select(
        trading_day("Date").alias("data"),
        "simbolo",
        F.col("actions").alias("tipo_movimento"),
        F.col("quantity").cast("int").alias("quantidade"))


def whole_number(text) -> "F.Column":
    """Text read as a number and kept only when whole: '164000.0' -> 164000.

    'N/A', empty and other text give null.  Going through a decimal accepts a
    trailing '.0' that a direct integer cast would reject.
    """
    d = F.col(text).try_cast("decimal(38,6)") if isinstance(text, str) else text.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def stage_profiles(info: DataFrame) -> DataFrame:
    """``stg_info``: renamed profile seed; 'N/A' text is kept in text columns."""
    return info.select(
        F.col("ticker").alias("simbolo"),
        F.col("longName").alias("nome"),
        F.col("country").alias("pais"),
        F.col("industry").alias("industria"),
        F.col("sector").alias("setor"),
        whole_number("fullTimeEmployees").alias("colaboradores"))
