"""Trade marts: trades joined to their bar, valued, and the latest-day cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.columns import gain, trade_value

MART_COLUMNS = ["data", "simbolo", "valor_abertura", "maior_valor", "menor_valor",
                "quantidade", "valor", "ganho"]


def value_trades(stg_tickers: DataFrame, stg_operacoes: DataFrame) -> DataFrame:
    """Every trade joined to its bar on (data, simbolo), with value and gain.

    An inner equi-join: null keys never match and a repeated trade gives a
    repeated row.  Both sides can be large, so the join is left to the
    planner: a shuffle join by default, broadcast when adaptive execution
    measures a side as small, and skewed partitions split at runtime.
    """
    return (stg_tickers.join(stg_operacoes, ["data", "simbolo"], "inner")
            .select("data", "simbolo", "valor_abertura", "maior_valor", "menor_valor",
                    "valor_fechamento", "tipo_movimento", "quantidade",
                    trade_value("quantidade", "valor_fechamento").alias("valor"),
                    gain("tipo_movimento", "quantidade", "valor_abertura",
                         "valor_fechamento").alias("ganho")))


def joined_days(stg_tickers: DataFrame, stg_operacoes: DataFrame) -> DataFrame:
    """Distinct (data, simbolo) keys present on both sides.

    Only the two key columns are read and each side is reduced to its distinct
    keys before the shuffle, so this costs far less than the valued join.
    """
    bar_keys = stg_tickers.select("data", "simbolo").where(
        F.col("data").isNotNull() & F.col("simbolo").isNotNull()).distinct()
    trade_keys = stg_operacoes.select("data", "simbolo").where(
        F.col("data").isNotNull() & F.col("simbolo").isNotNull()).distinct()
    return bar_keys.join(trade_keys, ["data", "simbolo"], "left_semi")


def latest_trade_date(stg_tickers: DataFrame, stg_operacoes: DataFrame) -> DataFrame:
    """One row: the greatest day on which a trade meets a bar (null if none)."""
    return joined_days(stg_tickers, stg_operacoes).agg(F.max("data").alias("max_date"))


def latest_day(stg_tickers: DataFrame, stg_operacoes: DataFrame) -> Column:
    """The latest joined day as a scalar subquery column.

    Used as a filter, the value reaches both scans, so the valued join only
    ever touches one day of bars and trades.
    """
    return latest_trade_date(stg_tickers, stg_operacoes).scalar()


def latest_day_mart(stg_tickers: DataFrame, stg_operacoes: DataFrame) -> DataFrame:
    """``dm_tickers``: value and gain of every trade on the latest joined day."""
    day = latest_day(stg_tickers, stg_operacoes)
    bars = stg_tickers.where(F.col("data") == day)
    trades = stg_operacoes.where(F.col("data") == day)
    return value_trades(bars, trades).select(*MART_COLUMNS)
