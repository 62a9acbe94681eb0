"""Declared schemas of the raw feeds and the published models.

Types are declared rather than inferred because inference changes answers:
a zoned ``Date`` text read as a timestamp moves Tokyo bars to the previous
day, and an employee count read as an integer rejects '164000.0'.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


SYMBOL_LINES = _schema(("line_no", LongType()), ("line", StringType()))

PRICE_FEED = _schema(
    ("Date", StringType()), ("Open", DoubleType()), ("High", DoubleType()),
    ("Low", DoubleType()), ("Close", DoubleType()), ("Volume", LongType()),
    ("Dividends", DoubleType()), ("simbolo", StringType()),
    ("fetched_at", TimestampType()))

PRICE_TICKS = _schema(
    ("tick_id", LongType()), ("simbolo", StringType()), ("ts", TimestampType()),
    ("price", DoubleType()), ("size", IntegerType()),
    ("received_at", TimestampType()))

OPERACOES = _schema(
    ("Date", StringType()), ("simbolo", StringType()),
    ("actions", StringType()), ("quantity", IntegerType()))

PROFILE_FEED = _schema(
    ("fetch_id", LongType()), ("ticker", StringType()),
    ("fetched_at", TimestampType()), ("payload", StringType()))

INFO = _schema(
    ("ticker", StringType()), ("longName", StringType()), ("country", StringType()),
    ("industry", StringType()), ("sector", StringType()),
    ("fullTimeEmployees", StringType()))

TICKERS = _schema(
    ("Date", StringType()), ("Open", DoubleType()), ("High", DoubleType()),
    ("Low", DoubleType()), ("Close", DoubleType()), ("simbolo", StringType()),
    ("actions", StringType()), ("quantity", IntegerType()))

STG_TICKERS = _schema(
    ("data", DateType()), ("valor_abertura", DoubleType()),
    ("maior_valor", DoubleType()), ("menor_valor", DoubleType()),
    ("valor_fechamento", DoubleType()), ("simbolo", StringType()))

STG_OPERACOES = _schema(
    ("data", DateType()), ("simbolo", StringType()),
    ("tipo_movimento", StringType()), ("quantidade", IntegerType()))

STG_INFO = _schema(
    ("simbolo", StringType()), ("nome", StringType()), ("pais", StringType()),
    ("industria", StringType()), ("setor", StringType()),
    ("colaboradores", LongType()))

CALENDAR = _schema(
    ("date", DateType()), ("year", IntegerType()), ("month", IntegerType()),
    ("day", IntegerType()), ("day_name", StringType()),
    ("iso_weekday", IntegerType()), ("is_weekend", BooleanType()),
    ("week", IntegerType()), ("quarter", IntegerType()))

DM_TICKERS = _schema(
    ("data", DateType()), ("simbolo", StringType()),
    ("valor_abertura", DoubleType()), ("maior_valor", DoubleType()),
    ("menor_valor", DoubleType()), ("quantidade", IntegerType()),
    ("valor", DoubleType()), ("ganho", DoubleType()))

RAW = {
    "symbol_lines": SYMBOL_LINES,
    "price_feed": PRICE_FEED,
    "price_ticks": PRICE_TICKS,
    "operacoes": OPERACOES,
    "profile_feed": PROFILE_FEED,
    "info": INFO,
}
