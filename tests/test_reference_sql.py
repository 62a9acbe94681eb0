"""Each report with a SQL statement of its result equals that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tickvault.plans import backfill, loads, market, reference_sql, reference_sql_names, reports, validation
from tests.conftest import as_multiset, close_rows

TABLES = ["symbol_lines", "price_feed", "price_ticks", "operacoes", "profile_feed", "info",
          "split_feed", "listings", "fx_quotes"]


def _report(name: str):
    if name == "symbol_universe":
        return market.listed_symbols
    for module in (market, reports, validation, loads, backfill):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _duck(base: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    df = _report(name)(spark, base)
    cols, expected = _duck(base, reference_sql(name))
    assert df.columns == cols
    got = as_multiset(df.collect())
    want = as_multiset(expected)
    assert len(got) == len(want)
    assert close_rows(got, want), name
