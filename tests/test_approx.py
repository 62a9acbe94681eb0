"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from tickvault.plans import reference_sql, reports


def _con(base: str):
    con = duckdb.connect()
    for t in ["price_feed", "price_ticks"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_symbols_per_day_within_ten_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = dict(_con(base).execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT simbolo) FROM price_ticks "
        "GROUP BY 1").fetchall())
    got = {r.day: r.symbols for r in reports.approx_symbols_per_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.10 * n, day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_symbols_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = _con(base)
    total = con.execute("SELECT count(*) FROM price_ticks").fetchone()[0]
    exact = dict(con.execute(
        "SELECT simbolo, count(*) FROM price_ticks GROUP BY simbolo").fetchall())
    got = {r.simbolo: r.prints for r in reports.approx_heavy_symbols(spark, base).collect()}
    for s, n in exact.items():
        if n >= 0.01 * total:
            assert s in got, s
        if n < 0.005 * total:
            assert s not in got, s
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * total, s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_quantiles_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = _con(base)
    rets = con.execute(reference_sql("daily_returns")).fetchall()
    by_class = {}
    for _d, s, _c, _p, r in rets:
        if r is None:
            continue
        cls = ".SA" if s.endswith(".SA") else ".T" if s.endswith(".T") else "none"
        by_class.setdefault(cls, []).append(r)
    for row in reports.approx_return_quantiles(spark, base).collect():
        values = sorted(by_class[row.exchange])
        n = len(values)
        assert row.n == n
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, (row.exchange, row.q)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n, (row.exchange, row.q)
