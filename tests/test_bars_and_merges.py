"""Current bars and the incremental merges, against a brute-force resolution.

The feed rows are made up for the test: repeated deliveries, ties on
fetch time, NaN prices, a null symbol, a malformed day and a late delivery
that lands in a later batch than the first one.
"""

from __future__ import annotations

import datetime as dt
import math
import pathlib

import pytest

from tickvault import schemas
from tickvault.operators import bars

NAN = float("nan")


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


FEED = [
    # Date text, Open, High, Low, Close, Volume, Dividends, simbolo, fetched_at
    ("2024-03-01 00:00:00-05:00", 10.0, 11.0, 9.0, 10.5, 100, 0.0, "AAA", ts(1)),
    ("2024-03-01 00:00:00-05:00", 10.0, 11.0, 9.0, 10.7, 100, 0.0, "AAA", ts(3)),   # revision
    ("2024-03-01 00:00:00-05:00", 10.0, 11.0, 9.0, 10.6, 100, 0.0, "AAA", ts(3)),   # tie: lower Close
    ("2024-03-04 00:00:00-05:00", NAN, 12.0, 9.5, 11.0, 50, None, "AAA", ts(4)),
    ("2024-03-04 00:00:00-05:00", 10.1, 12.0, 9.5, 11.0, 50, None, "AAA", ts(4)),   # tie: null Open lowest
    ("2024-03-01 00:00:00-03:00", 5.0, 5.5, 4.5, NAN, 10, 0.1, "BBB3.SA", ts(1)),
    ("2024-03-02 00:00:00+09:00", 700.0, 710.0, 690.0, 705.0, 7, 0.0, "7203.T", ts(2)),
    ("2024-03-02 00:00:00+09:00", 700.0, 710.0, 690.0, 705.0, 7, 0.0, "7203.T", ts(2)),  # copy
    ("2024-03-05 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1, 0.0, None, ts(5)),          # no symbol
    ("2024-13-05 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 1, 0.0, "AAA", ts(5)),         # bad day
    ("2024-02-29 00:00:00-05:00", 9.0, 9.5, 8.5, 9.2, 80, 0.0, "AAA", ts(6, 23)),    # late bar
]


def _null_nan(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def brute_current(rows):
    """One row per (day, symbol): latest fetch, then greatest Close, High, Low, Open, Volume."""
    best = {}
    for r in rows:
        d, o, h, lo, c, v, div, s, f = r
        if s is None:
            continue
        try:
            day = dt.date.fromisoformat(d[:10])
        except ValueError:
            continue
        o, h, lo, c = (_null_nan(x) for x in (o, h, lo, c))
        key = (day, s)
        order = (f, *[(x is not None, x if x is not None else 0) for x in (c, h, lo, o, v)])
        if key not in best or order > best[key][0]:
            best[key] = (order, (day, s, o, h, lo, c, v, div, f))
    return sorted(v[1] for v in best.values())


@pytest.fixture()
def feed(spark):
    return spark.createDataFrame(FEED, schemas.PRICE_FEED)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


COLS = ["data", "simbolo", "Open", "High", "Low", "Close", "Volume", "Dividends", "fetched_at"]


def test_current_bars_newest_fetch_wins(feed):
    got = _rows(bars.current_bar_table(feed), COLS)
    assert got == brute_current(FEED)


def test_current_bars_count_deliveries(feed):
    versions = {(r["data"], r["simbolo"]): r["versions"]
                for r in bars.current_bar_table(feed).collect()}
    assert versions[(dt.date(2024, 3, 1), "AAA")] == 3
    assert versions[(dt.date(2024, 3, 2), "7203.T")] == 2


def _merged(root: str) -> list[str]:
    """The batches with a success marker below ``root``, in the order of their merges."""
    return [p.parent.name.split("_")[1] for p in sorted(pathlib.Path(root).glob("*/_SUCCESS"))]


PROFILES = [
    # fetch_id, ticker, fetched_at, payload (made up for the test)
    (1, "AAA", dt.datetime(2024, 1, 5), '{"longName": "A Co", "country": "US", "sector": "Energy",'
                                        ' "industry": "Oil", "fullTimeEmployees": 10}'),
    (2, "AAA", dt.datetime(2024, 2, 5), '{"longName": "A Corp", "country": "US", "sector": null}'),
    (3, "AAA", dt.datetime(2024, 2, 5), '{"longName": "A Corp 2"}'),                 # tie: larger id
    (4, "BBB", dt.datetime(2024, 1, 9), 'not json'),
    (5, "BBB", dt.datetime(2024, 3, 1), '[1, 2]'),                                    # not an object
    (6, "CCC", dt.datetime(2024, 3, 2), '{"longName": "C \\"quoted\\" Ltd", "fullTimeEmployees": 164000.0}'),
]


def test_only_json_objects_are_payloads(spark):
    from tickvault.functions.columns import profile_map
    good = ['{"a": 1}', ' {"a": "x, y"} ', "{}"]
    bad = ["{'a':1}", '{"a":1} xx', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":', "", "null", "[1]", '[{"a":1}]', "1", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(good + bad)], "i int, p string")
    assert sorted(r.i for r in df.where(profile_map("p").isNotNull()).collect()) == list(range(len(good)))
