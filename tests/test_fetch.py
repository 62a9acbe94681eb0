"""Per-key fetch: every key once, failures reported per key."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickvault.operators.fetch import fetch_per_key

SCHEMA = StructType([StructField("day", StringType()), StructField("close", DoubleType())])


def fake_service(symbol: str) -> list[dict]:
    """Made up for the test: two bars per symbol, an outage for one, nothing for another."""
    if symbol == "DOWN":
        raise ConnectionError("service unavailable")
    if symbol == "EMPTY":
        return []
    return [{"day": "2024-01-02", "close": float(len(symbol))},
            {"day": "2024-01-03", "close": None}]


def test_fetch_per_key(spark):
    keys = spark.createDataFrame([("AAA",), ("DOWN",), ("EMPTY",), ("AAA",), (None,), ("B.SA",)],
                                 "simbolo string")
    out = fetch_per_key(keys, "simbolo", fake_service, SCHEMA, partitions=3).collect()
    by = {}
    for r in out:
        by.setdefault(r.simbolo, []).append(r)
    assert set(by) == {"AAA", "DOWN", "EMPTY", "B.SA"}
    assert sorted((r.day, r.close) for r in by["AAA"]) == [("2024-01-02", 3.0), ("2024-01-03", None)]
    assert [r.error for r in by["DOWN"]] == ["ConnectionError: service unavailable"]
    assert [r.error for r in by["EMPTY"]] == ["not_found"]
    assert all(r.error is None for r in by["B.SA"]) and len(by["B.SA"]) == 2
