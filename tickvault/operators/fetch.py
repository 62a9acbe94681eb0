"""Per-key fetch: call a function for every distinct key on the executors.

This is the shape of pulling records from a per-symbol service: the keys are
spread over tasks, each task calls the function for its keys one after
another, and a key whose call fails yields an error row instead of stopping
the job.  Only keys and records cross the Python boundary, in Arrow batches.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType


def fetch_per_key(keys: DataFrame, key_col: str, fetch: Callable[[str], list[dict]],
                  record_schema: StructType, partitions: int | None = None) -> DataFrame:
    """Rows of ``fetch(key)`` for each distinct non-null key, with per-key errors.

    Output columns: ``key_col``, the fields of ``record_schema`` and ``error``
    (null on success).  A key whose call raises gives one row with the
    exception type and message in ``error``; a key with no records gives one
    row with error ``'not_found'``.  Each key is fetched once per run: keys
    are made distinct before they are spread over ``partitions`` tasks.  A
    task retried after a lost executor calls the function again for its keys,
    so ``fetch`` should be safe to repeat.
    """
    out_schema = StructType([StructField(key_col, StringType(), True), *record_schema.fields,
                             StructField("error", StringType(), True)])
    names = [f.name for f in record_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key in batch[key_col]:
                try:
                    records = list(fetch(key))
                except Exception as exc:  # a failing key is reported, never fatal
                    rows.append({key_col: key, **{n: None for n in names},
                                 "error": f"{type(exc).__name__}: {exc}"})
                    continue
                if not records:
                    rows.append({key_col: key, **{n: None for n in names}, "error": "not_found"})
                for rec in records:
                    rows.append({key_col: key, **{n: rec.get(n) for n in names}, "error": None})
            yield pd.DataFrame(rows, columns=[key_col, *names, "error"])

    distinct = keys.select(key_col).where(keys[key_col].isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, key_col)
    return distinct.mapInPandas(run, out_schema)


def fetch_with_retries(requests: DataFrame, fetch: Callable[[dict], list[dict]], record_schema: StructType,
                       retries: int = 1, time_limit: float = 30.0, pause: float = 1.0) -> DataFrame:
    """Call a provider once per request row, on the executors, again after a failure.

    ``fetch`` gets the row as a dict and returns records.  A call that raises
    or takes over ``time_limit`` seconds failed; the next one follows after
    ``pause`` seconds, doubled each time, until one succeeds or ``retries``
    more have failed.  Output: the request's columns, ``attempts`` (calls
    made), ``records`` (null if all failed) and ``error``, the last one of a
    request that failed.  Land the result before it is used in several places:
    each evaluation calls the provider anew.
    """
    schema = StructType([*requests.schema.fields, StructField("attempts", IntegerType()),
                         StructField("records", ArrayType(record_schema)), StructField("error", StringType())])
    arrow = to_arrow_schema(schema)

    def attempt(request: dict) -> tuple[int, list[dict] | None, str | None]:
        for n in range(retries + 1):
            if n:
                time.sleep(pause * 2 ** (n - 1))
            try:
                return n + 1, _within(time_limit, fetch, request), None
            except Exception as exc:  # reported, never fatal
                error = f"{type(exc).__name__}: {exc}"
        return retries + 1, None, error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                n, records, error = attempt(request)
                yield pa.RecordBatch.from_pylist([{**request, "attempts": n, "records": records, "error": error}], arrow)

    return requests.mapInArrow(run, schema)


def _within(seconds: float, call: Callable, *args):
    """The call's result, or ``TimeoutError``; a call that hangs is left to its own thread."""
    done: list = []

    def work():
        try:
            done.append((call(*args), None))
        except Exception as exc:
            done.append((None, exc))

    thread = threading.Thread(target=work, daemon=True)
    thread.start()
    thread.join(seconds)
    if not done:
        raise TimeoutError(f"no answer in {seconds} s")
    result, error = done[0]
    if error is not None:
        raise error
    return result
