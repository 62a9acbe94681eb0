"""tickvault: a Spark-native warehouse for stock-market data.

The library turns raw market feeds (a symbol list, daily price bars, intraday
prints, a trade ledger and company profiles) into staged tables, a calendar
dimension and trade marts, plus analytics over the same tables.  Every function
takes and returns Spark DataFrames, so a job is one lazy plan that Catalyst
optimises and the cluster executes in parallel.

Subpackages:

* ``functions`` - column expressions shared by every job (trading day, exchange
  offsets, keyed hashing, JSON profile parsing).
* ``sources``   - readers and writers: Parquet tables, symbol text, CSV seeds,
  catalog tables and JDBC.
* ``operators`` - DataFrame -> DataFrame transformations (bars, staging, marts,
  series analytics, tick processing, profiles, data quality).
* ``plans``     - jobs that chain operators and sinks (loads, warehouse build,
  full refresh, incremental merges).
* ``streaming`` - Structured Streaming jobs over intraday prints.
"""

__version__ = "0.1.0"
