"""tessera: log, record, event and stream analytics written on Spark DataFrames.

The package is grouped by kind of work:

* ``tessera.functions`` - column-expression helpers (splitting, tokens, IPv4, time).
* ``tessera.sources``   - table loaders and file, container and JDBC input/output.
* ``tessera.operators`` - DataFrame-to-DataFrame jobs: web logs, records, joins,
  wide-column cells, search, geo, social feed, ordered sequences and event patterns.
* ``tessera.streaming`` - Structured Streaming versions of the jobs that run on streams.
* ``tessera.plans``     - ready-made jobs bound to a folder of Parquet tables, each a
  function of ``(spark, tables_dir)`` returning a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
