"""rillet: stream and table analytics written as plain PySpark DataFrame functions.

The package is organised by layer:

* ``rillet.sources``   - table, file, JDBC and topic readers and writers.
* ``rillet.functions`` - Column expressions (JSON payloads, text, time).
* ``rillet.operators`` - reusable DataFrame -> DataFrame operators
  (deduplication, joins, aggregates, windows, keyed tables, ordered sequences).
* ``rillet.plans``     - the jobs of each domain (incidents, clicks, activity,
  transit, topic archives, purchases, metro) as functions of
  ``(spark, data_dir)`` returning DataFrames.
* ``rillet.streaming`` - Structured Streaming runners and tables of partial results.

Every operator returns a lazy DataFrame; nothing is collected inside an operator.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
