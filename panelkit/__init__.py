"""panelkit: Spark-native cleaning and analysis of entity-by-time panels.

The library turns raw landed climate data (monthly country readings, an annual
emissions panel with corrections, and a monthly global series) into analysis
tables. Every operator is a lazy DataFrame transformation built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation before any shuffle.

Layout:

* ``functions`` - Column-level cleaners and calendar helpers.
* ``sources``   - declared schemas, readers, writers, catalog registration.
* ``operators`` - general panel operators (fills, pivots, ranking, as-of
  joins, statistics, revision merges, deduplication).
* ``plans``     - the climate queries and batch jobs composed from them.
* ``streaming`` - Structured Streaming versions of the reading pipelines.
"""

__version__ = "0.1.0"
