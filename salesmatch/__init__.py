"""salesmatch: sales reporting and person-record matching on Apache Spark.

The library is a set of DataFrame -> DataFrame functions plus a few jobs
that read, transform and store tables.  Every operator is expressed with
Spark's built-in DataFrame and SQL functions so Catalyst can push filters
into scans, prune columns and keep the work inside whole-stage code
generation.

Sub-packages:

* ``functions``  column expressions (text, prices, dates, JSON fields, strict parsers)
* ``sources``    readers and writers (Parquet, CSV, JSON, JDBC, catalog tables)
* ``operators``  table operators (cleaning, daily totals, ranking, matching, clustering, upserts)
* ``plans``      whole jobs that chain operators and sinks (nightly sales batch, identity run, table migration)
* ``streaming``  Structured Streaming jobs
* ``queries``    named queries of ``(spark, folder)`` over a folder of Parquet tables
"""

__version__ = "0.1.0"
