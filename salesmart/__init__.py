"""salesmart: retail order-line cleaning, loading, quality checks and reporting on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan and
plan partial (map-side) aggregation before each shuffle.

Sub-packages:

* ``functions``  - column expressions: measures, rounding, text parsing, names.
* ``sources``    - reading and writing tables: raw exports, CSV, serving table.
* ``operators``  - cleaning, derived columns, analytics, reports, quality checks,
  conformance checks, upserts and the synthetic data generator.
* ``plans``      - jobs that read tables from a data directory and run operators.
* ``streaming``  - incremental ingestion and running monthly aggregates.
"""

__version__ = "0.1.0"
