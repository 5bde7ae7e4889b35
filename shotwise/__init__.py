"""shotwise: process-quality analytics for die-casting shot data on Apache Spark.

Every job is a plain DataFrame -> DataFrame function. Tables are read from a
folder of Parquet files, shaped with Spark SQL expressions, windows, joins and
aggregations, and only small model parameters or per-feature statistics ever
reach the Spark driver.

Sub-packages:

* ``sources``   - table readers, CSV export, ingest/quarantine/upsert, model store
* ``functions`` - column expressions (strict time parsing, text normalisation)
* ``operators`` - reusable DataFrame operators (profiling, cleaning, limits,
                  scoring, attribution, alerts, recommendations, training)
* ``plans``     - named jobs of ``(spark, base_dir) -> DataFrame`` over the
                  shop tables
* ``streaming`` - Structured Streaming versions of ingest, hourly quality,
                  sentinel-run detection and defect alerts
"""

__all__ = ["session"]
