"""staffwise: workforce analytics on Spark.

A library of DataFrame -> DataFrame operators that clean messy HR extracts, model
them as a star schema, derive tenure and turnover features, compute monthly
attrition and dashboard KPIs, and publish BI-ready exports.  Every operator is a
declarative Spark plan built from ``pyspark.sql.functions``; nothing passes
through Python row by row.

Layout:

* ``staffwise.functions`` - column expressions (date and number parsing, labels).
* ``staffwise.operators`` - table-level operators (cleaning, keys, star schema,
  features, attrition, marts, KPIs, feed history, CSV drops, modelling).
* ``staffwise.sources`` - readers and writers (Parquet, CSV, JDBC, tables).
* ``staffwise.plans`` - runnable jobs of ``(spark, data_dir)`` and the
  end-to-end rebuild.
* ``staffwise.streaming`` - Structured Streaming ingestion and upserts.
"""

__version__ = "0.1.0"
