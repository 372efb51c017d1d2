"""tempora: type 2 history tables for an online shop, maintained and queried on Spark.

Users, orders and order items are kept as slowly changing dimension (type 2)
histories: every change closes a version and opens a new one.  The package
applies feeds of inserts, updates and soft drops as set-based Spark jobs,
ingests the product catalog from landed JSON responses, and answers current,
point-in-time, quality and sales questions over the histories.

Layout:
  sources/    typed readers for the stored tables, change feeds and catalog responses
  functions/  column expressions and small reusable DataFrame helpers
  operators/  DataFrame -> DataFrame building blocks (batch apply, ids, catalog parsing)
  plans/      jobs of the form job(spark, tables_dir) -> DataFrame, one per question
  streaming/  Structured Streaming jobs (feed replay, catalog ingest, arrival counts)
"""

__version__ = "0.1.0"
