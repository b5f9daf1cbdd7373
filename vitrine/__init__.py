"""vitrine: Spark-native analytics for a fashion web shop.

Raw user, product and order tables are shaped into a star schema and turned into
management KPIs, data-quality reports, change-feed merges, streaming loads and
models, all as Spark DataFrame jobs.

Subpackages:
    sources    reading and writing tables (Parquet, CSV, catalog, landed files)
    functions  column expressions: exact rounding, status rules, seeded draws
    operators  DataFrame-to-DataFrame transforms and reports
    plans      jobs of (spark, root) that read the raw tables and run operators
    streaming  Structured Streaming loads
"""

__version__ = "0.1.0"
