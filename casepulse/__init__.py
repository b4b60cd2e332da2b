"""casepulse: support-case NPS reporting, ingestion and operations monitoring on Spark.

The package is a set of plain functions from DataFrames to DataFrames, grouped by concern:

- ``sources``   reading and writing tables, topics, log files, CSV reports and databases
- ``functions`` column expressions (score classes, months, log timestamps, text terms)
- ``operators`` the data work: NPS cohorts and reports, case analytics, monitoring, quality checks
- ``streaming`` the same transforms on Structured Streaming, with checkpointed progress
- ``plans``     complete jobs of ``(spark, tables_dir)`` that read the tables and run an operator
"""

__version__ = "0.1.0"
