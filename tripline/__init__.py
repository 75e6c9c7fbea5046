"""Spark-native processing of for-hire trip records and the files they arrive in.

The library turns a crawl of catalogue pages, a log of download attempts and a
landing folder of monthly Parquet files into an audited, schema-conformed trip
table and the reports built on it. Every function takes and returns Spark
DataFrames; callers own the SparkSession and pass every path.

Subpackages:

- ``functions``: column expressions (date parts, path and link helpers).
- ``operators``: DataFrame transforms (conform, reports, audits, links, quality).
- ``sources``: reading and writing tables and landed files, footer profiling.
- ``plans``: multi-step jobs that stage, audit and report end to end.
- ``streaming``: incremental versions of the reports and audits.
"""

__version__ = "0.1.0"
