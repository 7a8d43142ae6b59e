"""hitlens: usage statistics for web and FTP access logs on Apache Spark.

Raw log hits are routed to applications ("resources") by host and path rules,
parsed into requests (endpoint, instant, country, query parameters),
de-duplicated into a relational request store and a wide reporting table, and
queried for usage counts.  Every operator is a DataFrame -> DataFrame function
built from Spark SQL expressions, so Catalyst can push filters into the Parquet
scans and whole-stage code generation covers the per-row work.

Sub-packages:

* ``functions``  column expressions (URL, timestamp, JSON and hashing helpers)
* ``sources``    table readers and writers (hits, staging area, stores)
* ``operators``  routing, parsing, de-duplication, store maintenance, search
                 and reports
* ``plans``      end-to-end jobs that chain the operators (export, load, sync)
* ``streaming``  incremental ingestion of staged files with Structured Streaming
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
