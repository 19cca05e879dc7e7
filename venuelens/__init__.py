"""venuelens: Spark-native analytics over local-business data.

The package turns four delivered tables (businesses, check-ins, users and
short tips) plus a raw feed of new tips into rankings, check-in profiles,
category counts, cleaned tip text, map exports and data-quality reports.
Every job is a plan of built-in Spark DataFrame operations, so the same code
runs on a laptop in ``local`` mode or on a cluster.

Layout:

* ``sources``    - declared table schemas, readers and writers (sinks)
* ``functions``  - Column expressions: category tests, visit unpacking, text cleaning
* ``operators``  - reusable DataFrame -> DataFrame building blocks (ranking, top-k, graphs)
* ``plans``      - the end-to-end queries, each as ``name(spark, data_dir)``
* ``streaming``  - Structured Streaming jobs for the tip feed and check-ins
"""

__all__ = ["session"]
