"""End-to-end queries.

Each query exists twice: an operator over DataFrames (for composition and
tests) and a function ``name(spark, data_dir, ...)`` that reads the delivered
tables from ``data_dir`` and returns the result DataFrame without running it.
"""
