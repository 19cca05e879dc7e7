"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface, and a thin query
``(spark, data_dir) -> DataFrame`` that applies it to a whole delivered table.
Nothing outside this package imports it.
"""
