"""Predefined queries over a directory of tables, each a function of `(spark, data_dir)`.

Queries that write output also take an `output_dir`, and return the data read back from it.
"""
