"""Predefined batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``x_sql`` module is a DuckDB SQL reference implementation of module
``x``, which the tests use to verify the Spark results.
"""
