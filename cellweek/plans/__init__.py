"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``. A ``*_sql`` module next to a job module provides a
DuckDB SQL reference implementation for the tests, written independently of the Spark plans.
"""
