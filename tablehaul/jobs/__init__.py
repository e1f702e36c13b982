"""Prebuilt jobs for a membership business's data warehouse, built on the library's public API.

Each job takes a SparkSession and a directory of input tables stored as ``<table>.parquet``, and returns
its result. The input directory is never modified: output goes to a new warehouse in the scratch directory.
Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, used as test references.
"""
