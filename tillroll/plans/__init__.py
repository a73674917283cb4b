"""Whole jobs and named queries over a folder of tables.

Every function here takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a DataFrame.  Reference SQL (DuckDB dialect, over
views named after the tables) sits beside the query it describes.
"""
