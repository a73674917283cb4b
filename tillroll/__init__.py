"""tillroll: retail analytics on Spark.

DataFrame operators that clean and profile invoice lines, score customers by
recency, frequency and monetary value, cluster and name them, break sales
down by country, product and calendar, and build, compare and project daily
sales forecasts per series.  Operators take and return DataFrames; the
modules under ``plans`` compose them into whole jobs that read a folder of
Parquet tables.
"""

__version__ = "0.1.0"
