"""Readers for the three raw tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
UPLOAD_LINES = "upload_lines"
SERIES_POINTS = "series_points"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per invoice line as loaded from till and web shop."""
    return read_table(spark, base_dir, INVOICE_LINES)


def upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of shop CSV uploads, one row per physical line."""
    return read_table(spark, base_dir, UPLOAD_LINES)


def series_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales per store department series."""
    return read_table(spark, base_dir, SERIES_POINTS)
