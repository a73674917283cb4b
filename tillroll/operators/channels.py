"""One sales ledger from two sources: till lines and shop uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expr import whole_days_between
from tillroll.operators.cleaning import LINE_COLUMNS, clean_segmentation_lines


def merge_channels(till: DataFrame, uploads: DataFrame) -> DataFrame:
    """All lines with their ``source``; uploads of an invoice that the till knows are left out."""
    new = uploads.join(till.select("invoice").distinct(), "invoice", "left_anti")
    return (till.select(*LINE_COLUMNS, F.lit("till").alias("source"))
            .unionByName(new.select(*LINE_COLUMNS, F.lit("upload").alias("source"))))


def value_customers(ledger: DataFrame) -> DataFrame:
    """Spend by source, invoices, last purchase and recency of each customer over all sources."""
    sales = clean_segmentation_lines(ledger, keep=["source"])
    per = sales.groupBy("customer_id").agg(
        *(F.sum(F.when(F.col("source") == s, F.col("total_sales")).otherwise(0.0)).alias(f"{s}_monetary")
          for s in ("till", "upload")),
        F.count_distinct("invoice").alias("frequency"), F.max("invoice_ts").alias("last_purchase_ts"))
    latest = per.select(F.max("last_purchase_ts")).scalar()
    return per.select("customer_id", (F.col("till_monetary") + F.col("upload_monetary")).alias("monetary"),
                      "till_monetary", "upload_monetary", "frequency", "last_purchase_ts",
                      whole_days_between("last_purchase_ts", latest).alias("recency"))
