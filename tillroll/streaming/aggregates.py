"""Running aggregates kept current while invoice lines stream in.

Each job is a stateful streaming aggregation in update mode: Spark keeps one
running value per key in its state store (partitioned by key, checkpointed),
so a late line simply updates its key.  Every micro-batch's changed keys are
written by ``foreachBatch`` into a folder named by the batch id, overwriting
that folder; a batch replayed after a failure therefore replaces its own
output rather than adding to it, and the checkpoint makes a restart resume
where the last committed batch ended.  The current result is the latest
value of every key across batch folders.

No watermark drops anything: the state is one row per (country, day) for
daily sales and one per (customer, invoice) for customer figures, both
bounded by the data's keys, not by its line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import line_amount, valid_sale
from tillroll.session import shared_folder
from tillroll.sources.tables import INVOICE_LINES


def invoice_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files under ``source`` (a folder, or a file
    pattern inside ``base_path``)."""
    schema = spark.read.parquet(source).schema
    r = spark.readStream.schema(schema)
    if base_path:
        r = r.option("basePath", base_path)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(source)


def _run(updates: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write each batch's changed keys to ``out_dir/batch=<id>`` and wait for the backlog."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    q = (updates.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest written value of every key across batch folders."""
    df = spark.read.parquet(out_dir)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "batch")


def daily_sales_updates(lines: DataFrame) -> DataFrame:
    """Running sales and line count per (country, invoice day) over real sales."""
    return (lines.where(valid_sale())
            .groupBy("country", F.to_date("invoice_ts").alias("date"))
            .agg(F.sum(line_amount()).alias("sales"), F.count(F.lit(1)).alias("lines")))


def run_daily_sales(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process all arrived lines into the daily sales output folder."""
    _run(daily_sales_updates(lines), out_dir, checkpoint)


def read_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(spark, out_dir, ["country", "date"]).select("country", "date", "sales", "lines")


def customer_invoice_updates(lines: DataFrame) -> DataFrame:
    """Running spend and latest time per (customer, invoice) over real sales."""
    return (lines.where(valid_sale() & F.col("customer_id").isNotNull())
            .groupBy("customer_id", "invoice")
            .agg(F.sum(line_amount()).alias("monetary"), F.max("invoice_ts").alias("last_purchase_ts")))


def run_customer_rfm(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process all arrived lines into the customer invoice output folder."""
    _run(customer_invoice_updates(lines), out_dir, checkpoint)


def read_customer_rfm(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monetary, distinct invoices and latest purchase per customer."""
    pairs = latest(spark, out_dir, ["customer_id", "invoice"])
    return pairs.groupBy("customer_id").agg(
        F.sum("monetary").alias("monetary"), F.count(F.lit(1)).alias("frequency"),
        F.max("last_purchase_ts").alias("last_purchase_ts"))


def streaming_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the invoice line table through the daily sales job and read the result."""
    work = shared_folder(spark, "daily-sales-stream")
    src = f"{base_dir.rstrip('/')}/{INVOICE_LINES}.parque[t]"
    run_daily_sales(invoice_stream(spark, src, base_path=base_dir), f"{work}/out", f"{work}/checkpoint")
    return read_daily_sales(spark, f"{work}/out")


def streaming_customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the invoice line table through the customer figures job and read the result."""
    work = shared_folder(spark, "customer-rfm-stream")
    src = f"{base_dir.rstrip('/')}/{INVOICE_LINES}.parque[t]"
    run_customer_rfm(invoice_stream(spark, src, base_path=base_dir), f"{work}/out", f"{work}/checkpoint")
    return read_customer_rfm(spark, f"{work}/out")


# Reference SQL (DuckDB) of the final results once the whole table has arrived.
REAL_SALE_SQL = "quantity > 0 AND price > 0 AND NOT isnan(price) AND price * 0 = 0"
STREAMING_DAILY_SALES_SQL = f"""
SELECT country, CAST(invoice_ts AS DATE) AS date, sum(CAST(quantity AS DOUBLE) * price) AS sales,
       count(*) AS lines
FROM invoice_lines WHERE {REAL_SALE_SQL} GROUP BY 1, 2
"""
STREAMING_CUSTOMER_RFM_SQL = f"""
SELECT customer_id, sum(CAST(quantity AS DOUBLE) * price) AS monetary, count(DISTINCT invoice) AS frequency,
       max(invoice_ts) AS last_purchase_ts
FROM invoice_lines WHERE {REAL_SALE_SQL} AND customer_id IS NOT NULL GROUP BY 1
"""
