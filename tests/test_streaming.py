"""Streaming aggregates: staged arrival, late lines and restart, against the batch result.

The invoice lines are made up for the test.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tillroll.functions.expr import line_amount, valid_sale
from tillroll.streaming import aggregates as A

SCHEMA = ("invoice string, stock_code string, description string, quantity bigint, "
          "invoice_ts timestamp_ntz, price double, customer_id string, country string, loaded_at timestamp_ntz")


def _line(inv, qty, day, price, cust, country, loaded_day):
    return (inv, "S", "D", qty, dt.datetime(2024, 1, day, 10), price, cust, country,
            dt.datetime(2024, 1, loaded_day, 12))


STAGES = [
    [_line("1", 2, 1, 1.5, "c1", "UK", 1), _line("1", 2, 1, 1.5, "c1", "UK", 1),  # repeated line
     _line("2", 1, 1, 4.0, "c2", None, 1), _line("3", -1, 1, 4.0, "c2", "UK", 1)],
    [_line("4", 3, 2, 2.0, "c1", "UK", 2), _line("5", 1, 2, float("nan"), "c3", "FR", 2)],
    # Late lines for day 1 arriving on day 20; c1's latest purchase must stay on day 2.
    [_line("6", 5, 1, 1.0, "c1", "UK", 20), _line("7", 1, 1, 2.0, None, "FR", 20)],
]


def _sorted(df, keys):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_stream_equals_batch_after_stages_and_restart(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    landing = f"{work}/landing"
    seen = []
    for rows in STAGES:
        seen += rows
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run is a restart with nothing new
            stream = A.invoice_stream(spark, landing, files_per_trigger=1)
            A.run_daily_sales(stream, f"{work}/daily", f"{work}/ck-daily")
            A.run_customer_rfm(stream, f"{work}/rfm", f"{work}/ck-rfm")
    batch = spark.createDataFrame(seen, SCHEMA)
    want_daily = (batch.where(valid_sale()).groupBy("country", F.to_date("invoice_ts").alias("date"))
                  .agg(F.sum(line_amount()).alias("sales"), F.count(F.lit(1)).alias("lines")))
    assert _sorted(A.read_daily_sales(spark, f"{work}/daily"), ["country", "date"]) == \
        _sorted(want_daily.select("country", "date", "sales", "lines"), ["country", "date"])
    want_rfm = (batch.where(valid_sale() & F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.sum(line_amount()).alias("monetary"), F.count_distinct("invoice").alias("frequency"),
                     F.max("invoice_ts").alias("last_purchase_ts")))
    got = {r["customer_id"]: r for r in A.read_customer_rfm(spark, f"{work}/rfm").collect()}
    assert _sorted(A.read_customer_rfm(spark, f"{work}/rfm"), ["customer_id"]) == \
        _sorted(want_rfm, ["customer_id"])
    assert got["c1"]["last_purchase_ts"] == dt.datetime(2024, 1, 2, 10)
    assert got["c1"]["frequency"] == 3 and got["c1"]["monetary"] == 17.0
