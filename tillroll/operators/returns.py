"""Which purchases returned units undo, first bought first returned.

A customer's purchases of a product are numbered unit by unit, and so are the
returned units that still had something to take.  The n-th such unit is the n-th
bought, so both are runs on one line of numbers, and matching them is a matter of
sorting where the runs start.  The work is linear in the lines, also for a pair of
customer and product with very many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import has_customer, positive

_PAIR = ["customer_id", "stock_code"]


def match_returns(lines: DataFrame) -> DataFrame:
    """Units of each return invoice by the purchase invoice that they undo.

    Lines need a customer and a positive price; a negative quantity returns units.  A
    returned unit takes the oldest unit of the customer and product bought before and
    not yet returned; purchases come before returns of the same time, then invoices
    and prices decide.  A unit without such a purchase stays unmatched, with NULL for
    ``purchase_invoice`` and ``paid``.

    Returns customer_id, stock_code, return_invoice, purchase_invoice, units, refund
    (at the returns' prices) and paid (at the purchases').
    """
    kind = (F.col("quantity") < 0).cast("int")  # 0 for purchases
    moves = (lines.where(has_customer() & positive("price") & (F.col("quantity") != 0))
             .groupBy(*_PAIR, "invoice_ts", kind.alias("kind"), "invoice", "price")
             .agg(F.sum(F.abs("quantity")).alias("units")))
    order = Window.partitionBy(*_PAIR).orderBy("invoice_ts", "kind", "invoice", "price")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    returned = F.col("kind") == 1
    # Where the balance of purchases and returns falls to a new low below zero, units are unmatched.
    missing = F.greatest(F.lit(0), -F.min("balance").over(so_far))
    numbered = (moves.withColumn("balance", F.sum(F.when(returned, -F.col("units")).otherwise(F.col("units")))
                                 .over(so_far))
                .withColumn("missing", missing)
                .withColumn("unmatched", F.col("missing") - F.lag("missing", 1, 0).over(order))
                .withColumn("matched", F.col("units") - F.col("unmatched"))
                .withColumn("end", F.sum("matched").over(
                    Window.partitionBy(*_PAIR, "kind").orderBy("invoice_ts", "invoice", "price")
                    .rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("start", F.col("end") - F.col("matched")))

    runs = Window.partitionBy(*_PAIR).orderBy("start", "kind")
    known = runs.rowsBetween(Window.unboundedPreceding, 0)

    def latest(kind, column):
        return F.last(F.when(F.col("kind") == kind, F.col(column)), ignorenulls=True).over(known)

    until = F.least(F.coalesce(F.lead("start").over(runs), F.col("return_end")), F.col("return_end"))
    matched = (numbered.where("matched > 0")
               .select("*", latest(1, "invoice").alias("return_invoice"), latest(1, "price").alias("refund"),
                       latest(1, "end").alias("return_end"), latest(0, "invoice").alias("purchase_invoice"),
                       latest(0, "price").alias("paid"))
               .withColumn("units", until - F.col("start"))
               .where("return_invoice is not null and units > 0"))
    columns = [*_PAIR, "return_invoice", "purchase_invoice"]
    unmatched = numbered.where("unmatched > 0").select(
        *_PAIR, F.col("invoice").alias("return_invoice"), F.lit(None).cast("string").alias("purchase_invoice"),
        F.col("unmatched").alias("units"), F.col("price").alias("refund"), F.lit(None).cast("double").alias("paid"))
    return (matched.select(*columns, "units", "refund", "paid").unionByName(unmatched).groupBy(*columns)
            .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("refund")).alias("refund"),
                 F.sum(F.col("units") * F.col("paid")).alias("paid")))
