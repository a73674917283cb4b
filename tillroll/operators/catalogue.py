"""One clean record per product from lines that spell its description in many ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expr import valid_sale


def product_catalogue(lines: DataFrame) -> DataFrame:
    """Each stock code's usual description and price, units sold and time on sale.

    Descriptions are compared in upper case without blanks at their ends; the most frequent
    form wins, the first by code point where several are.  ``descriptions`` counts the forms
    and ``spellings`` the texts behind them.  Price, units and times come from sold lines
    only, so a product that never sold has none.  Lines are counted by text and by price
    first, so a product on very many lines costs no task more than a few rows.
    """
    form = F.upper(F.trim("description"))
    forms = (lines.groupBy("stock_code", "description").agg(F.count("*").alias("n"))
             .withColumn("form", F.when(form != "", form)).groupBy("stock_code", "form")
             .agg(F.sum("n").alias("n"), F.count("*").alias("spellings")))
    named = F.col("form").isNotNull()
    names = forms.groupBy("stock_code").agg(
        F.min_by("form", F.when(named, F.struct(-F.col("n"), F.col("form")))).alias("description"),
        F.count("form").alias("descriptions"),
        F.coalesce(F.sum(F.when(named, F.col("spellings"))), F.lit(0)).alias("spellings"))
    sold = (lines.where(valid_sale()).groupBy("stock_code", "price")
            .agg(F.count("*").alias("n"), F.sum("quantity").alias("units"), F.min("invoice_ts").alias("first_sold"),
                 F.max("invoice_ts").alias("last_sold"))
            .groupBy("stock_code").agg(F.max_by("price", F.struct("n", "price")).alias("usual_price"),
                                       F.sum("units").alias("units"), F.min("first_sold").alias("first_sold"),
                                       F.max("last_sold").alias("last_sold")))
    return names.join(sold, "stock_code", "left").fillna(0, ["units"]).select(
        "stock_code", "description", "descriptions", "spellings", "usual_price", "units", "first_sold", "last_sold")
