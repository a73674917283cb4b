"""Sales breakdowns over clean sales lines: calendar parts, top-k and period means.

Means are over invoice lines (not over daily or monthly totals).  Every
breakdown is a partial-then-final hash aggregate; top-k plans as
``TakeOrderedAndProject`` so only ``n`` rows per partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import WEEKDAY_NAMES, month_name, weekday_name
from tillroll.session import materialize


def add_time_parts(tx: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """Year, month, day of month, day of week (Monday = 0), hour and English day name."""
    t = F.col(ts)
    return (tx.withColumn("year", F.year(t)).withColumn("month", F.month(t))
            .withColumn("day", F.dayofmonth(t)).withColumn("day_of_week", F.weekday(t))
            .withColumn("hour", F.hour(t)).withColumn("day_name", F.date_format(t, "EEEE")))


def _top(grouped: DataFrame, key: str, n: int) -> DataFrame:
    order = [F.col("sales").desc(), F.col(key).asc()]
    top = grouped.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest total sales; NULL country excluded."""
    g = (tx.where(F.col("country").isNotNull()).groupBy("country")
         .agg(F.sum("total_sales").alias("sales")))
    return _top(g, "country", n).select("rank", "country", "sales")


def country_share(tx: DataFrame, n: int = 8) -> DataFrame:
    """Each top-``n`` country's percent of the top ``n``'s combined sales."""
    top = top_countries(tx, n)
    return top.select("country", "sales",
                      (100.0 * F.col("sales") / F.sum("sales").over(Window.partitionBy())).alias("pct"))


def cut_label(c, width: int = 20):
    """Labels longer than ``width`` characters become their first ``width`` plus '...'."""
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions (as stored) with the highest total sales, with cut labels."""
    g = (tx.where(F.col("description").isNotNull()).groupBy("description")
         .agg(F.sum("total_sales").alias("sales")))
    return _top(g, "description", n).select(
        "rank", "description", cut_label(F.col("description")).alias("label"), "sales")


def avg_sales_by_month(tx: DataFrame) -> DataFrame:
    """Mean line amount per calendar month, years pooled; months without lines absent."""
    return (tx.groupBy(F.month("invoice_ts").alias("month"))
            .agg(F.avg("total_sales").alias("avg_sales"))
            .select(F.col("month").cast("int"), month_name("month").alias("month_name"), "avg_sales"))


def avg_sales_by_weekday(tx: DataFrame) -> DataFrame:
    """Mean line amount per weekday, always 7 rows (Monday first), NULL for a day without lines."""
    g = tx.groupBy(F.weekday("invoice_ts").alias("day_of_week")).agg(
        F.avg("total_sales").alias("avg_sales"))
    spine = tx.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week"))
    return (spine.join(F.broadcast(g), "day_of_week", "left")
            .select("day_of_week", weekday_name("day_of_week").alias("day_name"), "avg_sales"))


def avg_sales_by_hour(tx: DataFrame) -> DataFrame:
    """Mean line amount and line count per observed hour of the day."""
    return (tx.groupBy(F.hour("invoice_ts").cast("int").alias("hour"))
            .agg(F.avg("total_sales").alias("avg_sales"), F.count(F.lit(1)).alias("lines")))


def period_means(tx: DataFrame) -> DataFrame:
    """Mean line amount by weekday, month and hour from a single scan (grouping sets)."""
    parts = tx.select(F.weekday("invoice_ts").alias("weekday"), F.month("invoice_ts").alias("month"),
                      F.hour("invoice_ts").alias("hour"), "total_sales")
    g = parts.groupingSets([["weekday"], ["month"], ["hour"]], "weekday", "month", "hour").agg(
        F.avg("total_sales").alias("avg_sales"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits are (weekday, month, hour); a set sets the bits of the columns it rolls up
    period_type = (F.when(F.col("_gid") == 3, F.lit("weekday"))
                   .when(F.col("_gid") == 5, F.lit("month")).otherwise(F.lit("hour")))
    period = F.coalesce(F.when(F.col("_gid") == 3, F.col("weekday")),
                        F.when(F.col("_gid") == 5, F.col("month")),
                        F.when(F.col("_gid") == 6, F.col("hour")))
    return g.select(period_type.alias("period_type"), period.cast("int").alias("period"),
                    "avg_sales", "lines")


def peak_periods(tx: DataFrame) -> DataFrame:
    """Best weekday, month and hour by mean line amount; the smallest number wins a tie."""
    means = period_means(tx).where(F.col("avg_sales").isNotNull())
    best = means.groupBy("period_type").agg(
        F.min_by(F.struct("period", "avg_sales"),
                 F.struct((-F.col("avg_sales")).alias("neg"), F.col("period"))).alias("b"))
    name = (F.when(F.col("period_type") == "weekday", weekday_name(F.col("b.period")))
            .when(F.col("period_type") == "month", month_name(F.col("b.period")))
            .otherwise(F.col("b.period").cast("string")))
    return best.select("period_type", F.col("b.period").alias("period"), name.alias("name"),
                       F.col("b.avg_sales").alias("avg_sales"))


def seasonal_boost(tx: DataFrame) -> DataFrame:
    """Percent by which Q4's mean of monthly line means exceeds Q2's, if all 12 months occur."""
    m = avg_sales_by_month(tx)
    agg = m.agg(F.count(F.lit(1)).alias("months"),
                F.avg(F.when(F.col("month").isin(4, 5, 6), F.col("avg_sales"))).alias("q2"),
                F.avg(F.when(F.col("month").isin(10, 11, 12), F.col("avg_sales"))).alias("q4"))
    return (agg.where(F.col("months") == 12)
            .select("q2", "q4", F.try_divide((F.col("q4") - F.col("q2")) * 100.0, F.col("q2"))
                    .alias("boost_pct")))


def sales_patterns(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top countries and products, and mean line amount by month, weekday and hour, as one
    long table ``(breakdown, label, value, rank)``."""
    countries = top_countries(tx, n).select(F.lit("country").alias("breakdown"),
                                            F.col("country").alias("label"),
                                            F.col("sales").alias("value"), "rank")
    products = top_products(tx, n).select(F.lit("product").alias("breakdown"), "label",
                                          F.col("sales").alias("value"), "rank")
    means = materialize(period_means(tx))  # a few rows, read three times
    month = means.where(F.col("period_type") == "month").select(
        F.lit("month").alias("breakdown"), F.col("period").cast("string").alias("label"),
        F.col("avg_sales").alias("value"), F.lit(None).cast("int").alias("rank"))
    hour = means.where(F.col("period_type") == "hour").select(
        F.lit("hour").alias("breakdown"), F.col("period").cast("string").alias("label"),
        F.col("avg_sales").alias("value"), F.lit(None).cast("int").alias("rank"))
    spine = tx.sparkSession.createDataFrame(
        [(i, n_) for i, n_ in enumerate(WEEKDAY_NAMES)], "period int, label string")
    wd = means.where(F.col("period_type") == "weekday").select("period", "avg_sales")
    weekday = spine.join(F.broadcast(wd), "period", "left").select(
        F.lit("weekday").alias("breakdown"), "label", F.col("avg_sales").alias("value"),
        F.lit(None).cast("int").alias("rank"))
    return countries.unionByName(products).unionByName(month).unionByName(weekday).unionByName(hour)
