"""Who comes back: cohorts, segments and sales month by month, and the chance of a next purchase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import has_customer, whole_days_between
from tillroll.operators.customers import RFM_FEATURES, rfm
from tillroll.session import materialize


def month_of(time: str):
    return F.trunc(time, "month").cast("date")


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in later ones.

    One row per ``cohort`` (a month's first day) and ``months_since`` with a purchase:
    cohort_size, customers, retention_pct and sales.
    """
    months = (clean.groupBy("customer_id", month_of("invoice_ts").alias("month"))
              .agg(F.sum("total_sales").alias("sales"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    since = F.months_between("month", "cohort").cast("int")
    size = F.max("customers").over(Window.partitionBy("cohort"))  # all of them buy in the first month
    return (months.groupBy("cohort", since.alias("months_since"))
            .agg(F.count("*").alias("customers"), F.sum("sales").alias("sales"))
            .select("cohort", "months_since", size.alias("cohort_size"), "customers",
                    (100 * F.col("customers") / size).alias("retention_pct"), "sales"))


def monthly_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer as of each month's end.

    One row per month with sales and customer seen by then.  A customer's months are
    summed up once and then carried forward, so no month reads the lines again.
    """
    months = clean.groupBy(month_of("invoice_ts").alias("month")).agg(F.max("invoice_ts").alias("latest"))
    totals = (clean.groupBy("customer_id", month_of("invoice_ts").alias("month"))
              .agg(F.sum("total_sales").alias("monetary"), F.max("invoice_ts").alias("last_purchase_ts")))
    invoices = (clean.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("first"))
                .groupBy("customer_id", month_of("first").alias("month")).agg(F.count("*").alias("frequency")))
    order = Window.partitionBy("customer_id").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    changes = (totals.join(invoices, ["customer_id", "month"], "left")
               .select("customer_id", "month", F.sum("monetary").over(so_far).alias("monetary"),
                       F.sum(F.coalesce("frequency", F.lit(0))).over(so_far).alias("frequency"),
                       "last_purchase_ts", F.lead("month").over(order).alias("next")))
    last = months.select(F.max("month")).scalar()
    until = F.coalesce(F.add_months("next", -1), last)
    return (changes.withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
            .join(months, "month")
            .select("month", "customer_id", "monetary", "frequency",
                    whole_days_between("last_purchase_ts", "latest").alias("recency")))


def save_segmentation(segmented: DataFrame, path: str) -> None:
    """Write what it takes to place other customers: one row per cluster of segmented customers.

    cluster, segment and, for each feature, the mean and population deviation of all
    customers and the cluster's centre in units of that deviation (1 if it is 0).
    """
    scale = segmented.agg(*(F.avg(c).alias(f"mean_{c}") for c in RFM_FEATURES),
                          *(F.stddev_pop(c).alias(f"deviation_{c}") for c in RFM_FEATURES))
    centres = segmented.groupBy("cluster", "segment").agg(*(F.avg(c).alias(c) for c in RFM_FEATURES))
    unit = {c: F.when(F.col(f"deviation_{c}") > 0, F.col(f"deviation_{c}")).otherwise(1.0) for c in RFM_FEATURES}
    (centres.crossJoin(F.broadcast(scale))  # a single row
     .select("cluster", "segment", *(f"mean_{c}" for c in RFM_FEATURES),
             *(unit[c].alias(f"deviation_{c}") for c in RFM_FEATURES),
             *(((F.col(c) - F.col(f"mean_{c}")) / unit[c]).alias(f"centre_{c}") for c in RFM_FEATURES))
     .coalesce(1).write.parquet(path))


def place_in_segments(customers: DataFrame, path: str) -> DataFrame:
    """Add each customer's nearest cluster and its segment, by a saved segmentation."""
    def distance(row):
        return sum((((F.col(c) - row[f"mean_{c}"]) / row[f"deviation_{c}"] - row[f"centre_{c}"]) ** 2
                    for c in RFM_FEATURES), F.lit(0.0))

    clusters = customers.sparkSession.read.parquet(path).collect()  # a few rows
    options = [F.struct(distance(r).alias("distance"), F.lit(r.cluster).alias("cluster"),
                        F.lit(r.segment).alias("segment")) for r in clusters]
    return (customers.withColumn("nearest", F.array_min(F.array(*options)))
            .select("*", F.col("nearest.cluster"), F.col("nearest.segment")).drop("nearest"))


PENALTY = 0.005  # for each squared coefficient


def _logs(customers: DataFrame) -> DataFrame:
    return customers.withColumns({f"log_{c}": F.log1p(F.col(c).cast("double")) for c in RFM_FEATURES})


def fit_repeat_purchases(clean: DataFrame, until, path: str) -> bool:
    """Learn from the customers known at ``until`` which of them bought later.

    Penalised logistic regression on the scaled logarithms of their recency,
    frequency and monetary value.  Writes one row to ``path``: intercept and, for each
    feature, mean, deviation and coefficient.  Returns whether there was anyone to
    learn from; if not, nothing is written.
    """
    later = clean.where(F.col("invoice_ts") > F.lit(until)).select("customer_id").distinct()
    known = _logs(rfm(clean.where(F.col("invoice_ts") <= F.lit(until)), until))
    train = known.join(later.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
    logs = [f"log_{c}" for c in RFM_FEATURES]
    scale = train.agg(F.count("*").alias("n"), *(F.avg(c).alias(f"mean_{c}") for c in logs),
                      *(F.stddev_pop(c).alias(f"deviation_{c}") for c in logs)).first()
    if not scale.n:
        return False
    means = [scale[f"mean_{c}"] for c in logs]
    deviations = [scale[f"deviation_{c}"] or 1.0 for c in logs]
    scaled = train.select("label", *(((F.col(c) - m) / d).alias(c) for c, m, d in zip(logs, means, deviations)))
    # MLlib's penalty is half of regParam for each squared coefficient.
    model = (LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=500)
             .fit(VectorAssembler(inputCols=logs, outputCol="features").transform(scaled)))
    row = (float(model.intercept), means, deviations, model.coefficients.toArray().tolist())
    (clean.sparkSession.createDataFrame(
        [row], "intercept double, means array<double>, deviations array<double>, coefficients array<double>")
     .coalesce(1).write.parquet(path))
    return True


def score_repeat_purchases(customers: DataFrame, path: str) -> DataFrame:
    """Add ``probability`` of a purchase in the coming period, by a saved model."""
    model = customers.sparkSession.read.parquet(path).first()
    score = F.lit(model.intercept)
    for c, mean, deviation, coefficient in zip(RFM_FEATURES, model.means, model.deviations, model.coefficients):
        score = score + coefficient * (F.log1p(F.col(c).cast("double")) - mean) / deviation
    return customers.withColumn("probability", 1 / (1 + F.exp(-score)))


def sales_bridge(sales: DataFrame) -> DataFrame:
    """Each month's change in sales, split by what customers did.

    ``sales`` are clean sales lines, guests' included.  One row per month from the first to
    the last sale: previous, new_customers, returning (not seen the month before), growing,
    shrinking, lost (bought the month before only), guests and sales.  The previous month's
    sales and the six parts add up to ``sales``.
    """
    monthly = (sales.groupBy(F.when(has_customer(), F.col("customer_id")).alias("customer_id"),
                             month_of("invoice_ts").alias("month")).agg(F.sum("total_sales").alias("amount")))
    monthly = materialize(monthly)  # a row for each customer and month
    order = Window.partitionBy("customer_id").orderBy("month")
    after = F.add_months("month", 1)
    known = (monthly.where("customer_id is not null")
             .select("*", F.lag("month").over(order).alias("last"), F.lag("amount").over(order).alias("before"),
                     F.lead("month").over(order).alias("next")))
    change = F.when(F.col("last") == F.add_months("month", -1), F.col("amount") - F.col("before"))
    moves = known.select("month", F.when(F.col("last").isNull(), F.col("amount")).alias("new_customers"),
                         F.when(F.col("last").isNotNull() & change.isNull(), F.col("amount")).alias("returning"),
                         F.when(change > 0, change).alias("growing"), F.when(change < 0, change).alias("shrinking"),
                         F.lit(None).cast("double").alias("lost"))
    gone = known.where(F.col("next").isNull() | (F.col("next") > after)).select(after.alias("month"),
                                                                              (-F.col("amount")).alias("lost"))
    parts = ["new_customers", "returning", "growing", "shrinking", "lost"]
    per_month = (moves.unionByName(gone, allowMissingColumns=True).groupBy("month")
                 .agg(*(F.sum(c).alias(c) for c in parts)))
    totals = monthly.groupBy("month").agg(F.sum("amount").alias("sales"),
                                          F.sum(F.when(F.col("customer_id").isNull(), F.col("amount"))).alias("guest"))
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("end")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "end", F.expr("interval 1 month"))).alias("month"))
    by_month = Window.orderBy("month")  # one row per calendar month
    return (calendar.join(totals, "month", "left").join(per_month, "month", "left").fillna(0.0)
            .select("month", F.lag("sales", 1, 0.0).over(by_month).alias("previous"), *parts,
                    (F.col("guest") - F.lag("guest", 1, 0.0).over(by_month)).alias("guests"), "sales"))
