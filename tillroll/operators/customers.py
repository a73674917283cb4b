"""Customer features: totals, recency/frequency/monetary (RFM), outlier trim, scaling.

Per-customer aggregation is one shuffle keyed by customer.  Spark plans the
distinct invoice count in two levels (customer and invoice first, then
customer), each with map-side partial aggregation, so a customer holding a
large share of all lines does not pile its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.expr import round_half_even, whole_days_between
from tillroll.functions.quantiles import exact_quantiles
from tillroll.session import materialize

RFM_FEATURES = ["monetary", "frequency", "recency"]


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: total spend, distinct invoices and latest purchase time."""
    return clean.groupBy("customer_id").agg(
        F.sum("total_sales").alias("monetary"),
        F.count_distinct("invoice").alias("frequency"),
        F.max("invoice_ts").alias("last_purchase_ts"),
    )


def rfm(clean: DataFrame, as_of=None) -> DataFrame:
    """Customer totals plus ``recency``: whole days from the last purchase to the anchor.

    The anchor is the latest purchase over all counted lines (a scalar
    subquery evaluated once), unless ``as_of`` is given.
    """
    totals = customer_totals(clean)
    anchor = (F.lit(as_of).cast("timestamp_ntz") if as_of is not None
              else totals.select(F.max("last_purchase_ts")).scalar())
    return totals.withColumn("recency", whole_days_between("last_purchase_ts", anchor))


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: exact interpolated p25 and p75 of ``column`` and the k-IQR fences."""
    q = exact_quantiles(df, column, {"p25": 0.25, "p75": 0.75})
    iqr = F.col("p75") - F.col("p25")
    return q.select("p25", "p75", (F.col("p25") - k * iqr).alias("lower"),
                    (F.col("p75") + k * iqr).alias("upper"))


def _within(df: DataFrame, column: str, k: float) -> tuple[Row, DataFrame]:
    """The fences of ``column``, and the rows within them."""
    fences = iqr_fences(df, column, k).first()  # a few numbers, worked out once
    if fences is None:  # no values, so no fences
        return Row(p25=None, p75=None, lower=None, upper=None), df.where("false")
    return fences, df.where(F.col(column).between(fences.lower, fences.upper))


def iqr_filter(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows with ``p25 - k IQR <= column <= p75 + k IQR``, bounds included."""
    return _within(df, column, k)[1]


def iqr_filter_sequential(df: DataFrame, columns: Sequence[str] = tuple(RFM_FEATURES),
                          k: float = 1.5) -> DataFrame:
    """Apply ``iqr_filter`` column by column, each on the survivors of the previous step.

    The rows are stored once; each step only adds its fences to the filter.
    """
    out = materialize(df)
    for c in columns:
        out = iqr_filter(out, c, k)
    return out


def outlier_audit(df: DataFrame, columns: Sequence[str] = tuple(RFM_FEATURES),
                  k: float = 1.5) -> DataFrame:
    """One row per trim step with customers before, removed, the fences and percent removed,
    then a ``total`` row."""
    current = materialize(df)
    first = before = current.count()
    rows = []
    for step, c in enumerate(columns, start=1):
        fences, current = _within(current, c, k)
        after = current.count()
        rows.append((step, c, before, before - after, fences.lower, fences.upper))
        before = after
    rows.append((len(columns) + 1, "total", first, first - before, None, None))
    return (df.sparkSession.createDataFrame(rows, "step int, feature string, before bigint, removed bigint, "
                                                  "lower double, upper double")
            .withColumn("pct_removed", F.try_divide(100.0 * F.col("removed"), F.col("before"))))


def standardize(df: DataFrame, columns: Sequence[str], prefix: str = "z_",
                keep: Sequence[str] = ()) -> DataFrame:
    """Z-scores with population deviation: ``(x - mean) / std``, or ``x - mean`` when std is 0.

    The means and deviations come from one aggregate read as a scalar subquery.
    """
    stats = df.select(F.struct(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                               *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)])
                      ).scalar()
    outs = []
    for i, c in enumerate(columns):
        m, s = stats.getField(f"m_{i}"), stats.getField(f"s_{i}")
        centred = F.col(c).cast("double") - m
        outs.append(F.when(s == 0, centred).otherwise(centred / s).alias(f"{prefix}{c}"))
    return df.select(*keep, *outs)


def scaling_audit(scaled: DataFrame, columns: Sequence[str] = tuple(RFM_FEATURES),
                  prefix: str = "z_") -> DataFrame:
    """Mean and population deviation of each scaled column, rounded half to even to 2 places."""
    agg = scaled.agg(*[F.avg(f"{prefix}{c}").alias(f"m_{c}") for c in columns],
                     *[F.stddev_pop(f"{prefix}{c}").alias(f"s_{c}") for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                 F.col(f"s_{c}").alias("std")) for c in columns])).alias("r")).select("r.*")
    return stacked.select("feature", round_half_even("mean", 2).alias("mean"),
                          round_half_even("std", 2).alias("std"))


def approx_quartiles(df: DataFrame, columns: Sequence[str] = tuple(RFM_FEATURES),
                     accuracy: int = 10_000, k: float = 1.5) -> DataFrame:
    """Rank-approximate quartiles and fences per column from one bounded-size sketch each.

    The rank error is at most ``n / accuracy``; no sort and no exact buffer.
    """
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy)
                   .alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in columns])).alias("r"))
    q = stacked.select("r.feature", F.col("r.q")[0].alias("p25"), F.col("r.q")[1].alias("p50"),
                       F.col("r.q")[2].alias("p75"))
    iqr = F.col("p75") - F.col("p25")
    return q.withColumn("lower", F.col("p25") - k * iqr).withColumn("upper", F.col("p75") + k * iqr)


def approx_customers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers (HyperLogLog++) and exact line count per country and month."""
    return (clean.groupBy("country", F.trunc("invoice_ts", "month").cast("date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
                 F.count(F.lit(1)).alias("lines")))
