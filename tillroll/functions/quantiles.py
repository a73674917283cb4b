"""Exact quantiles without gathering a group into one task.

Spark's ``percentile`` is exact but merges every distinct value of a group in
one task, and ``percentile_approx`` is bounded but only rank-approximate.  The
operators here need exact interpolated quartiles (outlier fences decide which
customers survive), so this module finds exact order statistics in a way whose
per-task memory does not grow with a group:

1. Collapse equal values to ``(value, weight)`` with a map-side combined
   aggregate, so a hot value is one row.
2. Cut each group's distinct values into ``buckets`` pieces at approximate
   quantiles (a fixed-size sketch per group).
3. Count the weight in every bucket (a small table) and take running sums, so
   the bucket that holds each wanted rank is known.
4. Sort only the buckets that hold a wanted rank, and read off the values.

Quantiles use linear interpolation between order statistics at 0-based
position ``q * (n - 1)`` (NumPy's and pandas' default).  NULL and NaN values
are skipped.  Groups are meant to be few (columns, clusters, segments): their
edges are broadcast, so that a large group stays spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import join_null_safe

DEFAULT_BUCKETS = 256


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                    with_count: bool = False) -> DataFrame:
    """One row per group of ``by`` with one column per entry of ``probs``.

    ``probs`` maps output column names to probabilities in [0, 1].  With
    ``with_count`` the group's count of non-missing values is added as ``n``.
    """
    by = list(by)
    whole = not by
    if whole:
        # the whole table is one group with a constant key
        df = df.withColumn("_all", F.lit(0))
        by = ["_all"]
    names = list(probs)
    x = F.col(value).cast("double")
    base = (df.select(*by, x.alias("_x"))
            .where(F.col("_x").isNotNull() & ~F.isnan("_x")))

    # 1. equal values collapse to one weighted row
    vc = base.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_w"))

    # 2. per-group bucket edges from a bounded sketch, plus the exact count
    edges_at = [i / buckets for i in range(1, buckets)]
    edges = F.broadcast(vc.groupBy(*by).agg(
        F.percentile_approx("_x", edges_at, 10 * buckets).alias("_edges"),
        F.sum("_w").alias("_n")))
    vcb = join_null_safe(vc, edges, by).withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col("_x"))))

    # 3. weight per bucket and the weight of all earlier buckets
    per_bucket = vcb.groupBy(*by, "_b").agg(F.sum("_w").alias("_bw"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_bw").over(wb), F.lit(0)))

    # ranks wanted: floor and ceil of q * (n - 1) for every probability
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"), F.lit(float(p)).alias("_p")) for name, p in probs.items()
    ]))
    targets = (edges.select(*by, "_n", wanted.alias("_t"))
               .select(*by, "_n", "_t._q", "_t._p")
               .withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
               .withColumn("_side", F.explode(F.array(F.lit("lo"), F.lit("hi"))))
               .withColumn("_r", F.when(F.col("_side") == "lo", F.floor("_pos"))
                           .otherwise(F.ceil("_pos")).cast("bigint")))
    located = F.broadcast(
        join_null_safe(targets, per_bucket, by)
        .where((F.col("_before") <= F.col("_r"))
               & (F.col("_r") < F.col("_before") + F.col("_bw")))
        .select(*by, "_q", "_pos", "_side", "_r", "_b", "_before"))

    # 4. sort only the buckets that hold a wanted rank
    hit = F.broadcast(located.select(*by, "_b").distinct())
    wc = Window.partitionBy(*by, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (join_null_safe(vcb, hit, by + ["_b"], "left_semi")
              .withColumn("_cum", F.sum("_w").over(wc)))
    picked = (join_null_safe(ranked, located, by + ["_b"])
              .where((F.col("_cum") - F.col("_w") <= F.col("_r") - F.col("_before"))
                     & (F.col("_r") - F.col("_before") < F.col("_cum")))
              .groupBy(*by, "_q", "_pos")
              .agg(F.max(F.when(F.col("_side") == "lo", F.col("_x"))).alias("_lo"),
                   F.max(F.when(F.col("_side") == "hi", F.col("_x"))).alias("_hi")))
    frac = F.col("_pos") - F.floor("_pos")
    interp = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac)
    result = (picked.groupBy(*by)
              .pivot("_q", names)
              .agg(F.first(interp)))
    if with_count:
        result = join_null_safe(result, edges.select(*by, F.col("_n").alias("n")), by)
    return result.drop("_all") if whole else result
