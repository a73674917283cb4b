"""Named customer segments and the reports built on them.

Clusters are named by comparing each cluster's mean recency, frequency and
monetary value with the means over all clustered customers; clusters that
earn the same name merge in every report.  All reports are small grouped
aggregates over the segmented customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import round_half_even
from tillroll.functions.quantiles import exact_quantiles

# Segment names and descriptions, in rule order (the first true rule wins).
SEGMENT_RULES = [
    ("VIP Customers", "Highest value, most frequent, recently active"),
    ("Loyal Customers", "Above average in all metrics, recently active"),
    ("At-Risk Customers", "Haven't purchased in 6+ months"),
    ("New Customers", "Recent first-time or low-frequency buyers"),
    ("Low Spenders", "Below average monetary value"),
    ("Occasional Shoppers", "Infrequent purchasers"),
]
MIXED_DESCRIPTION = "Mixed characteristics"


def label_clusters(customers: DataFrame, cluster: str = "cluster") -> DataFrame:
    """``(cluster, segment, segment_description)`` by the first matching rule.

    ``r``, ``f``, ``m`` are the cluster's mean recency, frequency and monetary
    value; ``F`` and ``M`` the means over all customers.  Comparisons are strict.
    """
    means = customers.select(F.struct(F.avg("frequency").alias("F"), F.avg("monetary").alias("M"))).scalar()
    g = customers.groupBy(cluster).agg(F.avg("recency").alias("r"), F.avg("frequency").alias("f"),
                                       F.avg("monetary").alias("m"))
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    Fm, Mm = means.getField("F"), means.getField("M")
    conds = [
        (r < 30) & (f > 1.5 * Fm) & (m > 1.5 * Mm),
        (r < 60) & (f > Fm) & (m > Mm),
        r > 180,
        (r < 30) & (f < 0.5 * Fm),
        m < 0.5 * Mm,
        f < 2,
    ]
    seg = None
    desc = None
    for cond, (name, text) in zip(conds, SEGMENT_RULES):
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
        desc = F.when(cond, F.lit(text)) if desc is None else desc.when(cond, F.lit(text))
    seg = seg.otherwise(F.concat(F.lit("Segment "), F.col(cluster).cast("string")))
    desc = desc.otherwise(F.lit(MIXED_DESCRIPTION))
    return g.select(F.col(cluster).cast("int").alias(cluster), seg.alias("segment"),
                    desc.alias("segment_description"))


def attach_segments(customers: DataFrame, labels: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Each customer with its cluster's segment name and description (labels are one
    row per cluster, so they are broadcast)."""
    return customers.join(F.broadcast(labels), cluster, "left")


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Customers, percent and description per segment, ranked largest first."""
    g = seg.groupBy("segment", "segment_description").agg(F.count(F.lit(1)).alias("customers"))
    order = [F.col("customers").desc(), F.col("segment").asc()]
    return g.select("segment", "segment_description", "customers",
                    (100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("pct"),
                    F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def segment_summary(seg: DataFrame) -> DataFrame:
    """Per segment: count; mean, total and median spend; mean and median frequency and
    recency, rounded half to even to 2 places; revenue share of the rounded totals."""
    g = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_monetary"), F.avg("frequency").alias("avg_frequency"),
        F.avg("recency").alias("avg_recency"))
    med = None
    for c in ("monetary", "frequency", "recency"):
        q = exact_quantiles(seg, c, {f"median_{c}": 0.5}, by=["segment"])
        med = q if med is None else med.join(q, "segment")
    j = g.join(med, "segment")
    r = {c: round_half_even(c, 2) for c in ["avg_monetary", "total_monetary", "median_monetary",
                                            "avg_frequency", "median_frequency", "avg_recency",
                                            "median_recency"]}
    out = j.select("segment", "customer_count", *[r[c].alias(c) for c in r])
    share = 100.0 * F.col("total_monetary") / F.sum("total_monetary").over(Window.partitionBy())
    return out.withColumn("revenue_share_pct", round_half_even(share, 1))


def segment_dashboard(seg: DataFrame) -> DataFrame:
    """Unrounded means, revenue, share and size per segment, with the name's last word."""
    g = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monetary").alias("avg_monetary"),
        F.avg("frequency").alias("avg_frequency"), F.avg("recency").alias("avg_recency"),
        F.sum("monetary").alias("revenue"))
    return g.select("segment", F.substring_index("segment", " ", -1).alias("short_name"), "customers",
                    "avg_monetary", "avg_frequency", "avg_recency", "revenue",
                    (100.0 * F.col("revenue") / F.sum("revenue").over(Window.partitionBy()))
                    .alias("revenue_share_pct"))


def top_segments(summary: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` segments by revenue (with share) and by customers (with mean spend)."""
    by_rev = [F.col("total_monetary").desc(), F.col("segment").asc()]
    by_cnt = [F.col("customer_count").desc(), F.col("total_monetary").desc(), F.col("segment").asc()]
    rev = summary.select(F.lit("revenue").alias("ranking"),
                         F.row_number().over(Window.orderBy(*by_rev)).cast("int").alias("rank"),
                         "segment", F.col("total_monetary").cast("double").alias("value"),
                         F.col("revenue_share_pct").alias("extra"))
    cnt = summary.select(F.lit("customers").alias("ranking"),
                         F.row_number().over(Window.orderBy(*by_cnt)).cast("int").alias("rank"),
                         "segment", F.col("customer_count").cast("double").alias("value"),
                         F.col("avg_monetary").alias("extra"))
    return rev.where(F.col("rank") <= n).unionByName(cnt.where(F.col("rank") <= n))


def at_risk_summary(seg: DataFrame) -> DataFrame:
    """Count, mean recency and revenue of customers in at-risk segments; no row if none."""
    g = seg.where(F.col("segment").contains("At-Risk")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency").alias("avg_recency"),
        F.sum("monetary").alias("revenue"))
    return g.where(F.col("customers") > 0)


def segmentation_overview(seg: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Customers, distinct clusters, distinct segment names and the three feature means."""
    return seg.agg(F.count(F.lit(1)).alias("customers"),
                   F.count_distinct(cluster).cast("int").alias("clusters"),
                   F.count_distinct("segment").cast("int").alias("segments"),
                   F.avg("monetary").alias("avg_monetary"), F.avg("frequency").alias("avg_frequency"),
                   F.avg("recency").alias("avg_recency"))


def cluster_profiles(seg: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Mean unscaled monetary, frequency and recency per cluster, to 2 places."""
    g = seg.groupBy(cluster).agg(F.avg("monetary").alias("m"), F.avg("frequency").alias("f"),
                                 F.avg("recency").alias("r"))
    return g.select(F.col(cluster).cast("int").alias(cluster), round_half_even("m", 2).alias("monetary"),
                    round_half_even("f", 2).alias("frequency"), round_half_even("r", 2).alias("recency"))
