"""Customer segmentation jobs: k-means over scaled RFM, named segments and reports.

The whole job (``segment_customers``) runs clean lines -> customer RFM ->
sequential IQR trim -> z-scores -> k sweep (k = 2..10, ten restarts each, all
fitted in the same passes) -> chosen k -> nearest-centroid clusters -> named
segments, and writes the segmented customers, their summary and the audits of
the run as headered CSV.  The reports below all start from the segmented customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clustering, customers, profiling, segments
from tillroll.operators.cleaning import clean_segmentation_lines, cleaning_audit
from tillroll.session import materialize, shared_folder
from tillroll.sources.tables import invoice_lines

SEGMENT_COLUMNS = ["customer_id", "monetary", "frequency", "last_purchase_ts", "recency",
                   "cluster", "segment", "segment_description"]


def _trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_segmentation_lines(invoice_lines(spark, base_dir))
    return materialize(customers.iqr_filter_sequential(customers.rfm(clean)))


def _scaled(trimmed: DataFrame) -> DataFrame:
    return customers.standardize(trimmed, customers.RFM_FEATURES, keep=["customer_id"])


def kmeans_assign(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Each trimmed, standardised customer's cluster from the best of ten k-means restarts."""
    return clustering.kmeans_assign(_scaled(_trimmed(spark, base_dir)), k=k)


def cluster_inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared distance of each customer to its cluster centre, and the total inertia."""
    return clustering.cluster_inertia(materialize(kmeans_assign(spark, base_dir)))


def silhouette_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact Euclidean silhouette of every clustered customer, with the mean."""
    return clustering.silhouette_scores(materialize(kmeans_assign(spark, base_dir)))


def k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia and mean silhouette for k = 2..10."""
    sweep, _, _ = clustering.k_sweep(_scaled(_trimmed(spark, base_dir)))
    return sweep


def choose_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first k with the best silhouette, and that k capped at five."""
    return clustering.choose_k(k_sweep(spark, base_dir))


def segment_with_sweep(trimmed: DataFrame, ks=range(2, 11), cap: int = 5
                       ) -> tuple[DataFrame, DataFrame]:
    """Trimmed customers with cluster, segment and description, and the sweep that chose k.

    With fewer than two customers there is no k to choose; all are in cluster 0.
    """
    sweep, labeled, _ = clustering.k_sweep(_scaled(trimmed), ks)
    sweep = materialize(sweep)
    k = clustering.choose_k(sweep, cap).first()["chosen_k"]
    if k is None:
        with_cluster = trimmed.withColumn("cluster", F.lit(0))
    else:
        clusters = labeled.select("customer_id", F.col(f"k{k}").alias("cluster"))
        with_cluster = trimmed.join(clusters, "customer_id")
    labels = segments.label_clusters(with_cluster)
    found = segments.attach_segments(with_cluster, labels).select(*SEGMENT_COLUMNS)
    return materialize(found), sweep


def segment(trimmed: DataFrame, ks=range(2, 11), cap: int = 5) -> DataFrame:
    """Trimmed customers with cluster, segment and description, k chosen by silhouette."""
    return segment_with_sweep(trimmed, ks, cap)[0]


# Blanks around a text and quotes within it come back as they were written.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def segment_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Segment the customers of invoice lines and write every report of the run.

    Headered CSV folders under ``out_dir``: customers, summary, k_sweep (inertia and
    silhouette), cleaning_audit (rows removed per rule) and outlier_audit (customers
    removed per step).
    """
    rfm = materialize(customers.rfm(clean_segmentation_lines(lines)))
    found, sweep = segment_with_sweep(materialize(customers.iqr_filter_sequential(rfm)))
    reports = {"customers": found, "summary": segments.segment_summary(found), "k_sweep": sweep,
               "cleaning_audit": cleaning_audit(lines).where("profile = 'segmentation'"),
               "outlier_audit": customers.outlier_audit(rfm)}
    for name, report in reports.items():
        report.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/{name}")
    return found


def segment_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole segmentation job; writes customers and reports as headered CSV under ``out_dir``."""
    return segment_lines(invoice_lines(spark, base_dir), out_dir or shared_folder(spark, "segments"))


def cluster_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed density curve of each RFM feature per cluster."""
    return profiling.density_by_group(_segmented(spark, base_dir), customers.RFM_FEATURES, "cluster")


def _segmented(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment(_trimmed(spark, base_dir))


def cluster_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and percent per cluster of the chosen clustering."""
    return clustering.cluster_distribution(_segmented(spark, base_dir))


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unscaled RFM per cluster, to two places."""
    return segments.cluster_profiles(_segmented(spark, base_dir))


def label_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment name and description per cluster."""
    return _segmented(spark, base_dir).select("cluster", "segment", "segment_description").distinct()


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, percent and description per segment, largest first."""
    return segments.segment_distribution(_segmented(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: size, spend, frequency and recency figures, and revenue share."""
    return segments.segment_summary(_segmented(spark, base_dir))


def segment_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded per-segment figures for a dashboard."""
    return segments.segment_dashboard(_segmented(spark, base_dir))


def top_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three segments with most revenue and the three with most customers."""
    return segments.top_segments(segments.segment_summary(_segmented(spark, base_dir)))


def at_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, mean recency and revenue of at-risk customers."""
    return segments.at_risk_summary(_segmented(spark, base_dir))


def segmentation_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of a segmentation run."""
    return segments.segmentation_overview(_segmented(spark, base_dir))


def cluster_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers per cluster and RFM feature."""
    return profiling.box_stats(_segmented(spark, base_dir), customers.RFM_FEATURES, by=["cluster"])


EXPORT_SCHEMA = ("customer_id string, monetary double, frequency bigint, last_purchase_ts timestamp_ntz, "
                 "recency bigint, cluster int, segment string, segment_description string")


def export_segments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the segmentation job, write its CSV outputs and read the customers file back.

    Doubles are written with Spark's shortest round-trip text form, so the
    values read back equal the values written.
    """
    out_dir = out_dir or shared_folder(spark, "segments")
    segment_customers(spark, base_dir, out_dir)
    back = spark.read.options(**CSV_OPTIONS).schema(EXPORT_SCHEMA).csv(f"{out_dir}/customers")
    return back.select("customer_id", "monetary", "frequency", "recency", "cluster", "segment")
