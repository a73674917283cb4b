"""Jobs on how customers come back, move between segments and buy over all channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import channels, customers, loyalty
from tillroll.operators.cleaning import clean_sales_lines, clean_segmentation_lines
from tillroll.plans.lines import HAS_CUSTOMER_SQL, VALID_SALE_SQL
from tillroll.plans.segments import segment
from tillroll.plans.uploads import ingest_shop_uploads
from tillroll.session import materialize, shared_folder
from tillroll.sources.tables import invoice_lines


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_segmentation_lines(invoice_lines(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again in later months."""
    return loyalty.customer_cohorts(_clean(spark, base_dir))


CUSTOMER_COHORTS_SQL = f"""
WITH sales AS (
  SELECT customer_id, date_trunc('month', invoice_ts)::DATE AS month, CAST(quantity AS DOUBLE) * price AS amount,
         min(date_trunc('month', invoice_ts)::DATE) OVER (PARTITION BY customer_id) AS cohort
  FROM invoice_lines WHERE {HAS_CUSTOMER_SQL} AND {VALID_SALE_SQL}
), sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort, datediff('month', cohort, month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, 100.0 * count(DISTINCT customer_id) / cohort_size AS retention_pct,
       sum(amount) AS sales
FROM sales JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""


def sales_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why sales rose or fell each month: new, returning, growing, shrinking and lost customers, guests."""
    return loyalty.sales_bridge(clean_sales_lines(invoice_lines(spark, base_dir)))


SALES_BRIDGE_SQL = f"""
WITH sales AS (
  SELECT CASE WHEN {HAS_CUSTOMER_SQL} THEN customer_id END AS customer, date_trunc('month', invoice_ts)::DATE AS month,
         sum(CAST(quantity AS DOUBLE) * price) AS amount
  FROM invoice_lines WHERE {VALID_SALE_SQL} GROUP BY 1, 2
),
months AS (
  SELECT unnest(range(min(month), max(month) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM sales
),
firsts AS (SELECT customer, min(month) AS first FROM sales WHERE customer IS NOT NULL GROUP BY 1),
pairs AS (  -- every customer in every month, with the month before
  SELECT m.month, first, coalesce(now.amount, 0) AS now, coalesce(ago.amount, 0) AS ago
  FROM months m CROSS JOIN firsts f
  LEFT JOIN sales now ON now.customer = f.customer AND now.month = m.month
  LEFT JOIN sales ago ON ago.customer = f.customer AND ago.month = m.month - INTERVAL 1 MONTH
),
known AS (
  SELECT month, sum(CASE WHEN first = month THEN now ELSE 0 END) AS new_customers,
         sum(CASE WHEN first < month AND ago = 0 THEN now ELSE 0 END) AS came_back,
         sum(CASE WHEN now > ago AND ago > 0 THEN now - ago ELSE 0 END) AS growing,
         sum(CASE WHEN now < ago AND now > 0 THEN now - ago ELSE 0 END) AS shrinking,
         sum(CASE WHEN now = 0 THEN -ago ELSE 0 END) AS lost
  FROM pairs GROUP BY month
),
totals AS (
  SELECT m.month, coalesce(sum(amount), 0) AS sales, coalesce(sum(amount) FILTER (customer IS NULL), 0) AS guest
  FROM months m LEFT JOIN sales s ON s.month = m.month GROUP BY m.month
)
SELECT month, lag(sales, 1, 0) OVER w AS previous, coalesce(new_customers, 0) AS new_customers,
       coalesce(came_back, 0) AS "returning", coalesce(growing, 0) AS growing, coalesce(shrinking, 0) AS shrinking,
       coalesce(lost, 0) AS lost, guest - lag(guest, 1, 0) OVER w AS guests, sales
FROM totals LEFT JOIN known USING (month) WINDOW w AS (ORDER BY month)
"""


def segment_history(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every customer's segment at each month's end, by one segmentation that is saved and then applied.

    The segmentation is fitted on all lines and written to ``model_dir``.
    """
    model = f"{model_dir or shared_folder(spark, 'segmentation')}/model"
    clean = _clean(spark, base_dir)
    known = materialize(customers.rfm(clean))
    loyalty.save_segmentation(segment(customers.iqr_filter_sequential(known)), model)
    return loyalty.place_in_segments(loyalty.monthly_rfm(clean), model)


def repeat_purchase_scores(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                           days: int = 90) -> DataFrame:
    """Every customer's chance to buy within the next ``days``, learned from the last ones.

    The model is written to ``model_dir``.  Without customers to learn from there are no rows.
    """
    model = f"{model_dir or shared_folder(spark, 'repeat-purchases')}/model"
    clean = _clean(spark, base_dir)
    until = clean.agg(F.max("invoice_ts") - F.expr(f"interval {days} days")).first()[0]
    now = customers.rfm(clean).drop("last_purchase_ts")
    if until is None or not loyalty.fit_repeat_purchases(clean, until, model):
        return now.where("false").withColumn("probability", F.lit(0.0))
    return loyalty.score_repeat_purchases(now, model)


def all_channel_customers(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Customers' value over till lines and shop uploads, merged into one ledger without double counting.

    The ledger is written to ``ledger_dir``.
    """
    ledger = f"{ledger_dir or shared_folder(spark, 'ledger')}/lines"
    channels.merge_channels(invoice_lines(spark, base_dir), ingest_shop_uploads(spark, base_dir)).write.parquet(ledger)
    return channels.value_customers(spark.read.parquet(ledger))
