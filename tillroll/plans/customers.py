"""Customer queries: totals, RFM scores, IQR outlier trim, scaling and box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expr import valid_sale
from tillroll.operators import customers, profiling
from tillroll.operators.cleaning import clean_segmentation_lines
from tillroll.plans.lines import HAS_CUSTOMER_SQL, VALID_SALE_SQL
from tillroll.sources.tables import invoice_lines


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_segmentation_lines(invoice_lines(spark, base_dir))


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: total spend, distinct invoices and latest purchase time."""
    return customers.customer_totals(_clean(spark, base_dir))


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, sum(CAST(quantity AS DOUBLE) * price) AS monetary,
       count(DISTINCT invoice) AS frequency, max(invoice_ts) AS last_purchase_ts
FROM invoice_lines WHERE {HAS_CUSTOMER_SQL} AND {VALID_SALE_SQL} GROUP BY customer_id
"""


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customers.rfm(_clean(spark, base_dir))


CUSTOMER_RFM_SQL = f"""
WITH t AS ({CUSTOMER_TOTALS_SQL})
SELECT customer_id, monetary, frequency, last_purchase_ts,
       date_sub('day', last_purchase_ts, (SELECT max(last_purchase_ts) FROM t)) AS recency
FROM t
"""


def monetary_iqr_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose monetary value lies within the 1.5 IQR fences."""
    return customers.iqr_filter(customers.rfm(_clean(spark, base_dir)), "monetary")


def _fenced(src: str, col: str) -> str:
    return (f"(SELECT * FROM {src} WHERE {col} BETWEEN "
            f"(SELECT quantile_cont({col}, 0.25) - 1.5 * (quantile_cont({col}, 0.75) - quantile_cont({col}, 0.25)) FROM {src}) AND "
            f"(SELECT quantile_cont({col}, 0.75) + 1.5 * (quantile_cont({col}, 0.75) - quantile_cont({col}, 0.25)) FROM {src}))")


MONETARY_IQR_FILTER_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}) SELECT * FROM {_fenced('r', 'monetary')}
"""


def rfm_outlier_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers left after sequential IQR trims on monetary, frequency, recency."""
    return customers.iqr_filter_sequential(customers.rfm(_clean(spark, base_dir)))


RFM_OUTLIER_TRIM_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}), s1 AS {_fenced('r', 'monetary')}, s2 AS {_fenced('s1', 'frequency')}
SELECT * FROM {_fenced('s2', 'recency')}
"""


def outlier_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers removed at each step of the sequential IQR trim."""
    return customers.outlier_audit(customers.rfm(_clean(spark, base_dir)))


def _fence_row(step: int, src: str, col: str) -> str:
    q1, q3 = f"quantile_cont({col}, 0.25)", f"quantile_cont({col}, 0.75)"
    return (f"SELECT {step} AS step, '{col}' AS feature, "
            f"(SELECT count(*) FROM {src}) AS before, "
            f"(SELECT count(*) FROM {src}) - (SELECT count(*) FROM s{step}) AS removed, "
            f"(SELECT {q1} - 1.5 * ({q3} - {q1}) FROM {src}) AS lower, "
            f"(SELECT {q3} + 1.5 * ({q3} - {q1}) FROM {src}) AS upper")


OUTLIER_AUDIT_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL}), s1 AS {_fenced('r', 'monetary')}, s2 AS {_fenced('s1', 'frequency')},
s3 AS {_fenced('s2', 'recency')},
a AS ({_fence_row(1, 'r', 'monetary')} UNION ALL {_fence_row(2, 's1', 'frequency')}
      UNION ALL {_fence_row(3, 's2', 'recency')}
      UNION ALL SELECT 4, 'total', (SELECT count(*) FROM r), (SELECT count(*) FROM r) - (SELECT count(*) FROM s3),
                NULL, NULL)
SELECT CAST(step AS INTEGER) AS step, feature, before, removed, lower, upper,
       CASE WHEN before > 0 THEN 100.0 * removed / before END AS pct_removed FROM a
"""


def _standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    trimmed = customers.iqr_filter_sequential(customers.rfm(_clean(spark, base_dir)))
    return customers.standardize(trimmed, customers.RFM_FEATURES, keep=["customer_id"])


def standardize_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of the trimmed customers' RFM features (population deviation)."""
    return _standardized(spark, base_dir)


def _z(col: str, src: str) -> str:
    return (f"CASE WHEN (SELECT stddev_pop({col}) FROM {src}) = 0 THEN {col} - (SELECT avg({col}) FROM {src}) "
            f"ELSE ({col} - (SELECT avg({col}) FROM {src})) / (SELECT stddev_pop({col}) FROM {src}) END")


STANDARDIZE_RFM_SQL = f"""
WITH t AS ({RFM_OUTLIER_TRIM_SQL})
SELECT customer_id, {_z('monetary', 't')} AS z_monetary, {_z('frequency', 't')} AS z_frequency,
       {_z('recency', 't')} AS z_recency FROM t
"""


def scaling_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of each scaled RFM feature, to two places."""
    return customers.scaling_audit(_standardized(spark, base_dir))


SCALING_AUDIT_SQL = f"""
WITH z AS ({STANDARDIZE_RFM_SQL}),
a AS (SELECT 'monetary' AS feature, avg(z_monetary) AS m, stddev_pop(z_monetary) AS s FROM z
      UNION ALL SELECT 'frequency', avg(z_frequency), stddev_pop(z_frequency) FROM z
      UNION ALL SELECT 'recency', avg(z_recency), stddev_pop(z_recency) FROM z)
SELECT feature, round_even(m * 100, 0) / 100 + 0.0 AS mean, round_even(s * 100, 0) / 100 + 0.0 AS std FROM a
"""


def rfm_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of customer monetary, frequency and recency."""
    return profiling.box_stats(customers.rfm(_clean(spark, base_dir)), customers.RFM_FEATURES)


def _box_sql(src: str, by: str = "") -> str:
    keys = f"{by}, feature" if by else "feature"
    val = "CAST(value AS DOUBLE)"
    return f"""
l AS (SELECT {by + ', ' if by else ''}'monetary' AS feature, CAST(monetary AS DOUBLE) AS value FROM {src}
      UNION ALL SELECT {by + ', ' if by else ''}'frequency', CAST(frequency AS DOUBLE) FROM {src}
      UNION ALL SELECT {by + ', ' if by else ''}'recency', CAST(recency AS DOUBLE) FROM {src}),
q AS (SELECT {keys}, quantile_cont({val}, 0.25) AS q1, quantile_cont({val}, 0.5) AS median,
             quantile_cont({val}, 0.75) AS q3 FROM l GROUP BY {keys})
SELECT {', '.join('q.' + k.strip() for k in keys.split(','))}, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l USING ({keys}) GROUP BY {', '.join('q.' + k.strip() for k in keys.split(','))}, q1, median, q3
"""


RFM_BOX_STATS_SQL = f"WITH r AS ({CUSTOMER_RFM_SQL}), {_box_sql('r')}"


def approx_rfm_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and fences of the RFM features over all customers."""
    return customers.approx_quartiles(customers.rfm(_clean(spark, base_dir)))


def approx_customers_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per country and month."""
    lines = invoice_lines(spark, base_dir).where(valid_sale() & F.col("customer_id").isNotNull())
    return customers.approx_customers_by_month(lines)
