"""Queries that break clean sales lines down by country, product and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales
from tillroll.operators.cleaning import clean_sales_lines
from tillroll.plans.lines import VALID_SALE_SQL
from tillroll.sources.tables import invoice_lines


def _tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sales_lines(invoice_lines(spark, base_dir))


AMOUNTS_SQL = f"SELECT *, CAST(quantity AS DOUBLE) * price AS amount FROM invoice_lines WHERE {VALID_SALE_SQL}"


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries with the highest total sales."""
    return sales.top_countries(_tx(spark, base_dir), 10)


TOP_COUNTRIES_SQL = f"""
WITH a AS ({AMOUNTS_SQL}), g AS (SELECT country, sum(amount) AS sales FROM a
  WHERE country IS NOT NULL GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, country) AS INTEGER) AS rank, country, sales
FROM g ORDER BY sales DESC, country LIMIT 10
"""


def country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top-eight country's percent of the top eight's combined sales."""
    return sales.country_share(_tx(spark, base_dir), 8)


COUNTRY_SHARE_SQL = f"""
WITH a AS ({AMOUNTS_SQL}), g AS (SELECT country, sum(amount) AS sales FROM a
  WHERE country IS NOT NULL GROUP BY country ORDER BY sales DESC, country LIMIT 8)
SELECT country, sales, 100.0 * sales / sum(sales) OVER () AS pct FROM g
"""


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten descriptions with the highest total sales, labels cut to twenty characters."""
    return sales.top_products(_tx(spark, base_dir), 10)


TOP_PRODUCTS_SQL = f"""
WITH a AS ({AMOUNTS_SQL}), g AS (SELECT description, sum(amount) AS sales FROM a
  WHERE description IS NOT NULL GROUP BY description)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, description) AS INTEGER) AS rank, description,
       CASE WHEN length(description) > 20 THEN substring(description, 1, 20) || '...' ELSE description END
         AS label, sales
FROM g ORDER BY sales DESC, description LIMIT 10
"""


def avg_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line amount per calendar month, years pooled."""
    return sales.avg_sales_by_month(_tx(spark, base_dir))


AVG_SALES_BY_MONTH_SQL = f"""
WITH a AS ({AMOUNTS_SQL})
SELECT CAST(month(invoice_ts) AS INTEGER) AS month, monthname(min(invoice_ts)) AS month_name,
       avg(amount) AS avg_sales
FROM a GROUP BY month(invoice_ts)
"""


def avg_sales_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line amount per weekday, seven rows, Monday first."""
    return sales.avg_sales_by_weekday(_tx(spark, base_dir))


AVG_SALES_BY_WEEKDAY_SQL = f"""
WITH a AS ({AMOUNTS_SQL}), g AS (SELECT isodow(invoice_ts) - 1 AS d, avg(amount) AS avg_sales FROM a GROUP BY 1),
s AS (SELECT range AS d FROM range(7))
SELECT CAST(s.d AS INTEGER) AS day_of_week,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][s.d + 1] AS day_name,
       g.avg_sales
FROM s LEFT JOIN g ON g.d = s.d
"""


def avg_sales_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean line amount per observed hour."""
    return sales.avg_sales_by_hour(_tx(spark, base_dir))


AVG_SALES_BY_HOUR_SQL = f"""
WITH a AS ({AMOUNTS_SQL})
SELECT CAST(hour(invoice_ts) AS INTEGER) AS hour, avg(amount) AS avg_sales, count(*) AS lines
FROM a GROUP BY 1
"""


def peak_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best weekday, month and hour by mean line amount."""
    return sales.peak_periods(_tx(spark, base_dir))


PEAK_PERIODS_SQL = f"""
WITH a AS ({AMOUNTS_SQL}),
m AS (SELECT 'weekday' AS period_type, isodow(invoice_ts) - 1 AS period, avg(amount) AS v FROM a GROUP BY 2
      UNION ALL SELECT 'month', month(invoice_ts), avg(amount) FROM a GROUP BY 2
      UNION ALL SELECT 'hour', hour(invoice_ts), avg(amount) FROM a GROUP BY 2),
b AS (SELECT *, row_number() OVER (PARTITION BY period_type ORDER BY v DESC, period) AS rn FROM m)
SELECT period_type, CAST(period AS INTEGER) AS period,
       CASE period_type
         WHEN 'weekday' THEN ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][period + 1]
         WHEN 'month' THEN ['January','February','March','April','May','June','July','August','September',
                            'October','November','December'][period]
         ELSE CAST(period AS VARCHAR) END AS name,
       v AS avg_sales
FROM b WHERE rn = 1
"""


def seasonal_boost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent by which Q4 mean line sales exceed Q2, when all twelve months occur."""
    return sales.seasonal_boost(_tx(spark, base_dir))


SEASONAL_BOOST_SQL = f"""
WITH a AS ({AMOUNTS_SQL}), m AS (SELECT month(invoice_ts) AS month, avg(amount) AS v FROM a GROUP BY 1),
s AS (SELECT count(*) AS months, avg(v) FILTER (WHERE month IN (4, 5, 6)) AS q2,
             avg(v) FILTER (WHERE month IN (10, 11, 12)) AS q4 FROM m)
SELECT q2, q4, CASE WHEN q2 <> 0 THEN (q4 - q2) * 100.0 / q2 END AS boost_pct FROM s WHERE months = 12
"""


def sales_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole sales-pattern job as one long table of breakdowns."""
    return sales.sales_patterns(_tx(spark, base_dir), 10)


SALES_PATTERNS_SQL = f"""
WITH a AS ({AMOUNTS_SQL}),
c AS (SELECT country AS label, sum(amount) AS value FROM a WHERE country IS NOT NULL GROUP BY 1),
p AS (SELECT description, sum(amount) AS value FROM a WHERE description IS NOT NULL GROUP BY 1),
s AS (SELECT range AS d FROM range(7)),
w AS (SELECT isodow(invoice_ts) - 1 AS d, avg(amount) AS value FROM a GROUP BY 1)
SELECT 'country' AS breakdown, label, value,
       CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
UNION ALL
SELECT 'product', CASE WHEN length(description) > 20 THEN substring(description, 1, 20) || '...'
                       ELSE description END, value,
       CAST(row_number() OVER (ORDER BY value DESC, description) AS INTEGER) AS rank
FROM p QUALIFY rank <= 10
UNION ALL
SELECT 'month', CAST(month(invoice_ts) AS VARCHAR), avg(amount), NULL FROM a GROUP BY month(invoice_ts)
UNION ALL
SELECT 'weekday', ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][s.d + 1],
       w.value, NULL FROM s LEFT JOIN w ON w.d = s.d
UNION ALL
SELECT 'hour', CAST(hour(invoice_ts) AS VARCHAR), avg(amount), NULL FROM a GROUP BY hour(invoice_ts)
"""
