"""Queries over raw invoice lines: cleaning, audit, previews and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.expr import line_amount, valid_sale
from tillroll.operators import cleaning, profiling, sales
from tillroll.sources.tables import invoice_lines

# A line records a sale when quantity and price are positive (NaN price fails).
# NaN price fails "price * 0 = 0"; DuckDB's pushed-down "price > 0" alone lets NaN through.
VALID_SALE_SQL = "quantity > 0 AND price > 0 AND NOT isnan(price) AND price * 0 = 0"
HAS_CUSTOMER_SQL = "customer_id IS NOT NULL AND customer_id NOT IN ('', 'nan')"
LINE_COLUMNS_SQL = ("invoice, stock_code, description, quantity, invoice_ts, price, "
                    "customer_id, country, CAST(quantity AS DOUBLE) * price AS total_sales")


def clean_segmentation_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines fit for customer segmentation, with their amount."""
    return cleaning.clean_segmentation_lines(invoice_lines(spark, base_dir))


CLEAN_SEGMENTATION_LINES_SQL = f"""
SELECT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE {HAS_CUSTOMER_SQL} AND {VALID_SALE_SQL}
"""


def clean_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines fit for sales analysis (anonymous sales kept), with their amount."""
    return cleaning.clean_sales_lines(invoice_lines(spark, base_dir))


CLEAN_SALES_LINES_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM invoice_lines WHERE {VALID_SALE_SQL}"


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines in, removed per rule and out, for both cleaning profiles."""
    return cleaning.cleaning_audit(invoice_lines(spark, base_dir))


CLEANING_AUDIT_SQL = f"""
WITH c AS (
  SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE NOT coalesce({HAS_CUSTOMER_SQL}, false)) AS seg_missing,
         count(*) FILTER (WHERE coalesce({HAS_CUSTOMER_SQL}, false)
                          AND NOT coalesce({VALID_SALE_SQL}, false)) AS seg_invalid,
         count(*) FILTER (WHERE NOT coalesce({VALID_SALE_SQL}, false)) AS fc_invalid
  FROM invoice_lines)
SELECT 'segmentation' AS profile, rows_in, seg_missing AS missing_customer, seg_invalid AS invalid,
       rows_in - seg_missing - seg_invalid AS rows_out FROM c
UNION ALL
SELECT 'forecasting', rows_in, 0, fc_invalid, rows_in - fc_invalid FROM c
"""


def sequence_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fallback clock: the i-th line in load order gets 2023-01-01 00:00 plus i hours."""
    return cleaning.sequence_timestamps(invoice_lines(spark, base_dir))


SEQUENCE_TIMESTAMPS_SQL = """
SELECT loaded_at, invoice, stock_code, quantity, invoice_ts,
       row_number() OVER (ORDER BY loaded_at, invoice, stock_code, quantity, invoice_ts) - 1 AS position,
       TIMESTAMP '2023-01-01 00:00:00' + to_hours(CAST(row_number() OVER (
           ORDER BY loaded_at, invoice, stock_code, quantity, invoice_ts) - 1 AS BIGINT)) AS seq_ts
FROM invoice_lines
"""


def preview_latest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most recently loaded lines."""
    return cleaning.preview_latest_lines(invoice_lines(spark, base_dir))


PREVIEW_LATEST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at DESC, invoice, stock_code, quantity) AS INTEGER) AS rank,
       invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, loaded_at
FROM invoice_lines ORDER BY loaded_at DESC, invoice, stock_code, quantity LIMIT 5
"""


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of each invoice_lines column."""
    return profiling.profile_columns(invoice_lines(spark, base_dir))


PROFILE_COLUMNS_SQL = """
WITH c AS (SELECT count(*) AS n, count(invoice) AS c1, count(stock_code) AS c2, count(description) AS c3,
                  count(quantity) AS c4, count(invoice_ts) AS c5, count(price) AS c6,
                  count(customer_id) AS c7, count(country) AS c8, count(loaded_at) AS c9
           FROM invoice_lines)
SELECT * FROM (
  SELECT 1 AS position, 'invoice' AS name, 'string' AS type, c1 AS non_null, n AS rows FROM c UNION ALL
  SELECT 2, 'stock_code', 'string', c2, n FROM c UNION ALL
  SELECT 3, 'description', 'string', c3, n FROM c UNION ALL
  SELECT 4, 'quantity', 'bigint', c4, n FROM c UNION ALL
  SELECT 5, 'invoice_ts', 'timestamp_ntz', c5, n FROM c UNION ALL
  SELECT 6, 'price', 'double', c6, n FROM c UNION ALL
  SELECT 7, 'customer_id', 'string', c7, n FROM c UNION ALL
  SELECT 8, 'country', 'string', c8, n FROM c UNION ALL
  SELECT 9, 'loaded_at', 'timestamp_ntz', c9, n FROM c)
"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of quantity, price and line amount over all lines."""
    lines = invoice_lines(spark, base_dir).select(
        "quantity", "price", line_amount().alias("total_sales"))
    return profiling.describe_numeric(lines, ["quantity", "price", "total_sales"])


DESCRIBE_NUMERIC_SQL = """
WITH v AS (
  SELECT 'quantity' AS "column", CAST(quantity AS DOUBLE) AS x FROM invoice_lines
  UNION ALL SELECT 'price', price FROM invoice_lines
  UNION ALL SELECT 'total_sales', CAST(quantity AS DOUBLE) * price FROM invoice_lines)
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM v WHERE x IS NOT NULL AND NOT isnan(x) AND x * 0 = 0 GROUP BY "column"
"""


def sales_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins of line amount over clean sales lines."""
    lines = invoice_lines(spark, base_dir).where(valid_sale()).select(line_amount().alias("amount"))
    return profiling.histogram(lines, "amount", 50)


SALES_HISTOGRAM_SQL = f"""
WITH a AS (SELECT CAST(quantity AS DOUBLE) * price AS x FROM invoice_lines WHERE {VALID_SALE_SQL}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM a),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS width FROM r),
g AS (SELECT least(greatest(floor((x - lo) / width), 0), 49) AS guess, x, lo, width FROM a, w),
b AS (SELECT CASE WHEN x < lo + guess * width THEN guess - 1
                  WHEN x >= lo + (guess + 1) * width AND guess <> 49 THEN guess + 1
                  ELSE guess END AS i FROM g),
c AS (SELECT least(greatest(i, 0), 49) AS i, count(*) AS lines FROM b GROUP BY 1),
s AS (SELECT range AS i FROM range(50))
SELECT CAST(s.i + 1 AS INTEGER) AS bin, lo + s.i * width AS lo,
       CASE WHEN s.i = 49 THEN hi ELSE lo + (s.i + 1) * width END AS hi,
       coalesce(c.lines, 0) AS lines
FROM s CROSS JOIN w LEFT JOIN c ON c.i = s.i
"""


def sample_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """A uniform sample of exactly 1,000 clean sales lines without replacement."""
    lines = invoice_lines(spark, base_dir).where(valid_sale()).select(*cleaning.LINE_COLUMNS)
    return profiling.sample_rows(lines, 1000, seed=42)


CORRELATION_VARIABLES = ["quantity", "price", "total_sales", "year", "month", "day",
                         "day_of_week", "hour"]


def sales_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of line measures and calendar parts over clean sales lines."""
    lines = sales.add_time_parts(cleaning.clean_sales_lines(invoice_lines(spark, base_dir)))
    return profiling.correlation_matrix(lines, CORRELATION_VARIABLES)


def _corr_sql() -> str:
    cols = {"quantity": "CAST(quantity AS DOUBLE)", "price": "price",
            "total_sales": "CAST(quantity AS DOUBLE) * price",
            "year": "CAST(year(invoice_ts) AS DOUBLE)", "month": "CAST(month(invoice_ts) AS DOUBLE)",
            "day": "CAST(day(invoice_ts) AS DOUBLE)",
            "day_of_week": "CAST(isodow(invoice_ts) - 1 AS DOUBLE)",
            "hour": "CAST(hour(invoice_ts) AS DOUBLE)"}
    sel = ", ".join(f"{e} AS {n}" for n, e in cols.items())
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 "
                f"THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, corr({a}, {b})))'} END AS corr FROM v")
    return f"WITH v AS (SELECT {sel} FROM invoice_lines WHERE {VALID_SALE_SQL})\n" + "\nUNION ALL ".join(parts)


SALES_CORRELATION_MATRIX_SQL = _corr_sql()
