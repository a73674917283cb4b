"""Jobs on products: what is returned, bought together and offered next, and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, catalogue, returns
from tillroll.plans.lines import HAS_CUSTOMER_SQL, VALID_SALE_SQL
from tillroll.session import shared_folder
from tillroll.sources.tables import invoice_lines


def match_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned units by the earlier purchase they undo, oldest purchase first."""
    return returns.match_returns(invoice_lines(spark, base_dir))


MATCH_RETURNS_SQL = f"""
WITH moves AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code
                               ORDER BY invoice_ts, quantity < 0, invoice, price, quantity) AS place
  FROM invoice_lines
  WHERE {HAS_CUSTOMER_SQL} AND price > 0 AND price * 0 = 0 AND quantity <> 0
), balance AS (
  SELECT *, sum(quantity) OVER w AS balance FROM moves
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY place)
), low AS (
  SELECT *, greatest(0, -min(balance) OVER w) AS missing FROM balance
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY place)
), steps AS (
  SELECT *, missing - coalesce(lag(missing) OVER w, 0) AS unmatched FROM low
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY place)
), runs AS (
  SELECT *, sum(abs(quantity) - unmatched) OVER w AS upto, upto - (abs(quantity) - unmatched) AS after FROM steps
  WINDOW w AS (PARTITION BY customer_id, stock_code, quantity < 0 ORDER BY place)
), found AS (
  SELECT r.customer_id, r.stock_code, r.invoice AS return_invoice, p.invoice AS purchase_invoice,
         least(r.upto, p.upto) - greatest(r.after, p.after) AS units, r.price AS refund, p.price AS paid
  FROM runs r JOIN runs p ON r.customer_id = p.customer_id AND r.stock_code = p.stock_code
    AND r.quantity < 0 AND p.quantity > 0 AND r.after < p.upto AND p.after < r.upto
  UNION ALL
  SELECT customer_id, stock_code, invoice, NULL, unmatched, price, NULL FROM runs WHERE unmatched > 0
)
SELECT customer_id, stock_code, return_invoice, purchase_invoice, sum(units)::BIGINT AS units,
       sum(units * refund) AS refund, sum(units * paid) AS paid
FROM found GROUP BY ALL
"""


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices that each pair of products shares, with lift and similarity."""
    return baskets.bought_together(invoice_lines(spark, base_dir))


_TOGETHER = f"""
WITH items AS (
  SELECT DISTINCT invoice, stock_code FROM invoice_lines
  WHERE {VALID_SALE_SQL} AND stock_code[1] BETWEEN '0' AND '9'
), products AS (
  SELECT stock_code, count(*) AS n FROM items GROUP BY 1
), both_bought AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS invoices_both
  FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY 1, 2
), together AS (
  SELECT product_a, product_b, a.n AS invoices_a, b.n AS invoices_b, invoices_both,
         invoices_both * (SELECT count(DISTINCT invoice) FROM items) / (a.n::DOUBLE * b.n) AS lift,
         invoices_both / sqrt(a.n::DOUBLE * b.n) AS similarity
  FROM both_bought JOIN products a ON a.stock_code = product_a JOIN products b ON b.stock_code = product_b
)
"""

BOUGHT_TOGETHER_SQL = _TOGETHER + "SELECT * FROM together"


def cross_sell_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products that go best with what each customer already owns."""
    return baskets.cross_sell_offers(invoice_lines(spark, base_dir))


CROSS_SELL_OFFERS_SQL = _TOGETHER + f"""
, owned AS (
  SELECT DISTINCT customer_id, stock_code FROM invoice_lines
  WHERE {VALID_SALE_SQL} AND stock_code[1] BETWEEN '0' AND '9'
    AND {HAS_CUSTOMER_SQL}
), alike AS (
  SELECT product_a AS has, product_b AS other, similarity FROM together
  UNION ALL SELECT product_b, product_a, similarity FROM together
), scores AS (
  SELECT customer_id, other AS stock_code, round(sum(similarity), 9) AS score
  FROM owned JOIN alike ON stock_code = has GROUP BY 1, 2
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code))::INT AS rank,
       stock_code, score
FROM scores ANTI JOIN owned USING (customer_id, stock_code) WHERE score > 0 QUALIFY rank <= 5
"""


def product_catalogue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean record per product, written as a table under ``out_dir``."""
    table = f"{out_dir or shared_folder(spark, 'catalogue')}/products"
    catalogue.product_catalogue(invoice_lines(spark, base_dir)).write.parquet(table)
    return spark.read.parquet(table)


PRODUCT_CATALOGUE_SQL = f"""
WITH forms AS (
  SELECT stock_code, upper(trim(description, ' ')) AS form, count(*) AS n, count(DISTINCT description) AS spellings
  FROM invoice_lines WHERE trim(description, ' ') <> '' GROUP BY 1, 2
), names AS (
  SELECT stock_code, first(form ORDER BY n DESC, form) AS description, count(*) AS descriptions,
         sum(spellings)::BIGINT AS spellings FROM forms GROUP BY 1
), prices AS (
  SELECT stock_code, price, count(*) AS n FROM invoice_lines WHERE {VALID_SALE_SQL} GROUP BY 1, 2
), usual AS (
  SELECT stock_code, first(price ORDER BY n DESC, price DESC) AS usual_price FROM prices GROUP BY 1
), sold AS (
  SELECT stock_code, sum(quantity)::BIGINT AS units, min(invoice_ts) AS first_sold, max(invoice_ts) AS last_sold
  FROM invoice_lines WHERE {VALID_SALE_SQL} GROUP BY 1
)
SELECT stock_code, description, coalesce(descriptions, 0) AS descriptions, coalesce(spellings, 0) AS spellings,
       usual_price, coalesce(units, 0) AS units, first_sold, last_sold
FROM (SELECT DISTINCT stock_code FROM invoice_lines) LEFT JOIN names USING (stock_code)
  LEFT JOIN usual USING (stock_code) LEFT JOIN sold USING (stock_code)
"""
