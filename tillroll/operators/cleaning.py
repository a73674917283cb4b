"""Cleaning of invoice lines: column names, timestamps, validity rules, audit.

Two profiles exist.  ``segmentation`` keeps only lines with a usable customer
id, because customers are what it groups; ``forecasting`` keeps anonymous
sales, because every sale counts towards daily totals.  Both drop lines whose
quantity or price is not positive: cancellations and adjustments are dropped,
not netted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.expr import has_customer, line_amount, parse_invoice_ts, valid_sale
from tillroll.functions.ranking import global_positions

LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_ts",
                "price", "customer_id", "country"]

PROFILES = ("segmentation", "forecasting")

# Header rules, checked in order on the trimmed lower-case name; the first
# match wins and unmatched names pass through.  Each rule is
# (target, substrings that must all occur, substrings that must not occur),
# and a rule with several alternatives is listed once per alternative.
SEGMENTATION_RULES = [
    ("invoice", ["invoice"], ["date"]),
    ("stock_code", ["stock"], []),
    ("description", ["description"], []),
    ("quantity", ["quantity"], []),
    ("invoice_ts", ["invoice", "date"], []),
    ("price", ["price"], []),
    ("price", ["unit"], []),
    ("customer_id", ["customer"], []),
    ("customer_id", ["id"], []),
    ("country", ["country"], []),
]
FORECASTING_RULES = [
    ("invoice_ts", ["invoice", "date"], []),
    ("quantity", ["quantity"], []),
    ("price", ["price"], []),
    ("price", ["unit"], []),
    ("country", ["country"], []),
    ("description", ["description"], []),
]
# Header rules of shop uploads (dates first, so "InvoiceDate" is not the invoice).
UPLOAD_RULES = [
    ("invoice_ts", ["invoice", "date"], []),
    ("invoice", ["invoice"], []),
    ("stock_code", ["stock"], []),
    ("description", ["description"], []),
    ("quantity", ["quantity"], []),
    ("price", ["price"], []),
    ("price", ["unit"], []),
    ("customer_id", ["customer"], []),
    ("customer_id", ["id"], []),
    ("country", ["country"], []),
]
HEADER_RULES = {"segmentation": SEGMENTATION_RULES, "forecasting": FORECASTING_RULES,
                "upload": UPLOAD_RULES}
CANONICAL = set(LINE_COLUMNS) | {"total_sales", "loaded_at"}


def map_header(name: str, rules) -> str | None:
    """Target name of one header field under ``rules``, or None if none matches."""
    n = name.strip().lower()
    for target, need, avoid in rules:
        if all(s in n for s in need) and not any(s in n for s in avoid):
            return target
    return None


def normalize_columns(df: DataFrame, profile: str = "segmentation",
                      overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by the profile's substring rules; canonical names pass through.

    Raises ``ValueError`` when two columns would get the same name.
    """
    rules = HEADER_RULES[profile]
    overrides = overrides or {}
    names = []
    for c in df.columns:
        if c in overrides:
            names.append(overrides[c])
        elif c in CANONICAL:
            names.append(c)
        else:
            names.append(map_header(c, rules) or c)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns map to the same name: {dupes}")
    return df.toDF(*names)


def require_columns(df: DataFrame, needed: Sequence[str]) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def parse_timestamps(df: DataFrame, column: str = "invoice_ts", on_error: str = "raise") -> DataFrame:
    """Turn text (``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm``) into zone-less timestamps.

    ``on_error``: ``"raise"`` fails the query on a text that is neither, ``"null"``
    leaves it NULL.
    """
    c = F.col(column)
    if dict(df.dtypes)[column] in ("timestamp_ntz", "timestamp"):
        return df.withColumn(column, c.cast("timestamp_ntz"))
    parsed = parse_invoice_ts(c)
    if on_error == "raise":
        parsed = F.coalesce(parsed, F.when(c.isNotNull(), F.raise_error(
            F.concat(F.lit("unparseable timestamp: "), c)).cast("timestamp_ntz")))
    return df.withColumn(column, parsed)


def cast_identifiers(df: DataFrame) -> DataFrame:
    """Invoice, stock code and customer id as text, kept as written."""
    out = df
    for c in ("invoice", "stock_code", "customer_id"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("string"))
    return out


def _lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*LINE_COLUMNS, *keep, line_amount().alias("total_sales"))


def clean_segmentation_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lines with a usable customer id and positive quantity and price, plus ``total_sales``.

    ``keep`` names further columns that stay.
    """
    return _lines(lines.where(has_customer() & valid_sale()), keep)


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Lines with positive quantity and price, whatever the customer, plus ``total_sales``."""
    return _lines(lines.where(valid_sale()))


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Lines in, removed per rule (cumulative, in rule order) and out, per profile.

    One scan computes both profiles.
    """
    missing = ~has_customer()
    invalid = ~valid_sale()
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(missing).alias("seg_missing"),
        F.count_if(~missing & invalid).alias("seg_invalid"),
        F.count_if(invalid).alias("fc_invalid"),
    )
    seg = counts.select(F.lit("segmentation").alias("profile"), "rows_in",
                        F.col("seg_missing").alias("missing_customer"),
                        F.col("seg_invalid").alias("invalid"))
    fc = counts.select(F.lit("forecasting").alias("profile"), "rows_in",
                       F.lit(0).cast("bigint").alias("missing_customer"),
                       F.col("fc_invalid").alias("invalid"))
    return (seg.unionByName(fc)
            .withColumn("rows_out", F.col("rows_in") - F.col("missing_customer") - F.col("invalid")))


SEQUENCE_ORDER = ["loaded_at", "invoice", "stock_code", "quantity", "invoice_ts"]


def sequence_timestamps(lines: DataFrame, order_by: Sequence[str] = tuple(SEQUENCE_ORDER),
                        start: str = "2023-01-01 00:00:00") -> DataFrame:
    """Fallback clock: the i-th line in ``order_by`` order gets ``start`` plus i hours.

    Positions are numbered without a single-partition window: rows are
    range-partitioned and sorted, numbered within their partition, and shifted
    by the row count of all earlier partitions.
    """
    order_by = list(order_by)
    numbered = global_positions(lines.select(*order_by), order_by, "position")
    return numbered.withColumn(
        "seq_ts", F.timestamp_add("HOUR", F.col("position"),
                                  F.lit(start).cast("timestamp_ntz")))


def preview(df: DataFrame, order_by: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k; only ``n`` rows meet.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def preview_latest_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently loaded lines."""
    order = [F.col("loaded_at").desc(), F.col("invoice").asc(), F.col("stock_code").asc(),
             F.col("quantity").asc()]
    cols = LINE_COLUMNS + ["loaded_at"]
    return preview(lines.select(*cols), order, n).select("rank", *cols)
