"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names, Monday first, as produced by weekday(): Monday = 0.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday"]
# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# Customer ids that mean "no customer" in the segmentation profile.
MISSING_CUSTOMER_TEXTS = ["", "nan"]

# Texts that stand for a missing value (compared case-insensitively).
MISSING_TOKENS = ["", "na", "nan", "n/a", "null"]
# The two ways in which exports write a time.
ISO_TS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_TS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive(c: str | Column) -> Column:
    """True when the value is a number above zero; NULL and NaN fail."""
    c = col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c.cast("double")) & (c > 0), F.lit(False))


def valid_sale(quantity: str = "quantity", price: str = "price") -> Column:
    """A line that records a real sale: positive quantity and positive price."""
    return positive(quantity) & positive(price)


def has_customer(customer: str = "customer_id") -> Column:
    """The line carries a usable customer id (not NULL, empty or 'nan')."""
    c = F.col(customer)
    return F.coalesce(c.isNotNull() & ~c.isin(*MISSING_CUSTOMER_TEXTS), F.lit(False))


def line_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """Line amount: quantity times unit price, as double."""
    return F.col(quantity).cast("double") * F.col(price).cast("double")


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half to even on the binary value, as NumPy does: rint(x * 10^p) / 10^p.

    ``-0.0`` becomes ``0.0``.
    """
    scale = float(10 ** places)
    r = F.rint(col(c) * F.lit(scale)) / F.lit(scale)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def weekday_name(day_of_week: str | Column) -> Column:
    """English day name for a Monday = 0 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]),
                        col(day_of_week).cast("int") + 1)


def month_name(month: str | Column) -> Column:
    """English month name for a month number 1..12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), col(month).cast("int"))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (zone-free timestamps).

    ``datediff`` counts calendar-date boundaries (23:00 to 01:00 is 1); this
    counts elapsed time, so 23:00 to 01:00 the next day is 0.  The difference of
    two zone-less timestamps is a day-time interval, so no session time zone
    (or its daylight-saving shifts) enters the count.
    """
    delta = (col(end).cast("timestamp_ntz") - col(start).cast("timestamp_ntz"))
    return F.extract(F.lit("DAY"), delta).cast("bigint")


def try_div(a: Column, b: Column) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(a, b)


def join_null_safe(left, right, keys, how: str = "inner"):
    """Join on ``keys`` treating NULL as an ordinary key value (NULL country is a group)."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def is_missing(field: Column) -> Column:
    return F.lower(F.trim(field)).isin(*MISSING_TOKENS)


def parse_invoice_ts(field: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` to a zone-less timestamp, else NULL.

    The text is rebuilt in ISO form and cast with ``try_cast``, so invalid
    calendar values (30 February) are NULL and no session time zone applies.
    """
    iso = F.when(field.rlike(ISO_TS), field)
    us = F.when(field.rlike(US_TS), F.concat(
        F.regexp_extract(field, US_TS, 3), F.lit("-"),
        F.lpad(F.regexp_extract(field, US_TS, 1), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(field, US_TS, 2), 2, "0"), F.lit(" "),
        F.lpad(F.regexp_extract(field, US_TS, 4), 2, "0"), F.lit(":"),
        F.regexp_extract(field, US_TS, 5), F.lit(":00")))
    return F.coalesce(iso, us).try_cast("timestamp_ntz")
