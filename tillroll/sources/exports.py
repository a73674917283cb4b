"""Reader for ordinary headered CSV exports of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expr import MISSING_TOKENS, nan_to_null
from tillroll.operators.cleaning import (LINE_COLUMNS, cast_identifiers, normalize_columns,
                                         parse_timestamps, require_columns)

# Quotes within a field are doubled; blanks at its ends belong to it.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def read_transactions(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed invoice lines of a CSV file, or of a folder of such files.

    Columns are recognised by their header names, whatever their order; columns that
    are no part of an invoice line are left out, and a ``ValueError`` names those that
    lack.  Fields may hold commas, quotes and line breaks.  A field that is empty or
    says that there is no value (NA, N/A, nan, null) is NULL, as is a price that is
    no number; every other text stays as it is, and identifiers stay text.  A quantity,
    price or date that cannot be read fails the query.

    A line break may be part of a field, so a file can only be read from its start:
    one task reads one file, a record at a time.  Exports of many files are read in
    parallel.
    """
    first = spark.read.text(path, lineSep="\n").first()
    line_end = "\r\n" if first and first.value.endswith("\r") else "\n"
    # With the line end given, line breaks within fields are left as they are.
    raw = spark.read.options(**CSV_FORMAT).csv(path, multiLine=True, encoding=encoding, lineSep=line_end)
    lines = normalize_columns(raw, "upload")
    require_columns(lines, LINE_COLUMNS)
    lines = lines.select(*(F.when(~F.lower(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in LINE_COLUMNS))
    return (parse_timestamps(cast_identifiers(lines))
            .withColumn("quantity", F.col("quantity").cast("bigint"))
            .withColumn("price", nan_to_null(F.col("price").cast("double"))))
