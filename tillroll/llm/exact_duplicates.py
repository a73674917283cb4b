"""Exact duplicates by naming blocks, in DataFrame operations alone.

Each text is cut into blocks of fixed size.  Equal blocks get one name, the
place of their first occurrence, so different blocks never share one.  Then
adjacent names are paired and the pairs named in the same way, level by level,
until a document has a single name left.  Two documents are equal exactly if
they have the same length and the same last name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import without_ids
from tillroll.session import materialize

BLOCK_BYTES = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Null as empty, and A to Z in lower case; every other letter as it is."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _named(parts: DataFrame) -> DataFrame:
    """Give equal ``content`` one ``name``: the document and place where it first occurs."""
    names = parts.groupBy("content").agg(F.min(F.struct("doc_id", "version", "place")).alias("name"))
    return materialize(parts.join(names, "content").drop("content"))


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, version, n_bytes, ``name``, which equal texts share, and how many ``rows`` have it.

    ``docs`` has a non-null text and its ``version``, which tells texts under one doc_id
    apart.  The number of levels is the logarithm of the longest text's block count.
    Names of texts of different lengths may come from different levels and are not
    comparable.
    """
    data = F.col("text").cast("binary")
    places = F.sequence(F.lit(0), F.greatest(F.ceil(F.length(data) / block_bytes), F.lit(1)) - 1)
    blocks = F.transform(places, lambda k: F.substring(
        data, k.cast("int") * block_bytes + 1, F.lit(block_bytes)))
    named = _named(docs.select("doc_id", "version", F.octet_length("text").alias("n_bytes"),
                               F.lit(1).cast("long").alias("rows"),
                               F.posexplode(blocks).alias("place", "content")))
    longest = named.agg(F.max("n_bytes")).first()[0] or 0
    finished, span = [], block_bytes
    while True:
        finished.append(named.where(F.col("n_bytes") <= span).drop("place"))
        if longest <= span:
            return reduce(DataFrame.unionAll, finished)
        half = F.col("place") % 2
        named = _named(named.where(F.col("n_bytes") > span)
                       .groupBy("doc_id", "version", "n_bytes", F.floor(F.col("place") / 2).alias("place"))
                       .agg(F.sum(F.when(half == 0, F.col("rows"))).alias("rows"),
                            F.struct(F.min(F.when(half == 0, F.col("name"))),
                                     F.min(F.when(half == 1, F.col("name")))).alias("content")))
        span *= 2


def _texts(docs: DataFrame) -> DataFrame:
    return (docs.where("doc_id is not null").select("doc_id", normalised(F.col("text")).alias("text"))
            .withColumn("version", F.xxhash64("text")))


def _groups(texts: DataFrame, block_bytes: int) -> DataFrame:
    """doc_id, version, keep_id and group_size of every distinct row."""
    named = document_names(texts, block_bytes)
    groups = named.groupBy("n_bytes", "name").agg(F.max("doc_id").alias("keep_id"),
                                                  F.sum("rows").alias("group_size"))
    return (named.join(groups, ["n_bytes", "name"]).select("doc_id", "version", "keep_id", "group_size")
            .dropDuplicates(["doc_id", "version"]))


def mark_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal apart from the case of A to Z.

    Returns one row per document: doc_id, keep_id (largest doc_id of its group),
    group_size, kept (this is the document that stays) and text_sha256
    (lower-case hex digest of the normalised text).

    A null text counts as empty, so null and empty texts form one group.  Repeated
    rows count on their own and give repeated results.  Rows without doc_id are
    left out.  An empty table gives no rows, and columns other than doc_id and
    text are not read.
    """
    texts = _texts(docs)
    digests = texts.select("doc_id", "version", F.sha2("text", 256).alias("text_sha256"))
    return _groups(texts, block_bytes).join(digests, ["doc_id", "version"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows of the documents that stay, with all their columns."""
    return without_ids(docs, _groups(_texts(docs), block_bytes).where("doc_id != keep_id"))
