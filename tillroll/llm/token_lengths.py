"""How many tokens a corpus holds at every context limit, from one length histogram."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import words
from tillroll.llm.tables import stored

# Lengths are summed in ranges of this many tokens, then over the ranges.
_RANGE = 4096


def document_lengths(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Number of tokens of each whole text (null counts as empty): n_tokens."""
    shared = words.to_workers(docs.sparkSession, tokenizer_json)
    digest = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def make() -> words.PieceCache:
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return words.PieceCache(lambda new: map(len, tokenizer.encode_batch_fast(
            new, add_special_tokens=False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = words.once_per_worker("lengths" + digest, make)
        for _, texts in words.text_batches(batches):
            pieces = [words.space_led_pieces(t) for t in texts]
            counts.forget_if_full()
            counts.learn(p for ps in pieces for p in ps)
            totals = [sum(map(counts.__getitem__, ps)) for ps in pieces]
            yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(totals, pa.int64())})

    return docs.select("text").mapInArrow(run, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """Totals for every context limit that equals some document's length.

    ``lengths`` has one ``n_tokens`` per document.  One row per distinct length:

    - context_limit: the length
    - n_documents, n_tokens: documents of just this length and their tokens
    - documents_within, tokens_within: documents that fit the limit whole
    - documents_longer: documents that the limit cuts
    - truncated_tokens: tokens left when every document is cut at the limit
    - quantile: share of all documents that fit

    Between two listed limits the set of documents that fit does not change, so
    any other limit L follows from the listed limit below it: the same columns,
    and truncated_tokens = tokens_within + L * documents_longer.  An empty table
    gives no rows; nulls in ``n_tokens`` are ignored.
    """
    # Read three times below, so stored: texts are encoded once.
    counts = stored(lengths.where("n_tokens is not null").groupBy("n_tokens")
                    .agg(F.count("*").alias("n"))
                    .withColumn("part", F.floor(F.col("n_tokens") / _RANGE)))
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy("part")
             .agg(F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("n_tokens")).alias("tokens"))
             .select("part", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
                     F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above")))
    whole = counts.agg(F.sum("n").alias("all_docs"),
                       F.sum(F.col("n") * F.col("n_tokens")).alias("all_tokens"))
    longer = (Window.partitionBy("part").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = (counts.join(parts, "part")
              .withColumn("longer", F.col("docs_above")
                          + F.coalesce(F.sum("n").over(longer), F.lit(0)))
              .withColumn("longer_tokens", F.col("tokens_above") + F.coalesce(
                  F.sum(F.col("n") * F.col("n_tokens")).over(longer), F.lit(0)))
              .join(F.broadcast(whole)))  # a single row
    return summed.select(
        F.col("n_tokens").alias("context_limit"),
        F.col("n").alias("n_documents"),
        (F.col("n") * F.col("n_tokens")).alias("n_tokens"),
        (F.col("all_docs") - F.col("longer")).alias("documents_within"),
        (F.col("all_tokens") - F.col("longer_tokens")).alias("tokens_within"),
        F.col("longer").alias("documents_longer"),
        (F.col("all_tokens") - F.col("longer_tokens")
         + F.col("n_tokens") * F.col("longer")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("longer")) / F.col("all_docs")).alias("quantile"))
