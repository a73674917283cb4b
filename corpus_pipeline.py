"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, base_dir) and returns a table, which is written as
Parquet and read again as the next one's documents.  All stages but the last
return the columns of ``documents``.

The first stage drops null texts and those without a letter.  Rows that repeat one
another, as whole rows, stay together or go together; rows without doc_id pass
through.  An empty table gives an empty one at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, language, words
from tillroll.llm.benchmark_leaks import find_leaks
from tillroll.llm.exact_duplicates import drop_duplicates
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents in which none can be recognised."""
    model = language.train(docs, words.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language.label_languages(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return words.without_ids(docs, near_duplicates(docs).where("not kept"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, reworded or not."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    return words.without_ids(docs, find_leaks(docs, benchmark))


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode what is left, with digests of the ids and of the text they decode to."""
    return bpe.encode_documents(docs, words.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_content),
    ("benchmark decontamination", free_of_benchmarks),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = words.documents(spark, base_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
