"""The corpus operators over a folder of Parquet tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, language, token_files, token_lengths, words
from tillroll.llm.benchmark_leaks import find_leaks
from tillroll.llm.exact_duplicates import mark_duplicates
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.near_vectors import near_vectors
from tillroll.llm.repeated_passages import remove_repeats
from tillroll.llm.secret_scan import scan_secrets
from tillroll.llm.url_filter import judge_urls
from tillroll.session import shared_folder


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe.encode_documents(words.documents(spark, base_dir),
                                words.tokenizer_file("byte_bpe_50k.json"), keep_ids=False)


def context_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps, cuts or fits."""
    lengths = token_lengths.document_lengths(words.documents(spark, base_dir),
                                             words.tokenizer_file("byte_bpe_50k.json"))
    return token_lengths.length_table(lengths)


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to binary shards and read every document back."""
    shards = token_files.write_token_files(words.documents(spark, base_dir),
                                           words.tokenizer_file("word_bpe_49k.json"),
                                           shared_folder(spark, "token-files"))
    return token_files.read_token_files(shards)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return mark_duplicates(words.documents(spark, base_dir))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return scan_secrets(words.documents(spark, base_dir))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked by its URL."""
    return judge_urls(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from training."""
    docs = words.documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out),
                           words.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language.predict_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of texts that share at least 85 % of their word triples."""
    return near_duplicates(words.documents(spark, base_dir), size=3, percent=85)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return remove_repeats(words.documents(spark, base_dir), keep_text=False)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, reworded ones included."""
    return find_leaks(words.documents(spark, base_dir),
                      spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's links to others of its label with a cosine of 0.98 or more, and its group."""
    return near_vectors(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
