"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and no rows."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import word_pool
from tillroll.llm import (benchmark_leaks, bpe, exact_duplicates, language, near_duplicates,
                          repeated_passages, secret_scan, token_files, token_lengths, url_filter,
                          words)
from tillroll.session import shared_folder

ENGLISH = "The river runs past the old mill and the children walk along it to school."
CLASHING = ["name", "content", "place", "core", "key", "group", "tile", "kept", "score", "n",
            "places", "component", "start", "found", "lang"]


def leaks(docs):
    items = docs.sparkSession.createDataFrame([(1, ENGLISH), (2, None), (3, "")],
                                              "item_id int, text string")
    return benchmark_leaks.find_leaks(docs, items)


def languages(docs):
    labelled = docs.sparkSession.createDataFrame([(1, ENGLISH, "en")],
                                                 "doc_id long, text string, lang string")
    model = language.train(labelled, words.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language.predict_language(docs, model)


def files(docs):
    folder = shared_folder(docs.sparkSession, "token-files")
    return token_files.read_token_files(token_files.write_token_files(
        docs, words.tokenizer_file("word_bpe_49k.json"), folder))


# Operator, and the rows it gives for the table below.
OPERATORS = {
    "language": (languages, 8),
    "near duplicates": (near_duplicates.near_duplicates, 7),
    "token lengths": (lambda d: token_lengths.document_lengths(
        d, words.tokenizer_file("byte_bpe_50k.json")), 8),
    "secrets": (secret_scan.scan_secrets, 8),
    "urls": (lambda d: url_filter.judge_urls(d.withColumnRenamed("doc_id", "page_id")
                                             .withColumn("url", F.col("text"))), 8),
    "repeated passages": (repeated_passages.remove_repeats, 7),
    "token files": (files, 7),
    "bpe": (lambda d: bpe.encode_documents(d, words.tokenizer_file("byte_bpe_50k.json")), 8),
    "benchmark leaks": (leaks, 3),
}


def odd_table(spark):
    long_text = " ".join(word_pool(1, "abcdefgh", 50_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long_text), (5, ENGLISH), (5, ENGLISH),
            (6, ENGLISH), (None, "no id")]
    return (spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
            .withColumns({c: F.lit("x") for c in CLASHING}))


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_no_rows(spark, name):
    run, expected = OPERATORS[name]
    docs = odd_table(spark)
    assert len(run(docs).collect()) == expected
    assert run(docs.where("false")).collect() == []


def test_exact_duplicates_of_odd_rows(spark):
    docs = odd_table(spark)
    found = sorted((r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates.mark_duplicates(docs).collect())
    assert found == [(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 6, 3), (5, 6, 3), (6, 6, 3)]
    assert exact_duplicates.mark_duplicates(docs.where("false")).collect() == []


def test_exact_duplicates_of_repeated_ids(spark):
    long_text = "Ab" * 9_000
    rows = [(1, long_text), (1, long_text), (1, "a"), (1, "b"), (2, long_text.lower()), (2, "B")]
    found = exact_duplicates.mark_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [
        (1, 1, 1), (1, 2, 2), (1, 2, 3), (1, 2, 3), (2, 2, 2), (2, 2, 3)]
