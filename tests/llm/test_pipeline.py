"""The whole pipeline over small tables made for the test."""

from tests.llm.texts import word_pool

import corpus_pipeline
from tillroll.llm.tables import stored


def test_each_stage_drops_what_it_should(spark, tmp_path):
    pool = word_pool(9, "abcdefghij", 2_000)
    text = [" ".join(pool[200 * k:200 * k + 200]) for k in range(6)]
    item = " ".join(pool[1500:1540])
    rows = [(0, text[0], "aa"), (1, text[0].upper(), "aa"),           # equal: the later one stays
            (2, text[1], "aa"), (3, text[1] + " changed", "aa"),      # near: the earlier one stays
            (4, f"{text[2]} {item} {text[3]}", "aa"),                 # holds a benchmark item
            (5, "1234 !", "aa"), (6, None, None), (7, text[4], None)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    (spark.createDataFrame([(1, item)], "item_id long, text string")
     .write.parquet(f"{tmp_path}/benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 7]
    assert [len(s) for s in corpus_pipeline.STAGES] == [2] * 5


def test_stages_on_no_rows_and_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "the same words", None, 1), (1, "the same words", None, 1),
                                  (None, "no id", "aa", 2), (2, "other things", "aa", 2), (3, None, "aa", 3),
                                  (4, "", "bb", 4)],
                                 "doc_id long, text string, lang string, name int")
    (spark.createDataFrame([(1, None)], "item_id long, text string")
     .write.parquet(f"{tmp_path}/benchmark.parquet"))
    for rows, left in ((docs, 4), (docs.where("false"), 0)):
        for name, stage in corpus_pipeline.STAGES:
            columns, rows = rows.columns, stored(stage(spark, rows, str(tmp_path)))
            assert rows.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        assert rows.count() == left
