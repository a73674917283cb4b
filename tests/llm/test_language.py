"""Sums over all segmentations, and accuracy on texts that were not learned from."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import by_id
from tillroll.llm import language, words


def test_forward_pass_sums_every_segmentation():
    pieces = {" a": 1, "a": 2, "b": 3, "ab": 4, " ab": 5, "ba": 6, " ": 7}
    chance = np.array([0, .2, .1, .15, .05, .1, .2, .1, .1])[:, None]

    def by_hand(text):
        if not text:
            return 1.0
        return sum(chance[pieces.get(text[:k], 8 if k == 1 else 0), 0] * by_hand(text[k:])
                   for k in range(1, len(text) + 1) if text[:k] in pieces or k == 1)

    texts = [" abba", " a", " xab", " babab"]
    lattice = language.Lattice(language.PieceTable(pieces), texts)
    found = lattice.whole(lattice.forward(chance))[:, 0]
    assert np.allclose(found, [by_hand(t) for t in texts])


def test_unseen_texts_are_recognised(spark):
    rng = random.Random(3)
    say = {"en": "the of and to in is that with for as was on are by this river house water "
                 "children winter bread morning garden people street light".split(),
           "de": "der die und das ist nicht mit auf für ein eine den von zu im Fluss Haus Wasser "
                 "Kinder Winter Brot Morgen Garten Leute Straße Licht".split()}
    rows = [(k, " ".join(rng.choices(say[lang], k=30)), lang)
            for k, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 40"),
                           words.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = by_id(language.predict_language(docs.where("doc_id >= 40"), model), "lang_pred")
    assert sum(found[k] == lang for k, _, lang in rows[40:]) >= 39
    extra = spark.createDataFrame([(1, "42 !", 1, None), (2, "the house", 2, None), (3, "the house", 3, "xx")],
                                  "doc_id long, text string, score int, lang string")
    kept = language.label_languages(extra, model)
    assert kept.columns == extra.columns and {r.doc_id: r.lang for r in kept.collect()} == {2: "en", 3: "xx"}
    nothing = language.train(docs.withColumn("lang", F.lit(None).cast("string")),
                             words.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    assert language.label_languages(extra, nothing).count() == 3


def test_long_words_and_long_pieces_are_scored_whole():
    rng = random.Random(4)
    pieces = {p: k for k, p in enumerate([" a", "a", "b", "ab", "abababababab", " babababab", "bbbbbbbbba"], 1)}
    chance = np.random.default_rng(1).uniform(0.001, 0.1, (len(pieces) + 2, 2))
    chance[0] = 0

    def by_hand(text):
        """Log of the sum over all ways to cut, one position after the other."""
        sums = [np.ones(2)]
        shift = np.zeros(2)
        for e in range(1, len(text) + 1):
            total = sum(sums[s] * chance[pieces.get(text[s:e], len(pieces) + 1 if e - s == 1 else 0)]
                        for s in range(max(0, e - 12), e))
            sums.append(total)
            if e % 50 == 0:
                sums = [x / total for x in sums]
                shift = shift + np.log(total)
        return np.log(sums[-1]) + shift

    texts = [" " + "".join(rng.choices("abbx", k=n)) for n in (1, 8, 9, 31, 32, 33, 63, 64, 900)]
    texts += [" " + "ab" * 300, " " + "b" * 30 + "a"]
    found = language.Lattice(language.PieceTable(pieces), texts).logs(chance)
    assert np.allclose(found, [by_hand(t) for t in texts])
