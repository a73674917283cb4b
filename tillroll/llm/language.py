"""Language identification with piece probabilities summed over all segmentations.

Words are cut into pieces of a fixed public vocabulary.  Each language has its
own piece probabilities, learned by expectation maximisation.  A word's
probability is the sum over every way to cut it, which a forward pass adds up;
a text's is the product over its words.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import words

UNKNOWN = "und"
# Bounds of the training sample, for each language.
TRAINING_DOCUMENTS = 200
TRAINING_WORDS = 8_000
ROUNDS = 3

_LETTERS = r"\p{L}[\p{L}\p{M}]*"
_WORD = regex.compile(_LETTERS)
_PIECE = regex.compile(rf" ?{_LETTERS}")
# Pieces up to this length are looked up everywhere, longer ones only where one can begin.
_SHORT = 8
# Longer words are cut for learning, not for scoring.
_STRETCH = 64
# Letters after which the sums of a long word are rescaled.
_RESCALED = 32
_CELLS = 160_000  # letters of the words that are scored at once


def vocabulary(ranked_tokens: str) -> list[str]:
    """Lower-case letter pieces of a token list in base64; a blank marks a word's start."""
    pieces = set()
    for line in ranked_tokens.splitlines():
        raw = base64.b64decode(line.split()[0])
        try:
            piece = raw.decode("utf-8").lower()
        except UnicodeDecodeError:
            continue
        if _PIECE.fullmatch(piece):
            pieces.add(piece)
    return sorted(pieces)


def _codes(texts: list[str]) -> np.ndarray:
    """Code points, one text a row, with zeros after its end."""
    width = max(map(len, texts), default=0) or 1
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)


def _longer(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one letter longer."""
    x = (hashes ^ (codes + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


class PieceTable:
    """Numbers of pieces by hash; pieces that share a slot go on to the next level."""

    _SHIFT = np.uint64(44)  # leaves 20 bits for the slot

    def __init__(self, pieces: dict[str, int]):
        self.size, self.levels = len(pieces), []
        codes, lengths = _codes(list(pieces)), np.array(list(map(len, pieces)), int)
        self.longest = int(lengths.max(initial=0))
        hashes = np.zeros(len(pieces), np.uint64)
        for k in range(codes.shape[1] if pieces else 0):
            hashes = np.where(k < lengths, _longer(hashes, codes[:, k]), hashes)
        numbers = np.array(list(pieces.values()), np.int32)
        # How the long pieces begin, as a table of its own.
        self.stems = None
        if self.longest > _SHORT:
            self.stems = PieceTable(dict.fromkeys((p[:_SHORT] for p in pieces if len(p) > _SHORT), 1))
        while len(hashes):
            slots, first = np.unique(self._slots(hashes, len(self.levels)), return_index=True)
            held = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int32)
            held[0][slots], held[1][slots] = hashes[first], numbers[first]
            self.levels.append(held)
            hashes, numbers = np.delete(hashes, first), np.delete(numbers, first)

    def _slots(self, hashes: np.ndarray, level: int) -> np.ndarray:
        return (hashes * np.uint64(2 * level + 1)) >> self._SHIFT

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hashed string, 0 where it is no piece."""
        found = np.zeros(hashes.shape, np.int32)
        for level, (keys, numbers) in enumerate(self.levels):
            slots = self._slots(hashes, level)
            found += np.where(keys[slots] == hashes, numbers[slots], 0)
        return found


class Lattice:
    """Every piece at every position of a batch of words."""

    def __init__(self, pieces: PieceTable, texts: list[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = _codes(texts)
        n, width = codes.shape
        # Piece that ends before position e + 1 and has length l + 1; 0 where there is none.
        self.piece = np.zeros((n, width, _SHORT), np.int32)
        hashes = np.zeros((n, width), np.uint64)
        for size in range(min(width, _SHORT)):
            hashes = _longer(hashes[:, :width - size], codes[:, size:])
            self.piece[:, size:, size] = pieces.find(hashes)
        # A letter that is no piece of its own still has to be passed.
        inside = np.arange(width) < self.lengths[:, None]
        self.piece[:, :, 0][(self.piece[:, :, 0] == 0) & inside] = pieces.size + 1
        self.reach = pieces.longest
        self.long = self._long_pieces(pieces, codes, hashes)
        self.long_at = np.searchsorted(self.long[2], np.arange(width + 1))

    @staticmethod
    def _long_pieces(pieces: PieceTable, codes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Word, start, last letter and number of each long piece, by last letter."""
        found = [np.zeros((4, 0), np.int64)]
        width = codes.shape[1]
        if pieces.stems and width > _SHORT:
            word, start = np.nonzero(pieces.stems.find(hashes))
            hashes = hashes[word, start]
            for size in range(_SHORT, min(width, pieces.longest)):
                inside = start + size < width
                word, start = word[inside], start[inside]
                hashes = _longer(hashes[inside], codes[word, start + size])
                number = pieces.find(hashes)
                hit = number > 0
                found.append(np.array([word[hit], start[hit], start[hit] + size, number[hit]]))
        found = np.concatenate(found, axis=1)
        return found[:, np.argsort(found[2], kind="stable")]

    def _long_to(self, e: int) -> np.ndarray:
        return self.long[:, self.long_at[e]:self.long_at[e + 1]]

    def _advance(self, sums: np.ndarray, chance: np.ndarray, e: int) -> None:
        """Add up the ways to reach the position after letter ``e``."""
        for size in range(min(e + 1, _SHORT)):
            sums[:, e + 1] += sums[:, e - size] * chance[self.piece[:, e, size]]
        word, start, _, number = self._long_to(e)
        if len(word):
            np.add.at(sums, (word, e + 1), sums[word, start] * chance[number])

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each prefix: words x positions x languages."""
        n, width, _ = self.piece.shape
        sums = np.zeros((n, width + 1, chance.shape[1]))
        sums[:, 0] = 1
        for e in range(width):
            self._advance(sums, chance, e)
        return sums

    def logs(self, chance: np.ndarray) -> np.ndarray:
        """Log-probability of each whole word in each language, however long it is."""
        n, width, _ = self.piece.shape
        sums = np.zeros((n, width + 1, chance.shape[1]))
        sums[:, 0] = 1
        scale = np.zeros((n, chance.shape[1]))
        for e in range(width):
            self._advance(sums, chance, e)
            if e % _RESCALED == _RESCALED - 1:
                # What later sums build on is brought back to 1, so that it never vanishes.
                going = self.lengths > e + 1
                last = sums[going, max(0, e + 2 - self.reach):e + 2]
                most = last.max(axis=1)
                sums[going, max(0, e + 2 - self.reach):e + 2] = last / most[:, None]
                scale[going] += np.log(most)
        return np.log(self.whole(sums)) + scale

    def whole(self, sums: np.ndarray) -> np.ndarray:
        return sums[np.arange(len(sums)), self.lengths]

    def expected(self, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when word i occurs ``times[i]`` times (one language)."""
        n, width, _ = self.piece.shape
        before = self.forward(chance)[:, :, 0]
        after = np.zeros((n, width + 1))
        after[np.arange(n), self.lengths] = 1
        p = chance[:, 0]
        for e in range(width, 0, -1):
            for size in range(min(e, _SHORT)):
                after[:, e - 1 - size] += after[:, e] * p[self.piece[:, e - 1, size]]
            word, start, _, k = self._long_to(e - 1)
            np.add.at(after, (word, start), after[word, e] * p[k])
        uses, scale = np.zeros(len(p)), times / after[:, 0]
        for e in range(width):
            for size in range(min(e + 1, _SHORT)):
                k = self.piece[:, e, size]
                uses += np.bincount(k, before[:, e - size] * p[k] * after[:, e + 1] * scale,
                                    minlength=len(p))
        word, start, last, k = self.long
        return uses + np.bincount(k, before[word, start] * p[k] * after[word, last + 1] * scale[word],
                                  minlength=len(p))


def stretches(word: str) -> list[str]:
    """A word to learn from: a blank first, and cut if it is very long."""
    word = " " + word
    return [word[i:i + _STRETCH] for i in range(0, len(word), _STRETCH)]


class LanguageModel(NamedTuple):
    """Languages and the chance of each piece in each; row 0 is impossible, the last unknown."""

    languages: list[str]
    pieces: dict[str, int]
    chance: np.ndarray


def sample_words(docs: DataFrame, documents: int, most: int) -> DataFrame:
    """Word counts by language over a fixed sample of documents: lang, word, n."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("lang", "doc_id")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
              .select("doc_id").distinct())
    words_of = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), F.lit(0)))
    # The sample is bounded by its two limits, whatever the size of the corpus.
    counts = (docs.where("lang is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
              .select("lang", words_of.alias("word")).groupBy("lang", "word")
              .agg(F.count("*").alias("n")))
    largest = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    return (counts.withColumn("place", F.row_number().over(largest))
            .where(F.col("place") <= most).select("lang", "word", "n"))


def train(docs: DataFrame, ranked_tokens: str, documents: int = TRAINING_DOCUMENTS,
          most_words: int = TRAINING_WORDS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities from doc_id, text and lang of labelled documents.

    The model is fitted on the ``most_words`` most frequent words of up to
    ``documents`` documents of each language.  Languages come from the non-null
    values of ``lang``; with none, the model knows no language.
    """
    pieces = {p: i for i, p in enumerate(vocabulary(ranked_tokens), 1)}
    table = PieceTable(pieces)
    counts = sample_words(docs, documents, most_words).toPandas()
    languages = sorted(counts["lang"].unique())
    columns = []
    for language in languages:
        own = counts[counts["lang"] == language]
        cut = [(s, n) for w, n in zip(own["word"], own["n"]) for s in stretches(w)]
        lattice = Lattice(table, [s for s, _ in cut])
        times = np.array([n for _, n in cut], float)
        chance = np.full((len(pieces) + 2, 1), 1 / (len(pieces) + 2))
        chance[0] = 0
        for _ in range(rounds):
            uses = lattice.expected(chance, times)
            uses[1:] += 0.01
            uses[0] = 0
            chance = (uses / uses.sum())[:, None]
        columns.append(chance)
    return LanguageModel(languages, pieces,
                         np.hstack(columns) if columns else np.zeros((len(pieces) + 2, 0)))


class Scorer:
    """Log-probabilities of whole texts, with every distinct word scored once."""

    def __init__(self, model: LanguageModel):
        self.model, self.table = model, PieceTable(model.pieces)
        self.scores = np.empty((0, len(model.languages)))
        self.rows = words.PieceCache(self._score)

    def _score(self, new: list[str]) -> list[int]:
        """Rows of ``scores`` for blank-free pieces of text; -1 for those without letters."""
        found = [_WORD.findall(p.lower()) for p in new]
        cut = [" " + w for ws in found for w in ws]
        logs = np.zeros((len(cut), len(self.model.languages)))
        # Words of like length together keep the lattices narrow.
        lengths = np.fromiter(map(len, cut), np.int64, len(cut))
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(cut):
            size = max(1, min(5_000, _CELLS // lengths[order[start]]))
            while size > 1 and start + size < len(cut) and size * lengths[order[start + size - 1]] > 2 * _CELLS:
                size //= 2
            part = order[start:start + size]
            logs[part] = Lattice(self.table, [cut[i] for i in part]).logs(self.model.chance)
            start += size
        sums = np.vstack([np.zeros((1, len(self.model.languages))), np.cumsum(logs, axis=0)])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(sizes)
        first = len(self.scores)
        self.scores = np.vstack([self.scores, sums[ends] - sums[ends - sizes]])
        return [first + i if size else -1 for i, size in enumerate(sizes.tolist())]

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Most probable language of each text and its probability among the known ones."""
        cut = [words.blank_free_pieces(t) for t in texts]
        self.rows.forget_if_full()
        if not self.rows:
            self.scores = self.scores[:0]
        self.rows.learn(p for ps in cut for p in ps)
        for ps in cut:
            rows = np.fromiter(map(self.rows.__getitem__, ps), np.int64, len(ps))
            rows = rows[rows >= 0]
            if not len(rows) or not self.model.languages:
                yield UNKNOWN, 0.0
                continue
            logs = self.scores[rows].sum(axis=0)
            best = int(logs.argmax())
            yield self.model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def language_of(spark: SparkSession, model: LanguageModel, once: bool = False) -> Callable[[str], Column]:
    """A function of a text column that gives a struct of lang_pred and score.

    With ``once``, Spark leaves it where it stands in a query.
    """
    shared = words.to_workers(spark, model)
    key = f"language-{uuid.uuid4()}"

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = words.once_per_worker(key, lambda: Scorer(shared.value))
        for texts in batches:
            found = [x for part in words.bounded([t or "" for t in texts])
                     for x in scorer.predict(part)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict.asNondeterministic() if once else predict


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (0 to 1).

    A null text, or one without a letter, gives ``und`` with score 0, as does a
    model that knows no language.  Equal scores go to the language that is first
    by name.  Repeated rows give repeated results, an empty table an empty one,
    and columns other than doc_id and text are not read.
    """
    found = language_of(docs.sparkSession, model)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Readable documents, with ``lang`` filled in where it is missing, and all other columns.

    Null texts and texts without a letter go.  If the model knows no language, it cannot
    tell what is readable, and every row stays as it is.
    """
    if not model.languages:
        return docs
    # The filter must not be moved before the prediction, which would then be made twice.
    found = docs.withColumn("_found", language_of(docs.sparkSession, model, once=True)("text"))
    lang = F.coalesce("lang", "_found.lang_pred") if "lang" in docs.columns else None
    kept = found.where(F.col("_found.lang_pred") != UNKNOWN)
    return (kept.withColumn("lang", lang) if lang is not None else kept).select(docs.columns)
