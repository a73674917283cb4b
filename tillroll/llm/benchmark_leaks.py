"""Find benchmark items in documents, reworded ones included, by latent semantic retrieval.

Items and documents are cut into short passages.  A passage is a TF-IDF vector; its
inverse document frequencies come from all documents.  A randomised SVD of the item
passages, summed up by Spark, gives a latent space of few dimensions in which
passages that share most of their telling words lie close together.  Each document
passage close to an item is then held against the whole item by their longest
common subsequence of words, and, if much was reworded, by the item's answer.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words

# Words in a passage, and from one to the next in documents and in items.
PASSAGE, DOCUMENT_STEP, ITEM_STEP = 12, 6, 3
DIMENSIONS = 64
# Least cosine for a candidate; words of no item count against a passage.
CANDIDATE = 0.6
# Share of an item's words that a leak has in order; reworded ones need the answer too.
SAME, REWORDED, ANSWERED = 0.75, 0.5, 0.75
# Items that are searched in one pass over the documents; bounds what tasks receive.
BLOCK_ITEMS = 20_000
# Items of fewer words have too few to compare; all of them have to follow one another.
LEAST_WORDS = 8
_COSINES = 8_000_000  # that are held at once

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
               for c in range(256))


def word_list(text: str | None) -> list[bytes]:
    """Words without punctuation, A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def common_in_order(a: list, b: list) -> int:
    """Length of the longest common subsequence, a bit for each member of ``a``."""
    places: dict = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for w in b:
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & every
    return len(a) - row.bit_count()


class Item(NamedTuple):
    item_id: int
    words: list[bytes]
    answer: list[bytes]


def passage_starts(n_words: int, step: int) -> range:
    """Where passages start; the last one may be short."""
    return range(0, max(1, n_words - PASSAGE + step), step)


class Passages(NamedTuple):
    """TF-IDF vectors of length one, as the few terms that each has and their values."""

    terms: np.ndarray  # passages x PASSAGE, padded with the vocabulary's size
    values: np.ndarray
    item: np.ndarray  # number of the item
    start: np.ndarray  # first word in it

    def project(self, basis: np.ndarray) -> np.ndarray:
        """The vectors times a matrix with one row for each term."""
        basis = np.vstack([basis, np.zeros(basis.shape[1])])
        parts = [np.einsum("pw,pwk->pk", self.values[k:k + 1_000], basis[self.terms[k:k + 1_000]])
                 for k in range(0, len(self.terms), 1_000)]
        return np.concatenate(parts) if parts else np.zeros((0, basis.shape[1]))


def item_passages(items: list[Item], vocabulary: dict[bytes, int], weight: np.ndarray) -> Passages:
    """The passages of all items, in order."""
    found = [(i, at, Counter(vocabulary[w] for w in item.words[at:at + PASSAGE]))
             for i, item in enumerate(items) for at in passage_starts(len(item.words), ITEM_STEP)]
    terms = np.full((len(found), PASSAGE), len(vocabulary))
    values = np.zeros((len(found), PASSAGE))
    for row, (_, _, counts) in enumerate(found):
        terms[row, :len(counts)] = list(counts)
        values[row, :len(counts)] = list(counts.values())
    values *= np.r_[weight[:-1], 0][terms]
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return Passages(terms, values, np.array([i for i, _, _ in found], int), np.array([k for _, k, _ in found], int))


def latent_space(parts: DataFrame, items: dict, vocabulary: dict[bytes, int], weight: np.ndarray,
                 dimensions: int) -> np.ndarray:
    """Leading right singular vectors of the item passages' TF-IDF matrix: terms x dimensions.

    A random start is multiplied by the matrix and its transpose, which tasks do for
    their own items; only sums, one row per term, come back.
    """
    shared = words.to_workers(parts.sparkSession, (items, vocabulary, weight))
    k = min(dimensions, len(vocabulary))
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(len(vocabulary), k)))[0]
    columns = [f"c{j}" for j in range(k)]
    schema = "term int, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(2):
        now = words.to_workers(parts.sparkSession, basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, terms, weights = shared.value
            for batch in batches:
                own = [known[i] for i in batch.column("item_id").to_pylist() if i in known]
                for k in range(0, len(own), 100):
                    own_passages = item_passages(own[k:k + 100], terms, weights)
                    products = own_passages.project(now.value)
                    place, column = np.nonzero(own_passages.values)
                    term = own_passages.terms[place, column]
                    order = np.argsort(term, kind="stable")
                    used, first = np.unique(term[order], return_index=True)
                    sums = np.add.reduceat((own_passages.values[place, column, None] * products[place])[order],
                                           first, axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(used, pa.int32()), *map(pa.array, sums.T.copy())],
                        ["term", *columns])

        found = (parts.mapInArrow(multiply, schema).groupBy("term")
                 .agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
        product = np.zeros_like(basis)
        product[found["term"]] = found[columns].to_numpy()
        left, sizes, _ = np.linalg.svd(product, full_matrices=False)
        basis = left[:, sizes > sizes[0] * 1e-9]
        if basis.shape[1] < k:
            return basis
    return basis


class Matcher:
    """Compares whole documents with a block of items."""

    def __init__(self, items: list[Item], short: list[Item], vocabulary: dict[bytes, int],
                 weight: np.ndarray, basis: np.ndarray):
        self.items, self.vocabulary = items, vocabulary
        self.short: dict[bytes, list[Item]] = {}
        for item in short:
            self.short.setdefault(item.words[0], []).append(item)
        if not items:
            return
        # A word of no item weighs as much as those of items do on average.
        self.squares = np.r_[weight[:-1], weight[:-1].mean()] ** 2
        # What a term adds to a passage; words of no item add nothing.
        self.latent = np.vstack([basis * weight[:-1, None], np.zeros(basis.shape[1])]
                                ).astype(np.float32)
        self.counts = [Counter(i.words) for i in items]
        passages = item_passages(items, vocabulary, weight)
        self.start = passages.start
        self.first = np.searchsorted(passages.item, np.arange(len(items)))
        self.last = np.searchsorted(passages.item, np.arange(len(items)), "right")
        rows = passages.project(basis)
        self.rows = (rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]
                     ).astype(np.float32)

    def near(self, ids: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(first word, item number, its first word, cosine) of passages close to an item's best."""
        starts = np.array(passage_starts(len(ids), DOCUMENT_STEP))
        every = np.cumsum(np.r_[0, self.squares[ids]])
        known = np.cumsum(np.r_[0, np.where(ids < 0, 0, self.squares[ids])])
        ends = np.minimum(starts + PASSAGE, len(ids))
        share = np.sqrt((known[ends] - known[starts]) / (every[ends] - every[starts]))
        starts, share = starts[share >= CANDIDATE], share[share >= CANDIDATE]
        padded = np.r_[ids, np.full(PASSAGE, -1)]
        step = max(1, min(2_000, _COSINES // len(self.rows)))
        for k in range(0, len(starts), step):
            part = starts[k:k + step]
            rows = self.latent[padded[part[:, None] + np.arange(PASSAGE)]].sum(axis=1)
            rows /= np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]
            cosine = rows @ self.rows.T * share[k:k + step, None]
            best = np.maximum.reduceat(cosine, self.first, axis=1)
            for i, j in zip(*(x.tolist() for x in np.nonzero(best >= CANDIDATE))):
                at = self.first[j] + cosine[i, self.first[j]:self.last[j]].argmax()
                yield int(part[i]), j, int(self.start[at]), float(best[i, j])

    def short_leaks(self, own: list[bytes]) -> Iterator[tuple[int, float, float]]:
        """Short items whose words follow one another in a text."""
        found = set()
        for at, word in enumerate(own) if self.short else ():
            for item in self.short.get(word, ()):
                if item.item_id not in found and own[at:at + len(item.words)] == item.words:
                    found.add(item.item_id)
                    yield item.item_id, 1.0, 1.0

    def leaks(self, text: str) -> Iterator[tuple[int, float, float]]:
        """(item_id, share of its words found in order, cosine) of every item in a text."""
        own = word_list(text)
        yield from self.short_leaks(own)
        if not own or not self.items:
            return
        ids = np.fromiter(map(self.vocabulary.get, own, repeat(-1)), np.int64, len(own))
        best: dict[int, tuple[float, float]] = {}
        seen = set()
        for at, i, offset, cosine in sorted(self.near(ids), key=lambda x: -x[3]):
            item = self.items[i]
            slack = len(item.words) // 4 + 2
            first = max(0, at - offset - slack)
            # Places a few words apart see the same stretch of the text.
            if (i, first // slack) in seen or best.get(i, (0,))[0] == 1:
                continue
            seen.add((i, first // slack))
            stretch = own[first:at - offset + len(item.words) + slack]
            shared = self.counts[i].keys() & stretch
            if sum(map(self.counts[i].__getitem__, shared)) < REWORDED * len(item.words):
                continue  # too few of its words, in whatever order
            share = common_in_order(item.words, stretch) / len(item.words)
            if share < SAME and (share < REWORDED or not item.answer or ANSWERED * len(
                    item.answer) > common_in_order(item.answer, stretch)):
                continue
            best[i] = max(best.get(i, (0, 0)), (share, cosine))
        for i, (share, cosine) in best.items():
            yield self.items[i].item_id, share, cosine


def document_weights(docs: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """Inverse document frequency of each term over all documents, then that of an unseen one."""
    shared = words.to_workers(docs.sparkSession, vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        found, n = np.zeros(len(known) + 1, np.int64), 0
        for _, texts in words.text_batches(batches):
            n += len(texts)
            for text in texts:
                found[list({known.get(w, -1) for w in set(word_list(text))})] += 1
        found[-1] = n
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(found)), "n": found})

    sums = (docs.select("text").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(len(vocabulary) + 1)
    frequency[sums["term"]] = sums["n"]
    total = frequency[-1]
    frequency[-1] = 0
    return np.log((total + 1) / (frequency + 1)) + 0.1


def find_leaks(docs: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, overlap, cosine.

    ``overlap`` is the share of the item's words that the document has in order
    near one place.  From 0.75 on it is a leak; from 0.5 on it is one if the
    item's answer is there as well.  The answer is the column ``answer`` of
    ``benchmark`` if there is one, else the last sentence of ``text``.

    An item of fewer than 8 words is found where exactly its words follow one another.

    Null or empty texts, on either side, give no rows, and so do empty tables.  Items
    that repeat an item_id count as one, the first by text.  Repeated documents give
    repeated rows.  Columns other than doc_id and text, and item_id, text and answer,
    are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, overlap double, cosine double"
    answer = (F.col("answer").cast("string") if "answer" in benchmark.columns
              else F.regexp_extract("text", r"([^.!?\n]+)[.!?\s]*$", 1))
    benchmark = (benchmark.where("item_id is not null and text is not null")
                 .groupBy("item_id").agg(F.min(F.struct("text", answer.alias("answer"))).alias("x"))
                 .select(F.col("item_id").cast("long").alias("item_id"), "x.*"))
    blocks = -(-benchmark.count() // BLOCK_ITEMS)
    result = spark.createDataFrame([], schema)
    for b in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        found = [Item(r.item_id, word_list(r.text), word_list(r.answer))
                 for r in part.orderBy("item_id").collect()]  # a block of bounded size
        items = [i for i in found if len(i.words) >= LEAST_WORDS]
        short = [i for i in found if 0 < len(i.words) < LEAST_WORDS]
        vocabulary = {w: k for k, w in enumerate(sorted({w for i in items for w in i.words}))}
        weight = basis = None
        if items:
            weight = document_weights(docs, vocabulary)
            basis = latent_space(part.select("item_id"), {i.item_id: i for i in items}, vocabulary,
                                 weight, dimensions)
        if items or short:
            shared = words.to_workers(spark, (items, short, vocabulary, weight, basis))
            result = result.unionAll(docs.mapInArrow(_search(shared), schema))
    return result


def _search(shared):
    key = f"leaks-{uuid.uuid4()}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = words.once_per_worker(key, lambda: Matcher(*shared.value))
        for rows, texts in words.text_batches(batches):
            found = [(d, *leak) for d, t in zip(rows.column("doc_id").to_pylist(), texts)
                     for leak in matcher.leaks(t)]
            if found:
                doc_id, item_id, overlap, cosine = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_id, pa.int64()), "item_id": pa.array(item_id, pa.int64()),
                    "overlap": pa.array(overlap, pa.float64()), "cosine": list(cosine)})

    return run
