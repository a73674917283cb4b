"""Cutting text into pieces that tokenizers treat independently, and caches for them.

A corpus repeats its words far more often than it brings new ones, so the
tokenizing operators encode each distinct piece once per worker process and
look the rest up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillroll.session import ship_library

_DOUBLE_SPACE = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )|(?= \S)")

# Distinct pieces a worker remembers before it starts afresh (about 50 MB).
CACHE_PIECES = 300_000


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table under a folder of Parquet tables."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read once where the job is planned.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


def to_workers(spark: SparkSession, value) -> Broadcast:
    """Make a small value, and this library's code, available inside tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def space_led_pieces(text: str) -> list[str]:
    """Cut before single blanks, where byte-level BPE never joins two sides.

    Concatenating the pieces gives the text back.  A blank next to other white
    space is left inside its piece unless it belongs to the word after it.
    """
    if _DOUBLE_SPACE.search(text):
        return [p for p in _SAFE_CUT.split(text) if p]
    first, *rest = text.split(" ")
    pieces = [" " + p for p in rest]
    return [first, *pieces] if first else pieces


def blank_free_pieces(text: str) -> list[str]:
    """Cut at blanks and line feeds, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class PieceCache(dict):
    """Remembers what ``encode`` returns for each distinct piece.

    ``encode`` takes a list of unseen pieces and returns one value for each.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = CACHE_PIECES):
        super().__init__()
        self.encode, self.limit = encode, limit

    def learn(self, pieces: Iterable[str]) -> None:
        """Make sure that every one of ``pieces`` can be looked up."""
        new = [p for p in set(pieces) if p not in self]
        if not new:
            return
        self.update(zip(new, self.encode(new)))

    def forget_if_full(self) -> None:
        """Start afresh beyond the limit; call between texts, never within one."""
        if len(self) > self.limit:
            self.clear()


_WORKER: dict[str, object] = {}


def once_per_worker(key: str, make: Callable[[], object]):
    """An object that later tasks in the same worker process find again.

    A worker keeps one such object at a time, so memory doesn't grow from job to job.
    """
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = make()
    return _WORKER[key]


def bounded(texts: list[str], chars: int = 2_000_000) -> Iterable[list[str]]:
    """Consecutive texts, about ``chars`` characters at a time."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[tuple[pa.RecordBatch, list[str]]]:
    """Rows with their texts (null as empty), in parts of bounded size."""
    for batch in batches:
        start = 0
        for texts in bounded([t or "" for t in batch.column("text").to_pylist()]):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def without_ids(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """All columns of the rows whose doc_id is not in ``gone``; rows without one stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
