"""Remove passages that occur earlier in a corpus, by prefix doubling at sampled places.

A string of length 2n is named by the names of its halves, so names of 1, 2, 4, 8,
16, 25, 50 and 100 bytes follow from one another at growing offsets.  Naming every
byte of a corpus across the cluster would shuffle many times its size.  Equal
100-byte strings agree on where their smallest 50-byte name lies, so only those
places are sorted and ranked: about one in 26 bytes.

Strings whose smallest names share one place are ranked together as a stretch.  A
stretch whose 50-byte name is unique is done.  A stretch that occurs earlier as a
whole is repeated.  Only what is left, the edges of repeated passages, is ranked
string by string at the full 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import stored

LENGTH, CORE = 100, 50
# Each name joins the last ones at this offset: 1 + 1, 2 + 2, ... 25 + 25, 50 + 50 bytes.
_OFFSETS = (1, 2, 4, 8, 9, 25, 50)
_PLACE_BITS = 26  # of a place in one run; a run's text is kept below that size
_RUN = (1 << _PLACE_BITS) // 4


def _odd(n: int) -> np.ndarray:
    """n fixed, well mixed odd numbers."""
    x = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) | np.uint64(1)


_BYTE_NAMES, _FACTORS = _odd(256), _odd(256 + 2 * len(_OFFSETS) + 4)[256:]


def _pair(a: np.ndarray, b: np.ndarray, k: int) -> np.ndarray:
    x = a * _FACTORS[2 * k] + b * _FACTORS[2 * k + 1]
    return x ^ (x >> np.uint64(31))


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 50 and of the 100 bytes from every place."""
    name, size, core = _BYTE_NAMES[data], 1, None
    for k, offset in enumerate(_OFFSETS):
        name = _pair(name[:-offset], name[offset:], k)
        size += offset
        if size == CORE:
            core = name
    return core, name


def smallest(core: np.ndarray) -> np.ndarray:
    """Place of the smallest 50-byte name within every 100 bytes, the first among equals."""
    bits = np.uint64(_PLACE_BITS)
    least = (core >> bits << bits) | np.arange(len(core), dtype=np.uint64)
    size, width = 1, LENGTH - CORE + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)


def runs(keys: list, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to a bounded size: data, and for each text its key and start.

    A text beyond that size is cut into parts that share 99 bytes, so that no
    100-byte string is lost; a part's start is then before the run.
    """
    joined, held, begins = [], [], []
    size = 0
    for key, text in zip(keys, texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), _RUN):
            part = text[at:at + _RUN + LENGTH - 1]
            if len(part) < LENGTH:
                continue
            if size + len(part) > 2 * _RUN:
                yield np.frombuffer(b"".join(joined), np.uint8), held, begins
                joined, held, begins, size = [], [], [], 0
            joined.append(part)
            held.append((key, at))
            begins.append(size)
            size += len(part)
    if joined:
        yield np.frombuffer(b"".join(joined), np.uint8), held, begins


def stretches(keys: list, texts: list[bytes]) -> Iterator[dict[str, np.ndarray]]:
    """All 100-byte strings in stretches: doc_id, start, n, core and name.

    A stretch is ``n`` strings from ``start`` on whose smallest name is at one place.
    """
    for data, held, begins in runs(keys, texts):
        core, full = names(data)
        at = smallest(core)
        begins = np.array(begins)
        ends = np.r_[begins[1:], len(data)]
        inside = np.zeros(len(data) + 1, np.int8)
        inside[begins] += 1
        inside[ends - LENGTH + 1] -= 1
        inside = np.cumsum(inside[:-1])[:len(full)] > 0
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])])
        n = np.diff(np.r_[first, len(full)])
        first, n = first[inside[first]], n[inside[first]]
        of = np.searchsorted(begins, first, "right") - 1
        name = _pair(full[first], full[first + n - 1], len(_OFFSETS))
        name = _pair(name, (at[first] - first).astype(np.uint64) * np.uint64(LENGTH)
                     + n.astype(np.uint64), len(_OFFSETS) + 1)
        yield {"doc_id": np.array([k for k, _ in held])[of],
               "start": first - begins[of] + np.array([a for _, a in held])[of], "n": n,
               "core": core[at[first]].view(np.int64), "name": name.view(np.int64)}


def strings(keys: list, texts: list[bytes], wanted: list) -> Iterator[dict[str, np.ndarray]]:
    """Each 100-byte string of the wanted (start, n) stretches of each text, with n = 1."""
    flat = [(key, text, place["start"], place["n"])
            for key, text, places in zip(keys, texts, wanted) for place in places]
    for k in range(0, len(flat), 20_000):
        part = flat[k:k + 20_000]
        data = np.frombuffer(b"".join([t[a:a + n + LENGTH - 1] for _, t, a, n in part]), np.uint8)
        n = np.array([n for *_, n in part])
        begins = np.cumsum(n + LENGTH - 1) - n - LENGTH + 1
        core, full = names(data)
        # All strings of a stretch have their smallest name at the same place.
        edges = np.column_stack([begins, begins + n + LENGTH - CORE]).ravel()
        least = np.minimum.reduceat(np.r_[core, core[-1:]], edges)[::2]
        of = np.repeat(np.arange(len(part)), n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield {"doc_id": np.array([key for key, *_ in part])[of],
               "start": np.array([a for _, _, a, _ in part])[of] + step,
               "n": np.ones(len(of), np.int64), "core": least[of].view(np.int64),
               "name": full[begins[of] + step].view(np.int64)}


_PLACES = "doc_id long, start int, n int, core long, name long"


def _first_ones(found: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Settle repeats within a task's batch, joining neighbours; those get a negative n."""
    order = np.lexsort((found["start"], found["doc_id"], found["name"], found["core"]))
    doc_id, start, core, name = (found[k][order] for k in ("doc_id", "start", "core", "name"))
    same = np.r_[False, (core[1:] == core[:-1]) & (name[1:] == name[:-1])]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    later = np.empty(len(same), bool)
    later[order] = same & ((doc_id != doc_id[first]) | (start != start[first]))
    doc_id, start, n = found["doc_id"], found["start"], found["n"]
    follows = np.r_[False, later[1:] & later[:-1] & (doc_id[1:] == doc_id[:-1])
                    & (start[1:] == start[:-1] + n[:-1])]
    heads = np.flatnonzero(~follows)
    n, later = np.add.reduceat(n, heads), later[heads]
    place = _pair(doc_id[heads].astype(np.uint64), start[heads].astype(np.uint64), 0)
    return pa.RecordBatch.from_pydict({
        "doc_id": doc_id[heads], "start": start[heads].astype(np.int32),
        "n": np.where(later, -n, n).astype(np.int32),
        # What is settled needs no partner, only a task to go to.
        "core": np.where(later, place.view(np.int64), found["core"][heads]),
        "name": np.where(later, 0, found["name"][heads])})


def _joined(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part["n"])
        if size > 500_000:
            yield _first_ones({k: np.concatenate([p[k] for p in held]) for k in held[0]})
            held, size = [], 0
    if held:
        yield _first_ones({k: np.concatenate([p[k] for p in held]) for k in held[0]})


def _bytes(texts: list[str]) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in texts]


def repeated_places(docs: DataFrame) -> DataFrame:
    """Where 100-byte strings start that also start earlier: doc_id, start, n."""
    words.to_workers(docs.sparkSession, None)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _joined(x for rows, texts in words.text_batches(batches)
                           for x in stretches(rows.column("doc_id").to_pylist(), _bytes(texts)))

    same = Window.partitionBy("core", "name").orderBy("doc_id", "start")
    group = Window.partitionBy("core")
    repeated = ((F.col("n") < 0) | (F.rank().over(same) > 1)).alias("repeated")
    shared = (F.min("name").over(group) != F.max("name").over(group)).alias("shared")
    place = ("doc_id", "start", F.abs("n").alias("n"))
    ranked = stored(docs.mapInArrow(sample, _PLACES).repartition("core")
                    .select(*place, repeated, shared).where("repeated or shared").drop("shared"))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _joined(x for rows, texts in words.text_batches(batches) for x in strings(
            rows.column("doc_id").to_pylist(), _bytes(texts), rows.column("places").to_pylist()))

    edges = (ranked.where("not repeated").groupBy("doc_id")
             .agg(F.collect_set(F.struct("start", "n")).alias("places")))
    last = stored(docs.join(edges, "doc_id").mapInArrow(spell_out, _PLACES)
                  .repartition("core", "name").select(*place, repeated)
                  .where("repeated").drop("repeated"))
    return ranked.where("repeated").drop("repeated").unionAll(last)


def without(text: bytes, start: np.ndarray, n: np.ndarray) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs, and the bytes that remain."""
    if not len(start):
        return 0, 0, text
    size = len(text)
    edge = (np.bincount(np.minimum(start, size), minlength=size + 1)
            - np.bincount(np.minimum(start + n + LENGTH - 1, size), minlength=size + 1))
    gone = np.cumsum(edge[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return size - len(kept), int((gone & ~np.r_[False, gone[:-1]]).sum()), kept


def _of_rows(places: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and counts of each row's places; none for a null."""
    flat = places.flatten()
    start, n = (flat.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
    end = 0
    for size in places.value_lengths().fill_null(0).to_pylist():
        yield start[end:end + size], n[end:end + size]
        end += size


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove every byte that a 100-byte string covers which also starts earlier.

    Earlier means in a document with a smaller doc_id, or at an earlier place of the
    same one; the strings may overlap.  Texts are read as UTF-8 and judged as
    they came in.  Returns one row per document: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 (lower-case hex digest of the rest)
    and, with ``keep_text``, the rest itself as ``kept`` binary.

    A null text counts as empty; texts under 100 bytes stay whole.  Rows that repeat
    a doc_id are one document: copies of it don't remove one another, and what is
    removed from one row is removed at the same places of the others.  Rows without
    doc_id are left out, an empty table gives no rows, and columns other than doc_id
    and text are not read.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    places = (repeated_places(docs).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "n")).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in words.text_batches(batches):
            data = _bytes(texts)
            found = [without(t, *p) for t, p in zip(data, _of_rows(rows.column("places")))]
            columns = {"doc_id": rows.column("doc_id"),
                       "n_bytes": pa.array(map(len, data), pa.int64()),
                       "n_removed": pa.array([r for r, _, _ in found], pa.int64()),
                       "n_spans": pa.array([s for _, s, _ in found], pa.int64()),
                       "kept_sha256": [hashlib.sha256(k).hexdigest() for _, _, k in found]}
            if keep_text:
                columns["kept"] = pa.array([k for _, _, k in found], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.join(places, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
             + (", kept binary" if keep_text else ""))
