"""Near-duplicate documents by a multi-index Hamming join of min-hash signatures.

A document is a set of word shingles.  Its signature has one small symbol for
each of several hash functions; two documents agree in a symbol about as often as
their sets overlap.  The signature is cut into chunks.  If two signatures differ
in fewer places than there are chunks times one more than the errors allowed in a
chunk, then by the pigeonhole principle some chunk has no more errors than
allowed.  Each chunk is therefore listed once for every way to leave out that many
symbols.  Documents that share a listed key are compared on their signatures, and groups
of close ones on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.components import connected
from tillroll.session import materialize

# 13 chunks of 5 symbols with one error allowed: signatures that differ in up to
# 25 of 65 symbols always meet.  At 80 % overlap 13 differ on average, at 85 % ten.
CHUNKS, CHUNK_SYMBOLS = 13, 5
DIFFERENCES = 2 * CHUNKS - 1
PART = 4096  # documents of one key whose signatures are compared at once
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# An odd factor for each hash function.
_FACTORS = _mixed(np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


class Shingles:
    """Sets of word shingles as sorted 64-bit hashes."""

    def __init__(self, size: int):
        self.size = size
        self.hashes = words.PieceCache(lambda new: map(xxhash.xxh64_intdigest, new))

    def sets(self, texts: list[str]) -> Iterator[np.ndarray]:
        # On bytes, lower() changes A to Z only and split() cuts at ASCII white space.
        cut = [t.encode("utf-8", "replace").lower().split() for t in texts]
        self.hashes.forget_if_full()
        self.hashes.learn(w for ws in cut for w in ws)
        for ws in cut:
            one = np.fromiter(map(self.hashes.__getitem__, ws), np.uint64, len(ws))
            size = min(self.size, len(one))
            if not size:
                yield one
                continue
            total = np.full(len(one) - size + 1, size, np.uint64)
            for k in range(size):
                total = _mixed(total * _GOLDEN + one[k:len(one) - size + 1 + k])
            yield np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each hash function over a set that is not empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(hashes), 2048):
        least = np.minimum(least, (_FACTORS[:, None] * hashes[k:k + 2048]).min(axis=1))
    return _mixed(least) & np.uint64(0xFFFF)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """A key for each chunk and each symbol of it that may be wrong."""
    chunks = symbols.reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = []
    for left_out in range(CHUNK_SYMBOLS):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out)
        for k in range(CHUNK_SYMBOLS):
            if k != left_out:
                key = _mixed(key * _GOLDEN + chunks[:, k])
        keys.append(key)
    return np.concatenate(keys)


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Enough links between sets that overlap by ``percent`` to connect all that do.

    Sets that share too few of their members with all others are put aside
    first.  The rest are searched breadth-first: a set is compared with every one
    not yet reached, through lists of who holds what.
    """
    sizes = np.array([len(s) for s in sets])
    held, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(held, kind="stable")
    held, owner = held[order], owner[order]
    while True:
        first = np.flatnonzero(np.r_[True, held[1:] != held[:-1]]) if len(held) else np.array([], int)
        counts = np.diff(np.r_[first, len(held)])
        common = np.repeat(counts > 1, counts)
        shared = np.bincount(owner[common], minlength=len(sets))
        keep = common & (100 * shared >= percent * sizes)[owner]
        if keep.all():
            break
        held, owner = held[keep], owner[keep]
    if not len(held):
        return []
    member = np.repeat(np.arange(len(first)), counts)
    by_set = np.argsort(owner, kind="stable")
    member = member[by_set]
    bounds = np.searchsorted(owner[by_set], np.arange(len(sets) + 1))
    waiting = np.diff(bounds) > 0
    found = []
    for start in np.flatnonzero(waiting).tolist():
        if not waiting[start]:
            continue
        waiting[start] = False
        todo = [start]
        while todo:
            x = todo.pop()
            mine = member[bounds[x]:bounds[x + 1]]
            n = counts[mine]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[mine], n)
            both = np.bincount(owner[at], minlength=len(sets))
            near = waiting & (100 * both >= percent * (sizes[x] + sizes - both))
            for y in np.flatnonzero(near).tolist():
                found.append((int(ids[x]), int(ids[y])))
                todo.append(y)
            waiting &= ~near
            if not waiting.any():
                return found
    return found


# Members of sets that are compared in one go (8 bytes each).
TILE = 1 << 20


def tiles(candidates: DataFrame, percent: int, tile: int = TILE) -> DataFrame:
    """Deal documents that may be linked to tiles of bounded size: doc_id, tile.

    ``candidates`` has doc_id, n_shingles and group.  A small group is a tile.  A
    larger one is split into bands by set size, so narrow that links stay within a
    band or go to the next, and each band into parts; every two parts that can
    hold a link share a tile.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / np.log(100 / percent)).cast("int")
    whole = candidates.groupBy("group").agg(F.sum("n_shingles").alias("size"))
    banded = (candidates.join(whole, "group")
              .withColumn("band", F.when(F.col("size") > tile, band).otherwise(-9)))
    parts = (banded.groupBy("group", "band")
             .agg(F.greatest(F.lit(1), F.ceil(2 * F.sum("n_shingles") / tile)).cast("int")
                  .alias("n")))
    around = (parts.select("group", F.explode(F.array(*(F.struct((F.col("band") + d).alias("band"),
                                                                 F.lit(-d).alias("d"), "n")
                                                        for d in (-1, 0, 1)))).alias("x"))
              .groupBy("group", F.col("x.band").alias("band"))
              .agg(*(F.coalesce(F.max(F.when(F.col("x.d") == d, F.col("x.n"))), F.lit(0)).alias(n)
                     for d, n in ((-1, "below"), (0, "own"), (1, "above")))))
    part = F.pmod(F.xxhash64("doc_id"), F.col("own")).cast("int")

    def each(n, to):
        return F.when(F.col(n) > 0, F.transform(F.sequence(F.lit(0), F.col(n) - 1), to)
                      ).otherwise(F.array().cast("array<struct<band:int,next:int,i:int,j:int>>"))

    def place(low, across, i, j):
        return F.struct(low.alias("band"), F.lit(across).alias("next"), i.cast("int").alias("i"),
                        j.cast("int").alias("j"))

    in_band = each("own", lambda j: place(F.col("band"), 0, F.least(j, F.col("part")),
                                          F.greatest(j, F.col("part"))))
    up = each("above", lambda j: place(F.col("band"), 1, F.col("part"), j))
    down = each("below", lambda j: place(F.col("band") - 1, 1, j, F.col("part")))
    return (banded.join(around, ["group", "band"]).withColumn("part", part)
            .select("doc_id", "group", F.explode(F.concat(in_band, up, down)).alias("at"))
            .select("doc_id", F.xxhash64("group", "at").alias("tile")))


def close_signatures(ids: np.ndarray, symbols: np.ndarray) -> list[tuple[int, int]]:
    """Enough links to connect all documents whose signatures differ in few places.

    A search from one document reaches its whole group, so each group costs one pass
    for each member, and no more once all are reached.
    """
    waiting, found = np.arange(len(ids)), []
    while len(waiting) > 1:
        start, waiting = waiting[0], waiting[1:]
        todo = [start]
        while todo and len(waiting):
            near = (symbols[waiting] != symbols[todo.pop()]).sum(axis=1) <= DIFFERENCES
            reached, waiting = waiting[near], waiting[~near]
            found += [(int(ids[start]), i) for i in ids[reached].tolist()]
            todo += reached.tolist()
    return found


def _tiles(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[np.ndarray, tuple]]:
    """doc_ids and the values of a column for each tile; rows come sorted by tile."""
    rows = (row for batch in batches for row in zip(*(
        batch.column(c).to_pylist() for c in ("tile", "doc_id", column))))
    for _, tile in groupby(rows, key=lambda r: r[0]):
        _, ids, values = zip(*tile)
        yield np.array(ids), values


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found)
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles overlap by ``percent`` or more.

    Overlap is the size of the intersection over that of the union.  A-Z is
    lower-cased and words end at ASCII white space.  Returns one row per document:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (that document is this one).

    Fewer words than ``size`` form one shingle.  Null texts and texts without words
    have no shingles and are linked with nothing.  Repeated rows give repeated
    results.  Rows without doc_id are left out, an empty table gives no rows, and
    columns other than doc_id and text are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    words.to_workers(spark, None)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = words.once_per_worker(f"shingles{size}", lambda: Shingles(size))
        for rows, texts in words.text_batches(batches):
            sets = list(shingles.sets(texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([xxhash.xxh128_digest(s) if len(s) else None for s in sets],
                                   pa.binary()),
                "symbols": pa.array([signature(s).astype("<u2").tobytes() if len(s) else None
                                     for s in sets], pa.binary())})

    signed = materialize(docs.mapInArrow(
        sign, "doc_id long, n_shingles long, set_id binary, symbols binary"))

    # Documents with the same set are one from here on.
    distinct = materialize(signed.where("set_id is not null").groupBy("set_id")
                           .agg(F.min("doc_id").alias("doc_id"),
                                F.first("n_shingles").alias("n_shingles"),
                                F.first("symbols").alias("symbols")))

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [chunk_keys(np.frombuffer(s, "<u2").astype(np.uint64))
                    for s in batch.column("symbols").to_pylist()]
            if keys:
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.repeat(batch.column("doc_id").to_numpy(), len(keys[0])),
                    "key": np.concatenate(keys).view(np.int64)})

    listed = distinct.select("doc_id", "symbols").mapInArrow(list_keys, "doc_id long, key long")
    # Close documents share many keys; those that list the same documents count once.
    keys = (listed.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("first"),
                                      F.bit_xor(F.xxhash64("doc_id")).alias("members"))
            .where("size > 1").groupBy("size", "first", "members").agg(F.min("key").alias("key")))
    parts = F.ceil(F.col("size") / PART).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    # A list that is split is compared two parts at a time.
    others = F.when(parts == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), parts - 1), lambda k: k != part))
    dealt_keys = (listed.join(keys.select("key", "size"), "key")
                  .select("key", "doc_id", part.alias("part"), F.explode(others).alias("other"))
                  .select("doc_id", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
                          .alias("tile")))

    def compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, symbols in _tiles(batches, "symbols"):
            found = close_signatures(ids, np.array([np.frombuffer(s, "<u2") for s in symbols]))
            if found:
                yield _links(found)

    groups = connected(dealt_keys.join(distinct.select("doc_id", "symbols"), "doc_id").repartition("tile")
                       .sortWithinPartitions("tile").select("tile", "doc_id", "symbols")
                       .mapInArrow(compare_signatures, "a long, b long"))
    candidates = (groups.unionAll(groups.select("component", "component").distinct())
                  .toDF("doc_id", "group").join(distinct.select("doc_id", "n_shingles"), "doc_id"))
    dealt = materialize(tiles(candidates, percent))

    def send_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = words.once_per_worker(f"shingles{size}", lambda: Shingles(size))
        for rows, texts in words.text_batches(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "members": pa.array([s.tobytes() for s in shingles.sets(texts)], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _tiles(batches, "members"):
            found = linked(ids, [np.frombuffer(m, np.uint64) for m in sets], percent)
            if found:
                yield _links(found)

    sets = docs.join(dealt.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        send_sets, "doc_id long, members binary")
    links = (sets.join(dealt, "doc_id").repartition("tile").sortWithinPartitions("tile")
             .select("tile", "doc_id", "members").mapInArrow(compare, "a long, b long"))
    found = connected(links)
    classes = (distinct.select("set_id", "doc_id")
               .join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
               .select("set_id", F.coalesce("component", "doc_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return signed.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))
