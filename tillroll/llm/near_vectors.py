"""Near-duplicate vectors by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms) turns a unit
vector, and the corner of the cross-polytope nearest to it, its largest coordinate
by magnitude, is its hash.  A bucket is named by the corners that several rotations
give.  Close vectors often differ in one corner, so a vector is listed under its
likeliest buckets, not only under the first.  Vectors that share a bucket are
compared exactly; two that share several are compared for the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected
from tillroll.session import materialize, ship_library

# With four tables of four rotations and four buckets in each, two vectors of 64
# dimensions with a cosine of 0.98 share a bucket in 99.9 % of cases.
TABLES, ROTATIONS, PROBES = 4, 4, 4
PART = 2048  # vectors of a bucket that are compared with one another at once


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, whose length is a power of two.

    Three of the transform's butterfly levels are one product with a small matrix; the
    positions turn with each product and are back in order after the last one.
    """
    n, size = x.shape
    left = size
    while left > 1:
        radix = min(8, left)
        x = np.ascontiguousarray((x.reshape(-1, radix) @ _small(radix)).reshape(n, size // radix, radix).swapaxes(1, 2))
        left //= radix
    return x.reshape(n, size)


@cache
def _small(size: int) -> np.ndarray:
    """The transform of up to eight values as a matrix."""
    signs = [[(-1) ** (i & j).bit_count() for i in range(size)] for j in range(size)]
    return np.array(signs) / np.sqrt(size)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@cache
def _flips(size: int) -> np.ndarray:
    """Signs for each rotation's three transforms; the same in every worker."""
    return np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, ROTATIONS, 3, size))


# Ranks of the corners that a bucket may take from each rotation.
_CHOICES = np.array([c for c in product(range(PROBES), repeat=ROTATIONS)
                     if np.prod(np.add(c, 1)) <= PROBES])


def buckets(unit: np.ndarray) -> np.ndarray:
    """The likeliest buckets of each unit vector, ``PROBES`` for each table."""
    size = max(PROBES, 1 << (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, :unit.shape[1]] = unit
    found = []
    for table, rotations in enumerate(_flips(size)):
        corners, losses = [], []
        for flips in rotations:
            x = padded
            for signs in flips:
                x = hadamard(x * signs)
            top = np.argpartition(-np.abs(x), PROBES - 1, axis=1)[:, :PROBES]
            top = np.take_along_axis(top, np.argsort(-np.abs(np.take_along_axis(x, top, 1)), axis=1), 1)
            value = np.take_along_axis(x, top, 1)
            corners.append(2 * top + (value < 0))
            losses.append(value[:, :1] ** 2 - value ** 2)
        loss = sum(losses[k][:, _CHOICES[:, k]] for k in range(ROTATIONS))
        name = np.full(loss.shape, table, np.int64)
        for k in range(ROTATIONS):
            name = name * (2 * size) + corners[k][:, _CHOICES[:, k]]
        found.append(np.take_along_axis(name, np.argsort(loss, axis=1, kind="stable")[:, :PROBES], 1))
    return np.concatenate(found, axis=1)


def unit_vectors(column: pa.Array, values: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of one length at a time, unusable vectors left out.

    Each part holds about ``values`` numbers.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        same = np.flatnonzero(lengths == length)
        for rows in np.array_split(same, -(-len(same) * length // values)):
            x = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
            x = x.astype(np.float64).reshape(-1, length)
            scale = np.abs(x).max(axis=1)  # NaN, where there is one
            usable = np.isfinite(scale) & (scale > 0)
            x = x[usable] / scale[usable, None]
            yield rows[usable], x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _one_hot(lists: list[np.ndarray], names: np.ndarray) -> np.ndarray:
    held = np.zeros((len(lists), len(names)), np.float32)
    for row, mine in zip(held, lists):
        row[np.searchsorted(names, mine)] = 1
    return held


def compare(a: dict, b: dict | None = None, *, bucket: int, cosine: float) -> Iterator[dict]:
    """Links between two parts of a bucket, or within one, that no earlier bucket shows.

    A part has ids, vectors, copies and the shared buckets of each vector.  Each yielded
    part has ids, links (linked vectors, copies counted) and least (an id they lead to).
    """
    other = b or a
    near = a["vectors"] @ other["vectors"].T >= cosine
    if b is None:
        np.fill_diagonal(near, False)
    earlier = [[k[k < bucket] for k in part["buckets"]] for part in (a, other)]
    common = np.intersect1d(np.concatenate(earlier[0]), np.concatenate(earlier[1]))
    if len(common):
        held = [_one_hot([k[np.isin(k, common)] for k in lists], common) for lists in earlier]
        near &= held[0] @ held[1].T == 0
    if not near.any():
        return
    least = [a["ids"], other["ids"]]
    while True:
        before = least
        up = np.minimum(least[0], np.where(near, least[1], np.iinfo(np.int64).max).min(axis=1))
        down = np.minimum(least[1], np.where(near, up[:, None], np.iinfo(np.int64).max).min(axis=0))
        least = [up, down] if b else [np.minimum(up, down)] * 2
        if all(map(np.array_equal, before, least)):
            break
    yield {"ids": a["ids"], "links": near @ other["copies"], "least": least[0]}
    if b:
        yield {"ids": b["ids"], "links": a["copies"] @ near, "least": least[1]}


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is ``cosine`` or more.

    ``vectors`` has vec_id, embedding (an array of numbers) and label.  Returns one row
    per vector: vec_id, n_links (other vectors linked with it), component_id (the
    smallest vec_id reachable over links) and kept (that vector is this one).  All
    links found are real ones; one at the threshold is missed about once in a thousand.

    Vectors without label, of length zero, or with null or non-finite components are
    linked with nothing; vectors of different dimensions are not linked.  Repeated rows
    count as vectors of their own.  Rows without vec_id are left out, an empty table
    gives no rows, and other columns are not read.
    """
    ship_library(vectors.sparkSession)
    vector = F.col("embedding")
    space = F.concat(F.col("label").cast("string"), F.lit(":"), F.size(vector))  # what is compared
    vectors = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", space.alias("space"),
        F.concat_ws(":", space, F.xxhash64(vector), F.xxhash64(F.lit(1), vector)).alias("same"))

    def list_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.array([xxhash.xxh64_intdigest(s or "") for s in batch.column("space").to_pylist()],
                             np.uint64)
            for rows, unit in unit_vectors(batch.column("embedding")):
                names = mixed(buckets(unit).astype(np.uint64) ^ seeds[rows, None]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(rows)) for c in ("vec_id", "space", "same")),
                     pa.array(list(names), pa.list_(pa.int64()))], ["vec_id", "space", "same", "buckets"])

    # Equal vectors are one from here on.
    classes = materialize(
        vectors.where("space is not null").select("vec_id", "space", "same", "embedding")
        .mapInArrow(list_buckets, "vec_id long, space string, same string, buckets array<long>")
        .groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
                             F.first("buckets").alias("buckets")))
    listed = classes.select("same", F.explode("buckets").alias("bucket"))
    shared = listed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    meeting = (listed.join(shared, "bucket").groupBy("same")
               .agg(F.collect_list(F.struct("bucket", "size")).alias("places"))  # a few for each vector
               .join(classes.drop("buckets"), "same"))
    parts = F.ceil(F.col("at.size") / PART).cast("int")
    dealt = (vectors.join(meeting, ["same", "vec_id"])
             .select("space", "vec_id", "copies", "embedding", F.col("places.bucket").alias("buckets"),
                     F.explode("places").alias("at"), F.xxhash64("same").alias("deal"))
             .withColumn("part", F.pmod("deal", parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("space", F.col("at.bucket").alias("bucket"), F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j"), "part", "vec_id", "copies", "buckets", "embedding"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, bucket, i, j), tile in groupby(_members(batches), key=lambda m: m[:4]):
            tile = list(tile)
            parts = [_gathered([m for m in tile if m[4] == k]) for k in sorted({i, j})]
            if all(parts):
                for found in compare(*parts, bucket=bucket, cosine=cosine):
                    yield pa.RecordBatch.from_pydict(found)

    tile = ["space", "bucket", "i", "j"]
    found = materialize(dealt.repartition(*tile).sortWithinPartitions(*tile)
                        .mapInArrow(link, "ids long, links long, least long"))
    counts = found.groupBy(F.col("ids").alias("vec_id")).agg(F.sum("links").alias("links"))
    groups = connected(found.where("ids > least").select(F.col("ids").alias("a"), F.col("least").alias("b")))
    per_class = (classes.drop("buckets").join(counts, "vec_id", "left")
                 .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                 .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id", "same").join(per_class, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """space, bucket, i, j, part, vec_id, copies, buckets and unit vector of each row."""
    for batch in batches:
        units = [None] * batch.num_rows
        for rows, unit in unit_vectors(batch.column("embedding")):
            for row, x in zip(rows.tolist(), unit):
                units[row] = x
        yield from zip(*(c.to_pylist() for c in batch.columns[:-1]), units)


def _gathered(members: list[tuple]) -> dict:
    """The vectors of one part, each once, even if its row is repeated."""
    members = {(m[5], m[8].tobytes()): m for m in members}.values()
    if not members:
        return {}
    *_, ids, copies, held, units = zip(*members)
    return {"ids": np.array(ids), "copies": np.array(copies), "buckets": list(map(np.array, held)),
            "vectors": np.array(units)}
