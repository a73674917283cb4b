"""Token ids of a corpus as raw binary shards with constant-time access by document.

A shard is one file::

    ids of all its documents, 2 or 4 bytes each, in ascending doc_id order
    doc_ids       int64  per document, in the same order
    offsets       int64  per document and one more: first id of each
    ordinals      uint32 per key: position of the key's first document
    fingerprints  uint32 per key
    levels        bits of the minimal perfect hash, with running counts
    trailer       counts and sizes of the parts above

The hash maps each distinct doc_id of the shard to its own slot among exactly as
many slots.  The slot's fingerprint turns most foreign keys away, the stored
doc_id the rest.  Shards are written by tasks; the table of shards lists only
those of tasks that finished, so a file left by a lost executor is never read.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import words
from tillroll.llm.word_tokens import WordTokens
from tillroll.session import shuffle_partitions

_TRAILER = 8  # bytes that hold the length of the JSON description before them
_BYTES = 4_000_000  # of text that a task encodes at once
_PIECES = 600_000  # distinct pieces of text that a worker remembers (about 120 MB)
_SHARDS = "file string, first_doc_id long, n_documents long, n_tokens long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of int64 keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1, in levels of bits.

    At each level a key that has a bit to itself is placed; the others go on to
    the next.  The slot of a key is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # of 0 and 1
        sizes = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.before = [np.cumsum(x, dtype=np.int64) - x + s for x, s in zip(levels, sizes)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct."""
        levels = []
        while len(keys):
            at = (mixed(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            levels.append(alone.astype(np.uint8))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a foreign key gets any slot, or -1."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            found = bits[at] == 1
            out[open_[found]] = before[at[found]]
            open_ = open_[~found]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that the hash levels do not use."""
    return (mixed(keys, 1_000) >> np.uint64(32)).astype(np.uint32)


def write_index(out: io.IOBase, doc_ids: np.ndarray, offsets: np.ndarray, width: int) -> None:
    """Append the index to a file that already holds the ids."""
    keys, first = np.unique(doc_ids, return_index=True)
    hashed = PerfectHash.build(keys)
    slots = hashed.slots(keys)
    ordinals, marks = np.empty(len(keys), np.uint32), np.empty(len(keys), np.uint32)
    ordinals[slots], marks[slots] = first, fingerprints(keys)
    for part in (doc_ids.astype("<i8"), offsets.astype("<i8"), ordinals, marks,
                 *(np.packbits(x) for x in hashed.levels)):
        out.write(part.tobytes())
    trailer = json.dumps({"width": width, "documents": len(doc_ids), "keys": len(keys),
                          "levels": [len(x) for x in hashed.levels],
                          "payload": int(offsets[-1]) * width}).encode()
    out.write(trailer + len(trailer).to_bytes(_TRAILER, "little"))


class TokenShard:
    """Reads one shard: its index whole, ids only where they are asked for."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self._at(size - _TRAILER, _TRAILER), "little")
        about = json.loads(self._at(size - _TRAILER - length, length))
        n, keys, self.width = about["documents"], about["keys"], about["width"]
        index = self._at(about["payload"], size - _TRAILER - length - about["payload"])
        at = 0

        def take(dtype: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(index, dtype, count, at)
            at += part.nbytes
            return part

        self.doc_ids, self.offsets = take("<i8", n), take("<i8", n + 1)
        self.ordinals, self.marks = take("<u4", keys), take("<u4", keys)
        self.hashed = PerfectHash([np.unpackbits(take("u1", (x + 7) // 8), count=x)
                                   for x in about["levels"]])

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position in the shard of each key's first document, -1 where there is none."""
        slots = self.hashed.slots(keys)
        near = slots >= 0
        near[near] = self.marks[slots[near]] == fingerprints(keys[near])
        out = np.full(len(keys), -1, np.int64)
        out[near] = self.ordinals[slots[near]]
        out[near] = np.where(self.doc_ids[out[near]] == keys[near], out[near], -1)
        return out

    def ids(self, position: int) -> np.ndarray:
        """Ids of the document at a position, as unsigned 32-bit integers."""
        start, end = self.offsets[position:position + 2].tolist()
        raw = self._at(start * self.width, (end - start) * self.width)
        return np.frombuffer(raw, f"<u{self.width}").astype("<u4")


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI (local, HDFS, S3, GCS) and the path in it."""
    if uri.startswith("file:/"):
        uri = "file:///" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``_BYTES`` of text; a longer text is a part of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + _BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encode_texts(texts: pa.Array, pieces: words.PieceCache, end: bytes, width: int) -> tuple[bytes, np.ndarray]:
    """Ids of all texts in a row, each closed by ``end``, and the number of ids of each text.

    Texts are cut at blanks and line feeds.  Arrow numbers the pieces, each distinct one is
    looked up once, and its ids are copied to all its places together.
    """
    cut = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    numbered = cut.flatten().dictionary_encode()
    distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
    pieces.forget_if_full()
    pieces.learn(distinct)
    ids = [*map(pieces.__getitem__, distinct), end]
    ends = np.cumsum(pc.list_value_length(cut).to_numpy())
    order = np.insert(numbered.indices.to_numpy(), ends, len(distinct))
    lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // width
    count = lengths[order]
    upto = np.cumsum(count)
    shift = (np.cumsum(lengths) - lengths)[order] - upto + count  # from a place to that of its id
    kind = np.int32 if len(shift) and upto[-1] < 1 << 31 else np.int64
    places = np.repeat(shift.astype(kind), count)
    places += np.arange(len(places), dtype=kind)
    last = upto[ends + np.arange(len(ends))]
    return np.frombuffer(b"".join(ids), f"<u{width}").take(places).tobytes(), np.diff(last, prepend=0)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str,
                      end_id: int = 1) -> DataFrame:
    """Encode every whole text and write its ids, closed by ``end_id``, to shards.

    ``folder`` is a URI that all executors reach.  Returns the table of shards in
    it: file, first_doc_id, n_documents, n_tokens.  The number of shards follows
    ``spark.sql.shuffle.partitions``.

    A null or empty text has the end id alone.  Repeated doc_ids are all
    written, next to one another; access by key finds the first of them.  Rows
    without doc_id cannot be addressed and are left out.  An empty table gives
    no shards.  Columns other than doc_id and text are not read.
    """
    spark = docs.sparkSession
    shared = words.to_workers(spark, tokenizer_json)
    digest = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id) < 1 << 16 else 4

    def make() -> words.PieceCache:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; threads cost memory
        return words.PieceCache(WordTokens(shared.value, width), limit=_PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = words.once_per_worker(f"files{width}{digest}", make)
        end, out, doc_ids, sizes = end_id.to_bytes(width, "little"), None, [], []
        for rows in _bounded(batches):
            if out is None:
                store, path = open_store(folder)
                store.create_dir(path, recursive=True)
                name = f"shard-{uuid.uuid4().hex}.tokens"
                out = store.open_output_stream(f"{path}/{name}")
            ids, counts = encode_texts(rows.column("text"), pieces, end, width)
            out.write(ids)
            sizes.append(counts)
            doc_ids.append(rows.column("doc_id").to_numpy())
        if out is not None:
            keys, offsets = np.concatenate(doc_ids), np.cumsum(np.concatenate([[0], *sizes]))
            write_index(out, keys, offsets, width)
            out.close()
            yield pa.RecordBatch.from_pydict({
                "file": [f"{folder}/{name}"], "first_doc_id": [int(keys[0])],
                "n_documents": [len(keys)], "n_tokens": [int(offsets[-1])]})

    shards = (docs.select("doc_id", "text").where("doc_id is not null")
              .repartitionByRange(shuffle_partitions(spark), "doc_id")
              .sortWithinPartitions("doc_id").mapInArrow(run, _SHARDS))
    table = f"{folder}/shards.parquet"
    shards.write.parquet(table)
    return spark.read.schema(_SHARDS).parquet(table)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read each document's ids back through the index of its shard.

    Returns doc_id, start (ids of all documents before it in ascending doc_id
    order), n_tokens and ids_crc32 (unsigned, over little-endian 32-bit ids).
    Documents that repeat a doc_id follow the first one found by key.
    """
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
                           .alias("start"))  # one row per shard, so one task can sum them

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["file"])
                found = shard.find(shard.doc_ids)
                copy = np.arange(len(found)) - np.searchsorted(shard.doc_ids, shard.doc_ids)
                at = found + copy
                for k in range(0, len(at), 5_000):
                    part = at[k:k + 5_000]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": shard.doc_ids[part],
                        "start": shard.offsets[part] + row["start"],
                        "n_tokens": shard.offsets[part + 1] - shard.offsets[part],
                        "ids_crc32": pa.array([zlib.crc32(shard.ids(i)) for i in part.tolist()],
                                              pa.int64())})

    n = shuffle_partitions(shards.sparkSession)
    return placed.repartition(n, "file").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
