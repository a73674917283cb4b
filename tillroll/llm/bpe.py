"""Byte-level BPE encoding with a segment tree over adjacent pairs, and decoding.

Every word is a row of a matrix of tree nodes.  A leaf holds the merge rank of
the pair that begins at its position, an inner node the smaller of its two
children, so the root names the lowest-ranked pair and, among equals, the
leftmost.  One merge changes at most three leaves and their ancestors.  All
words of a batch take their next merge together.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm import words

# How byte-level BPE cuts text into words before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_NONE = np.iinfo(np.int64).max
# Tree nodes that are worked on at once; bounds the memory of one batch of words.
_NODES = 1 << 21
# Words of more bytes are rare, so they are merged one by one.
_BATCHED = 256


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.first = np.array([vocab[c] for c in letters], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        self.merged_ids = self.merged.tolist()
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()
                         if all(c in byte_of for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.cut_special = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.word = regex.compile(WORD_PATTERN)
        self.word_ids = words.PieceCache(self._encode_words)
        self.piece_ids = words.PieceCache(self._encode_pieces)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or a value beyond all ranks."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.rank[at], _NONE)

    def merge(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        by_width: dict[int, list[int]] = {}
        for i, t in enumerate(texts):
            if t:
                by_width.setdefault(max(2, 1 << (len(t) - 1).bit_length()), []).append(i)
        for width, rows in by_width.items():
            if width > _BATCHED:
                for i in rows:
                    out[i] = self._merge_one(texts[i], width)
                continue
            step = max(1, _NODES // width)
            for k in range(0, len(rows), step):
                part = rows[k:k + step]
                for i, ids in zip(part, self._merge_rows([texts[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge_one(self, text: bytes, width: int) -> bytes:
        """The same merges on one long word: a few steps up the tree for each, in plain lists."""
        ids = self.first[np.frombuffer(text, np.uint8)].tolist()
        n, size, rank_of, merged = len(ids), self.size, self.rank_of, self.merged_ids
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [_NONE] * (2 * width)
        for i in range(n - 1):
            rank = rank_of.get(ids[i] * size + ids[i + 1])
            if rank is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(i: int) -> None:
            rank = rank_of.get(ids[i] * size + ids[after[i]]) if ids[i] >= 0 and after[i] < n else None
            node = width + i
            tree[node] = least = _NONE if rank is None else rank * width + i
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < least:
                    least = other
                if tree[node] == least:
                    return  # nothing changes further up
                tree[node] = least

        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            ids[at], ids[gone] = merged[rank], -1
            after[at] = following = after[gone]
            if following < n:
                before[following] = at
            update(gone)
            update(at)
            if before[at] >= 0:
                update(before[at])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _merge_rows(self, texts: list[bytes], width: int) -> Iterator[bytes]:
        n, cells = len(texts), width + 2
        lengths = np.fromiter(map(len, texts), np.int64, n)
        raw = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8)
        inside = np.arange(width) < lengths[:, None]
        # Cell 0 and the last cell are sentinels, so that neighbours always exist.
        ids = np.full((n, cells), -1, np.int64)
        ids[:, 1:-1] = np.where(inside, self.first[raw].reshape(n, width), -1)
        after = np.tile(np.minimum(np.arange(cells) + 1, cells - 1), (n, 1))
        before = np.tile(np.maximum(np.arange(cells) - 1, 0), (n, 1))
        tree = np.full((n, 2 * width), _NONE, np.int64)
        ranks = self._ranks(ids[:, 1:-1], ids[:, 2:])
        tree[:, width:] = np.where(ranks == _NONE, _NONE, ranks * width + np.arange(width))
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2],
                                             tree[:, level + 1:2 * level:2])
            level = half
        live = np.flatnonzero(tree[:, 1] != _NONE)
        while len(live):
            best = tree[live, 1]
            at = best % width + 1
            gone = after[live, at]
            following = after[live, gone]
            previous = before[live, at]
            ids[live, at] = merged = self.merged[best // width]
            ids[live, gone] = -1
            after[live, at] = following
            before[live, following] = at
            self._update(tree, live, gone, np.full(len(live), _NONE), width)
            self._update(tree, live, at, self._ranks(merged, ids[live, following]), width)
            inner = previous > 0
            rows, cell = live[inner], previous[inner]
            self._update(tree, rows, cell, self._ranks(ids[rows, cell], merged[inner]), width)
            live = live[tree[live, 1] != _NONE]
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        start = 0
        for end in ends.tolist():
            yield flat[start:end]
            start = end

    @staticmethod
    def _update(tree, rows, cell, ranks, width) -> None:
        """Set the leaf of one cell in each row and refresh its ancestors."""
        node = cell - 1 + width
        tree[rows, node] = np.where(ranks == _NONE, _NONE, ranks * width + cell - 1)
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def _encode_words(self, new: list[str]) -> list[bytes]:
        return self.merge([w.encode("utf-8") for w in new])

    def _encode_pieces(self, new: list[str]) -> list[bytes]:
        cut = [self.word.findall(p) for p in new]
        self.word_ids.forget_if_full()
        self.word_ids.learn(w for ws in cut for w in ws)
        look = self.word_ids.__getitem__
        return [b"".join(map(look, ws)) for ws in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts; the vocabulary's special strings become their own id."""
        parts = []
        for text in texts:
            spans = self.cut_special.split(text) if self.cut_special else [text]
            parts.append([s if s in self.special else words.space_led_pieces(s)
                          for s in spans if s])
        self.piece_ids.forget_if_full()
        self.piece_ids.learn(p for ps in parts for s in ps if isinstance(s, list) for p in s)
        look = self.piece_ids.__getitem__
        return [b"".join(b"".join(map(look, s)) if isinstance(s, list)
                         else self.special[s].to_bytes(4, "little") for s in ps)
                for ps in parts]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian ids; broken UTF-8 gives replacement characters."""
        found = map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(found).decode("utf-8", errors="replace")


def encode_documents(docs: DataFrame, tokenizer_json: str, keep_ids: bool = True) -> DataFrame:
    """Encode each whole text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256 (lower-case hex of
    the little-endian 32-bit ids and of the decoded UTF-8 text) and, with
    ``keep_ids``, the ids themselves as ``token_ids`` binary.

    A null text counts as empty: no ids and the digest of nothing.  Texts of any
    length are encoded whole.  Repeated rows give repeated results, an empty
    table an empty one, and columns other than doc_id and text are not read.
    """
    shared = words.to_workers(docs.sparkSession, tokenizer_json)
    digest = hashlib.sha256(tokenizer_json.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = words.once_per_worker("bpe" + digest, lambda: ByteBpe(shared.value))
        for rows, texts in words.text_batches(batches):
            ids = bpe.encode(texts)
            columns = {
                "doc_id": rows.column("doc_id"),
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [hashlib.sha256(bpe.decode(i).encode("utf-8")).hexdigest()
                                   for i in ids],
            }
            if keep_ids:
                columns["token_ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(
        run, schema + (", token_ids binary" if keep_ids else ""))
