"""Exact, near and passage duplicates against brute force."""

import hashlib
import random

import numpy as np

from tests.llm.texts import by_id, table, word_pool
from tillroll.llm.exact_duplicates import drop_duplicates, mark_duplicates
from tillroll.llm.near_duplicates import close_signatures, near_duplicates, signature
from tillroll.llm.repeated_passages import remove_repeats


def test_exact_groups_over_several_levels_of_blocks(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAbÉ", k=rng.choice([3, 16, 17, 40, 41]))) for _ in range(80)]
    texts += [t.swapcase().replace("é", "É") for t in texts[:30]] + ["x" * 40 + "y", "x" * 40 + "z"]

    def plain(t):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in t)

    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(plain(t), []).append(k)
    docs = table(spark, texts)
    found = by_id(mark_duplicates(docs, 8), "keep_id", "group_size", "kept", "text_sha256")
    assert found == {k: (max(groups[plain(t)]), len(groups[plain(t)]), k == max(groups[plain(t)]),
                         hashlib.sha256(plain(t).encode()).hexdigest())
                     for k, t in enumerate(texts)}
    assert {r.doc_id for r in drop_duplicates(docs, 8).collect()} == {max(g) for g in groups.values()}


def shingles(text, size):
    w = text.lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    pool, texts = word_pool(2, "abcdefg"), []
    for _ in range(25):
        base = rng.choices(pool, k=rng.choice([2, 30, 90, 300]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            texts.append(" ".join(copy))
    for size, percent in ((3, 85), (5, 80)):
        sets = [shingles(t, size) for t in texts]
        least = list(range(len(texts)))
        for _ in texts:
            for a in range(len(texts)):
                for b in range(a):
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        least[a] = least[b] = min(least[a], least[b])
        found = by_id(near_duplicates(table(spark, texts), size, percent),
                      "n_shingles", "component_id", "kept")
        assert found == {k: (len(s), least[k], least[k] == k) for k, s in enumerate(sets)}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    pool = word_pool(4, "abcdeé ")
    passages = [" ".join(rng.choices(pool, k=40)) for _ in range(10)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randint(0, 6)):
            p = rng.choice(passages)
            parts.append(rng.choice([p[rng.randint(0, 60):len(p) - rng.randint(0, 60)],
                                     "ab" * rng.randint(10, 200), "z" * rng.randint(90, 300),
                                     " ".join(rng.choices(pool, k=30))]))
        texts.append("|".join(parts))
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        expected[k] = len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept
    assert by_id(remove_repeats(table(spark, texts)), "n_bytes", "n_removed", "n_spans",
                 "kept_sha256", "kept") == expected


def test_signatures_keep_texts_with_common_boilerplate_apart():
    rng = np.random.default_rng(8)

    def group(n, common, own):
        """Sets that share ``common`` members and have ``own`` of their own."""
        shared = rng.integers(0, 2**63, common, np.uint64)
        return [np.r_[shared, rng.integers(0, 2**63, own, np.uint64)] for _ in range(n)]

    alike = group(40, 190, 10)  # overlap of 90 %
    sets = group(400, 100, 100) + alike  # a third in common
    symbols = np.array([signature(s) for s in sets])
    links = close_signatures(np.arange(len(sets)), symbols)
    assert {i for link in links for i in link} == set(range(400, 440))
