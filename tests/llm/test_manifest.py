"""The manifest against hash trees built one digest at a time."""

import random
from hashlib import sha256

import pytest

from tillroll.llm.manifest import build_manifest, fold

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


def sha(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def top(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0]


def table(seed, sizes):
    """Documents of several sources; every fourth is received with another text."""
    rng = random.Random(seed)
    ids = rng.sample(range(10_000), sum(sizes))
    rows = []
    for name, size in zip([None, "b", "a", "é", "z"], sizes):
        for _ in range(size):
            text = rng.choice([None, "", "naïve\ntext", "plain"])
            rows.append((ids.pop(), name, rng.choice([None, "en"]), rng.choice([None, 7]), text,
                         "other" if rng.random() < 0.25 else text))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("levels", [1, 7])
@pytest.mark.parametrize("sizes", [(1, 1, 1, 1, 1), (0, 1), (4, 1, 30, 3, 11)])
def test_digests_and_proofs(spark, sizes, levels):
    rows = table(sum(sizes), sizes)
    found = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), "received", levels).collect()
    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(leaf(row, row[4]))
    subroots = {s: top(leaves) for s, leaves in by_source.items()}
    root = top([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    rows = {r[0]: r for r in rows}
    assert {r.doc_id for r in found} == set(rows) and len(found) == len(rows)
    for r in found:
        row = rows[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf(row, row[4]), subroots[row[1]], root)
        assert fold(r.leaf, r.proof) == root
        assert r.folded_root == fold(leaf(row, row[5]), r.proof)
        assert r.verified == (row[4] == row[5])


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "a", "en", 3, "one", "one"), (1, "a", "en", 3, "one", "one"), (None, "a", "en", 3, "two", "two"),
            (2**60 + 1, "a", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 tree", "2 place", "'x' digest", "'y' size")
    found = build_manifest(docs)
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 1, 1, 2**60 + 1]
    assert all(r.verified for r in found.collect())
    assert build_manifest(docs.where("false")).collect() == []
