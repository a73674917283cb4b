"""A manifest that proves single documents of a corpus: hash trees under one root.

Each document is a leaf, the digest of its fields.  The leaves of a source, in
order of doc_id, are hashed in runs of three until one digest is left, and the
sources' digests in the same way until the root is left.  A document's proof is
the list of digests beside its own way to the root.

Trees are cut into superblocks of consecutive nodes.  One round of tasks reduces
each superblock to its top node, and the top nodes are the next round's nodes.  On
the way back, each superblock's nodes are cogrouped with the proof of its top
node, which the tasks extend inwards.  So no task ever holds more than one
superblock, whatever share of the documents a source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expr import join_null_safe
from tillroll.functions.ranking import global_positions
from tillroll.llm.tables import stored
from tillroll.session import ship_library

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
RUN = 3
BLOCK_LEVELS = 7  # levels that a task reduces: superblocks of 3 ** 7 nodes

_NODE = "tree long, place long, size long, digest string"
_PROVEN = "tree long, place long, subroot string, proof array<string>"


def leaf(fields: Sequence[str | Column]) -> Column:
    """Digest of a row: each field as its UTF-8 size, a colon and its value, or `-` if null."""
    def written(field):
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(size: int) -> int:
    """How often ``size`` nodes are hashed in runs until one is left."""
    levels = 0
    while size > 1:
        size, levels = -(-size // RUN), levels + 1
    return levels


def reduced(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes and all levels above them within a superblock."""
    rows = [digests]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest("".join(below[k:k + RUN])) for k in range(0, len(below), RUN)])
    return rows


def siblings(rows: list[list[str]], place: int) -> list[str]:
    """For each level, what stands before and after the node on the way up from ``place``."""
    beside = []
    for row in rows[:-1]:
        start = place - place % RUN
        beside += ["".join(row[start:place]), "".join(row[place + 1:start + RUN])]
        place //= RUN
    return beside


def fold(node: str, proof: Sequence[str]) -> str:
    """The root that a digest and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        node = digest(before + node + after)
    return node


def _block_rows(nodes: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, list[list[str]]]:
    nodes = nodes.sort_values("place")
    return nodes, reduced(nodes["digest"].tolist(), min(levels, levels_above(int(nodes["size"].iloc[0]))))


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN ** levels))


def _climb(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """The nodes of every round, from ``nodes`` to one node for each tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block, rows = _block_rows(block, levels)
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]],
                             "size": [-(-first["size"] // RUN ** levels)], "digest": rows[-1]})

    rounds = [nodes]
    while largest > 1:
        rounds.append(stored(_in_blocks(rounds[-1], levels).groupBy("tree", "block").applyInPandas(top, _NODE)))
        largest = -(-largest // RUN ** levels)
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Proofs of the nodes of the first round, given those of the last one's nodes."""
    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, rows = _block_rows(block, levels)
        outer = list(above["proof"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "subroot": above["subroot"].iloc[0],
                             "proof": [siblings(rows, k) + outer for k in range(len(block))]})

    for nodes in reversed(rounds[:-1]):
        tops = (_in_blocks(nodes, levels).groupBy("tree", "block")
                .cogroup(tops.withColumnRenamed("place", "block").groupBy("tree", "block"))
                .applyInPandas(extend, _PROVEN))
    return tops


def build_manifest(docs: DataFrame, received: str = "text", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each document's leaf, its proof, and whether the text that was received fits them.

    ``received`` names the column with the text to verify; ``text`` itself is what the
    manifest vouches for.  Returns one row per row of ``docs``: doc_id, leaf, subroot
    (of its source), root, proof (for each level the digests before and after),
    folded_root (what the received text leads to) and verified (that is the root).

    Nulls in any field are part of a leaf and differ from empty texts; documents
    without source form a source of their own, the first one.  Repeated rows are
    leaves of their own, and rows that share a doc_id are ordered by their leaves.
    An empty table gives no rows.  Columns other than the five fields and
    ``received`` are not read.
    """
    ship_library(docs.sparkSession)
    leaves = stored(docs.select(
        "doc_id", "source", leaf(FIELDS).alias("digest"),
        leaf([*FIELDS[:-1], received]).alias("found")))
    placed = global_positions(leaves, ["source", "doc_id", "digest"])
    trees = stored(global_positions(
        placed.groupBy("source").agg(F.min("position").alias("start"), F.count("*").alias("size")),
        ["source"], "tree"))
    n_trees, largest = trees.agg(F.count("*"), F.max("size")).first()
    nodes = join_null_safe(placed, trees, ["source"]).select(
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas has no missing integers
        "tree", (F.col("position") - F.col("start")).alias("place"), "size", "digest", "found")

    rounds = _climb(nodes, largest or 0, levels)
    forest = _climb(rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                      F.lit(n_trees).cast("long").alias("size"), "digest"),
                    n_trees, levels)
    root = forest[-1].select("digest").scalar()
    subroots = _descend(forest, forest[-1].select("tree", "place", F.col("digest").alias("subroot"),
                                                  F.array().cast("array<string>").alias("proof")), levels)
    tops = (subroots.select(F.col("place").alias("tree"), "proof")
            .join(rounds[-1].select("tree", F.col("digest").alias("subroot")), "tree")
            .select("tree", F.lit(0).cast("long").alias("place"), "subroot", "proof"))
    return _folded(nodes, rounds, tops, levels).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot",
        root.alias("root"), "proof", "folded_root",
        (F.col("folded_root") == root).alias("verified"))


def _folded(leaves: DataFrame, rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Extend the proofs to the leaves and fold what was found up to a root."""
    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, rows = _block_rows(block, levels)
        outer = list(above["proof"].iloc[0])
        proofs = [siblings(rows, k) + outer for k in range(len(block))]
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"],
                             "subroot": above["subroot"].iloc[0], "proof": proofs,
                             "folded_root": [fold(x, p) for x, p in zip(block["found"], proofs)]})

    tops = _descend(rounds[1:], tops, levels)
    return (_in_blocks(leaves, levels).groupBy("tree", "block")
            .cogroup(tops.withColumnRenamed("place", "block").groupBy("tree", "block"))
            .applyInPandas(finish, "doc_id string, leaf string, subroot string, proof array<string>, "
                                   "folded_root string"))
