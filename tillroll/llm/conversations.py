"""Cheapest repair of the roles in a conversation, in blocks of turns (Four Russians).

A conversation is sound if it is empty or an optional system turn is followed by
user and assistant turns in alternation, ending with the assistant.  Turns may be
kept, deleted or given the other role, and empty ones inserted.  For each of four
states (nothing yet, after system, after user, after assistant) the cheapest way to
finish from a place on is a number; these four, less the smallest, take few different
values.  What any block of four turns does to each of them is worked out beforehand,
so a conversation is solved from its end to its start with one lookup a block.  The
edits are then read off from the start, block by block, the first letter of the
alphabet wherever several are cheapest.

Repairing takes two passes over the turns in their order.  The first sees one byte
of each turn and gives the edits, the second applies them to the texts as they
stream by; neither holds the texts of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_library, shuffle_partitions

BLANKS = " \t\n\x0b\x0c\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # states; the last three also name roles
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3  # faults
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2  # costs
UNFINISHED = 1  # added for a truncated turn that stays
_NEVER = 99

# Where an inserted or rewritten turn leads from each state.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {(NOTHING, SYSTEM), (NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

BLOCK = 4
# Symbols: a turn that must go; each role (0 for others), whole or truncated; and none at all.
GONE, ABSENT, SYMBOLS = 8, 9, 10
_SYMBOL_OF = bytes(GONE if code % 4 in (BLANK, DUPLICATE) else 2 * (code // 4) + (code % 4 == TRUNCATED)
                   for code in range(16)) + bytes(240)
_INITIAL_OF = bytes(b"?sua"[code // 4] for code in range(16)) + bytes(240)
_FAULT_OF = bytes(code % 4 for code in range(16)) + bytes(240)


def _choices(symbol: int, state: int, ahead: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost to the end, letter and next state of each edit of a turn."""
    found = [(DELETE + ahead[state], "D", state)]
    if symbol != GONE:
        role, late = symbol // 2, UNFINISHED * (symbol % 2)
        if (state, role) in _LEGAL:
            found.append((KEEP + late + ahead[role], "K", role))
        found.append((REROLE + late + ahead[_NEXT[state]], "R", _NEXT[state]))
    return found


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, _NEVER, _NEVER, 0])


def before(symbol: int, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state in front of a turn, given those behind it."""
    if symbol == ABSENT:
        return ahead
    return _with_inserts([min(_choices(symbol, s, ahead))[0] for s in range(4)])


class BlockTables:
    """What each block of turns does to each normalised cost vector."""

    def __init__(self):
        self.vectors, number, one, rise = [END], {END: 0}, [], []
        for vector in self.vectors:  # grows until no new vector turns up
            for symbol in range(SYMBOLS):
                costs = before(symbol, vector)
                least = min(costs)
                reached = tuple(c - least for c in costs)
                if reached not in number:
                    number[reached] = len(self.vectors)
                    self.vectors.append(reached)
                one.append(number[reached])
                rise.append(least)
        one, rise = (np.array(x).reshape(-1, SYMBOLS) for x in (one, rise))
        reach, cost = one, rise
        for _ in range(BLOCK - 1):  # a turn more in front
            cost = (cost[:, None, :] + rise[reach].transpose(0, 2, 1)).reshape(len(one), -1)
            reach = one[reach].transpose(0, 2, 1).reshape(len(one), -1)
        self.reach, self.cost = reach.tolist(), cost.tolist()

    @lru_cache(maxsize=100_000)
    def trace(self, vector: int, block: int, state: int) -> tuple[str, int]:
        """Edits of a block that is followed by ``vector``, and the state they lead to."""
        symbols = [block // SYMBOLS ** k % SYMBOLS for k in reversed(range(BLOCK))]
        ahead = [self.vectors[vector]]
        for symbol in reversed(symbols):
            ahead.append(before(symbol, ahead[-1]))
        letters = []
        for symbol in symbols:
            here, behind = ahead.pop(), ahead[-1]
            while symbol != ABSENT:
                options = _choices(symbol, state, behind) + [(INSERT + here[_NEXT[state]], "I", _NEXT[state])]
                letter, state = min(o[1:] for o in options if o[0] == here[state])
                letters.append(letter)
                if letter != "I":
                    break
        return "".join(letters), state

    def solve(self, symbols: bytes) -> tuple[int, str]:
        """Cost of the cheapest repair and its edits, least in the order of the alphabet."""
        symbols += bytes([ABSENT]) * (-len(symbols) % BLOCK)
        places = np.array([SYMBOLS ** k for k in reversed(range(BLOCK))])
        blocks = (np.frombuffer(symbols, np.uint8).reshape(-1, BLOCK) @ places).tolist()
        vector, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            cost += self.cost[vector][block]
            vector = self.reach[vector][block]
        cost += self.vectors[vector][NOTHING]
        state, edits = NOTHING, []
        for block in blocks:
            letters, state = self.trace(behind.pop(), block, state)
            edits.append(letters)
        return cost, "".join(edits) + "I" * (END[state] // INSERT)


@cache
def tables() -> BlockTables:
    return BlockTables()


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with ``same``, equal for equal roles and texts, which also orders equal numbers."""
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("same"))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int]]:
    """conv_id, codes of its turns and count of missing turn numbers, from sorted rows."""
    held, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_pylist()
        turn = batch.column("turn")
        known = turn.is_valid().to_numpy(zero_copy_only=False)
        number = turn.fill_null(0).to_numpy()
        codes = batch.column("code").to_numpy().astype(np.uint8)
        starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        gaps = np.where(known[1:] & known[:-1], np.maximum(np.diff(number) - 1, 0), 0)
        for start, end in zip(starts, starts[1:]):
            gap = int(gaps[start:end - 1].sum())
            if held and held[0] == ids[start]:
                if last[1] and known[0]:
                    gap += max(int(number[0]) - last[0] - 1, 0)
                held[1].append(codes[start:end].tobytes())
                held[2] += gap
            else:
                if held:
                    yield held[0], b"".join(held[1]), held[2]
                held = [ids[start], [codes[start:end].tobytes()], gap]
        last = int(number[-1]), bool(known[-1])
    if held:
        yield held[0], b"".join(held[1]), held[2]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it at the least cost.

    ``turns`` has conv_id, turn, role and text.  Returns one row per conversation:
    conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated (turns by their first fault); illegal (neighbours whose
    roles do not follow each other); cost; and audit, the letters of the edits in
    order: Keep, Rerole, Delete and Insert.

    A turn is blank without any character but ASCII white space, a duplicate if its
    role and text occurred before in the conversation, and truncated if its last
    character that is no white space is none of ``.!?``.  Roles go by their first
    letter.  Null texts are blank, a null role is none of the known ones, and turns
    without number come first.  Rows without conv_id are left out, an empty table gives
    no rows, and other columns are not read.
    """
    spark = turns.sparkSession
    ship_library(spark)
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    again = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("turn")) > 1
    fault = (F.when(F.col("end") == "", BLANK).when(again, DUPLICATE)
             .when(~F.col("end").isin(*".!?"), TRUNCATED).otherwise(0))
    marked = (_ordered(turns).select("conv_id", "turn", "same", role.alias("role"),
                                     F.right(end, F.lit(1)).alias("end"))
              .repartition(shuffle_partitions(spark), "conv_id")
              .select("conv_id", "turn", "same", (4 * F.col("role") + fault).cast("int").alias("code"))
              .sortWithinPartitions("conv_id", "turn", "same", F.col("code") % 4 == DUPLICATE)
              .select("conv_id", "turn", "code"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _conversations(batches)
        while rows := list(islice(found, 5_000)):
            yield pa.RecordBatch.from_pylist([_report(*row) for row in rows])

    return marked.mapInArrow(
        audit, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string").withColumn("conv_id", F.col("conv_id").cast(_id_type(turns)))


def _report(conv_id: str, codes: bytes, gaps: int) -> dict:
    faults, roles = codes.translate(_FAULT_OF), codes.translate(_INITIAL_OF)
    legal = sum(map(roles.count, (b"su", b"ua", b"au")))
    cost, edits = tables().solve(codes.translate(_SYMBOL_OF))
    return {"conv_id": conv_id, "gaps": gaps, "blank": faults.count(BLANK),
            "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": len(codes) - 1 - legal, "cost": cost, "audit": edits}


def _id_type(turns: DataFrame):
    return turns.schema["conv_id"].dataType


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left after the edits in ``audits``: conv_id, place, role and text.

    ``place`` counts from 0.  Conversations of which nothing is left have no rows.  A
    conversation's rows follow one another within one partition.
    """
    edits = audits.select(F.col("conv_id").cast("string").alias("conv_id"), F.lit(0).alias("kind"),
                          F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("same"),
                          F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = (edits.unionByName(_ordered(turns).withColumn("kind", F.lit(1)))
            .repartition(shuffle_partitions(turns.sparkSession), "conv_id")
            .sortWithinPartitions("conv_id", "kind", "turn", "same").select("conv_id", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = (turn for conv_id, group in groupby(lines, key=lambda r: r[0])
                 for turn in _repaired(conv_id, group))
        while part := list(islice(found, 2_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part), (pa.string(), pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "place", "role", "text"])

    return rows.mapInArrow(repair, "conv_id string, place long, role string, text string").withColumn(
        "conv_id", F.col("conv_id").cast(_id_type(turns)))


def _repaired(conv_id: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the edits, which come as the first row, to the turns as they follow."""
    state, place = NOTHING, 0
    for letter in next(rows)[2]:
        role, text = (None, "") if letter == "I" else next(rows)[1:]
        if letter == "D":
            continue
        if letter == "K":
            state = "?sua".index(role[0])
        else:
            state = _NEXT[state]
            role = _ROLES[state]
        yield conv_id, place, role, text
        place += 1


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text`` lines: conv_id, repaired_sha256.

    Takes what ``repair_conversations`` returns, in its order.  A digest is one chain
    over the whole conversation, so one task computes it, from texts as they stream by.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = ((conv_id, _digest(group)) for conv_id, group in groupby(lines, key=lambda r: r[0]))
        while part := list(islice(found, 5_000)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*part))], ["conv_id", "repaired_sha256"])

    return repaired.select(F.col("conv_id").cast("string").alias("conv_id"), "role", "text").mapInArrow(
        run, "conv_id string, repaired_sha256 string").withColumn(
        "conv_id", F.col("conv_id").cast(_id_type(repaired)))


def _digest(turns: Iterator[tuple]) -> str:
    found = hashlib.sha256()
    for place, (_, role, text) in enumerate(turns):
        found.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
    return found.hexdigest()
