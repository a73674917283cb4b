"""Repairs of conversations against a search through all edits; the turns are made up for the test."""

import random
from functools import cache
from hashlib import sha256

from tests.llm.texts import by_id
from tillroll.llm import conversations as C

SCHEMA = "conv_id int, turn int, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    """First fault of each (role, text)."""
    seen, found = set(), []
    for role, text in turns:
        end = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else
                     "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least cost, then least edits, then the repaired turns, from all ways to edit."""
    wrong = faults(turns)

    @cache
    def search(at, last, inserted):
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        other = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[other]

        def go(cost, letter, turn, *to):
            for rest in filter(None, [search(*to)]):
                found.append((cost + rest[0], letter + rest[1], (turn, *rest[2]) if turn else rest[2]))

        if inserted < 2:
            go(2, "I", (name, ""), at, other, inserted + 1)
        if at < len(turns):
            role, text = turns[at]
            go(3, "D", None, at + 1, last, 0)
            if wrong[at] in (None, "truncated"):
                late = wrong[at] == "truncated"
                go(2 + late, "R", (name, text), at + 1, other, 0)
                if role and role[0] in FOLLOWS[last]:
                    go(late, "K", (role, text), at + 1, role[0], 0)
        return min(found) if found else None

    return search(0, "", 0)


def made_up(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        yield [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
                rng.choice(["Yes.", "No!", "Why?", "well", "so \n", "", None, " \t", *"abcdefgh"]))
               for _ in range(rng.randint(0, 9))]


def test_edits_and_repaired_turns(spark):
    conversations = dict(enumerate(made_up(1, 400)))
    rows = [(i, k, *turn) for i, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = C.audit_conversations(turns)
    found = {r.conv_id: r for r in audits.collect()}
    repaired = C.repair_conversations(turns, audits)
    left = {}
    for r in sorted(repaired.collect()):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = by_id(C.conversation_digests(repaired).withColumnRenamed("conv_id", "doc_id"), "repaired_sha256")
    assert set(found) == {i for i, t in conversations.items() if t}
    for i, row in found.items():
        cost, edits, expected = cheapest(conversations[i])
        assert (row.cost, row.audit, tuple(left.get(i, ()))) == (cost, edits, expected)
        wrong = faults(conversations[i])
        assert [row.blank, row.duplicate, row.truncated] == [
            wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        roles = ["".join(r[:1] if r else "?" for r, _ in conversations[i][k:k + 2])
                 for k in range(len(conversations[i]) - 1)]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in roles)
        if expected:
            assert digests[i] == sha256("\n".join(f"{r}:{t}" for r, t in expected).encode()).hexdigest()
    assert set(digests) == set(left)


def test_a_long_conversation_crosses_batches(spark):
    n = 25_001
    turns = spark.range(n).selectExpr("1 conv_id", "cast(id * 2 as int) turn", "concat(id, ' is it.') text",
                                      "if(id % 2 = 0, 'user', 'assistant') role", "'x' same", "0 code")
    row = C.audit_conversations(turns).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (n - 1, 0, 2, "K" * n + "I")
    assert C.repair_conversations(turns, C.audit_conversations(turns)).count() == n + 1


def test_odd_turns_and_no_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."), (1, 9, "user", "Go."),
            (None, 1, "user", "Lost."), (2, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit)
             for r in C.audit_conversations(turns).collect()}
    assert found == {1: (3, 0, 1, 1, 5, "KKDKI"), 2: (0, 1, 0, 0, 3, "D")}
    none = turns.where("false")
    assert C.repair_conversations(none, C.audit_conversations(none)).collect() == []
