"""Scan texts for credentials with one automaton made of all rules.

The rules' regular expressions are read backwards and compiled together: subset
construction gives one deterministic automaton, minimisation merges its equal
states, and the result is a single transition array.  Running it once over a
text from the end marks every byte at which a match of some rule starts.  From
those marks each rule takes its leftmost matches that do not overlap.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from re import _constants as sre
from re import _parser as sre_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import words


class Rule(NamedTuple):
    """A kind of secret: its pattern (ASCII) and what a match needs to count."""

    kind: str
    pattern: str
    least: int = 1  # characters of the group below
    group: int = 0


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24}[0-9a-f]*"),
)
# Formats that providers publish for their keys and tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("map_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _Nfa:
    """States with free moves and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.on.append(None)
        return len(self.free) - 1

    def add(self, items, start: int, fold: bool) -> int:
        """Add a parsed pattern backwards after ``start``; returns its end state."""
        for op, arg in reversed(list(items)):
            if op is sre.SUBPATTERN:
                start = self.add(arg[3], start, fold or bool(arg[1] & re.IGNORECASE))
            elif op is sre.BRANCH:
                end = self.state()
                for branch in arg[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(branch, first, fold)].append(end)
                start = end
            elif op is sre.MAX_REPEAT:
                least, most, body = arg
                for _ in range(least):
                    start = self.add(body, start, fold)
                if most is sre.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.free[start] += [loop, end]
                    self.free[self.add(body, loop, fold)] += [loop, end]
                    start = end
                else:
                    ends = [start]
                    for _ in range(most - least):
                        ends.append(self.add(body, ends[-1], fold))
                    start = self.state()
                    for e in ends:
                        self.free[e].append(start)
            else:
                end = self.state()
                self.on[start] = (_bytes(op, arg, fold), end)
                start = end
            # A state has one move on bytes, so what follows gets a state of its own.
            after = self.state()
            self.free[start].append(after)
            start = after
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _bytes(op, arg, fold: bool) -> frozenset[int]:
    if op is sre.LITERAL:
        found = {arg}
    elif op is sre.IN:
        if any(kind not in (sre.LITERAL, sre.RANGE) for kind, _ in arg):
            raise ValueError("rules may use plain sets of characters only")
        found = {c for kind, x in arg
                 for c in ([x] if kind is sre.LITERAL else range(x[0], x[1] + 1))}
    else:
        raise ValueError(f"rules may not use {op}")
    if max(found) > 127:
        raise ValueError("rules may use ASCII characters only")
    if fold:
        found |= {ord(s) for c in found for s in (chr(c).lower(), chr(c).upper())}
    return frozenset(found)


class Automaton:
    """The transition array of all rules, to be run over bytes from the end.

    ``step[state + byte]`` is the next state; states are multiples of 256 and
    those from ``marking`` on mean that matches of ``rules_at[state]`` start here.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        nfa = _Nfa()
        start = nfa.state()
        accept = {}
        for k, rule in enumerate(rules):
            first = nfa.state()
            nfa.free[start].append(first)
            accept[nfa.add(sre_parser.parse(rule.pattern), first, False)] = k
        # Bytes that no rule tells apart share a column.
        columns: dict[tuple, list[int]] = {}
        sets = list({on[0] for on in nfa.on if on})
        for b in range(256):
            columns.setdefault(tuple(b in s for s in sets), []).append(b)
        groups = list(columns.values())
        begin = nfa.closure({start})
        number, todo, moves = {begin: 0}, [begin], []
        while todo:
            states = todo.pop(0)
            row = []
            for group in groups:
                to = nfa.closure({on[1] for s in states if (on := nfa.on[s]) and group[0] in on[0]}
                                 | {start})
                if to not in number:
                    number[to] = len(number)
                    todo.append(to)
                row.append(number[to])
            moves.append(row)
        marks = [frozenset(accept[s] for s in states if s in accept) for states in number]
        # Minimise: states stay together while their marks and moves agree.
        part = {m: i for i, m in enumerate(dict.fromkeys(marks))}
        of = [part[m] for m in marks]
        while True:
            keys = [(of[s], *(of[t] for t in moves[s])) for s in range(len(moves))]
            found = {key: i for i, key in enumerate(dict.fromkeys(keys))}
            if len(found) == len(set(of)):
                break
            of = [found[key] for key in keys]
        # The start comes first and the marking states last.
        order = sorted(set(of), key=lambda p: (bool(marks[of.index(p)]), p != of[0]))
        place = {p: i for i, p in enumerate(order)}
        self.step = [0] * (256 * len(order))
        self.rules_at = {}
        for p in order:
            s, at = of.index(p), 256 * place[p]
            for group, to in zip(groups, moves[s]):
                for b in group:
                    self.step[at + b] = 256 * place[of[to]]
            if marks[s]:
                self.rules_at[at] = sorted(marks[s])
        self.marking = min(self.rules_at, default=len(self.step))

    def starts(self, data: bytes) -> tuple[array, array]:
        """Positions from the end, and states, wherever some match starts: a few bytes for each."""
        step, marking, state, backs, states = self.step, self.marking, 0, array("Q"), array("L")
        for i, b in enumerate(reversed(data), 1):
            state = step[state + b]
            if state >= marking:
                backs.append(i)
                states.append(state)
        return backs, states


class Scanner:
    """Finds the spans of all rules in whole texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.exact = [re.compile(r.pattern.encode()) for r in rules]
        self.automaton = Automaton(rules)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in code points, sorted."""
        data = text.encode("utf-8", "replace")
        found, free = [], [0] * len(self.rules)
        for back, state in zip(*map(reversed, self.automaton.starts(data))):
            start = len(data) - back
            for k in self.automaton.rules_at[state]:
                if start >= free[k]:
                    match = self.exact[k].match(data, start)
                    free[k] = match.end()
                    if len(match[self.rules[k].group]) >= self.rules[k].least:
                        found.append((start, k, free[k]))
        if found and len(data) != len(text):
            before = np.cumsum([0, *((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]).tolist()
            found = [(before[a], k, before[b]) for a, k, b in found]
        return sorted(found)


def scan_secrets(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Credentials in every whole text.

    Returns doc_id, the number of spans of each basic kind (n_assign, n_access,
    n_hex), base_sha256 (lower-case hex digest of the basic spans) and ``spans``:
    kind:start:end of all spans by start and then kind, comma-joined, in code
    points with the end exclusive.

    A null text counts as empty: no spans.  Texts of any length are scanned
    whole.  Repeated rows give repeated results, an empty table an empty one, and
    columns other than doc_id and text are not read.
    """
    rules = BASE_RULES + tuple(more)
    shared = words.to_workers(docs.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = words.once_per_worker(f"secrets{shared.value}", lambda: Scanner(shared.value))
        for rows, texts in words.text_batches(batches):
            found = [scanner.spans(t) for t in texts]
            said = [[(k, f"{rules[k].kind}:{a}:{b}") for a, k, b in spans] for spans in found]
            base = [",".join(s for k, s in x if k < len(BASE_RULES)) for x in said]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                **{f"n_{rule.kind}": pa.array([sum(k == n for k, _ in x) for x in said], pa.int64())
                   for n, rule in enumerate(BASE_RULES)},
                "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base],
                "spans": [",".join(s for _, s in x) for x in said]})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
             "spans string")
