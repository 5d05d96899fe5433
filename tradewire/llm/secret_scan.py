"""Secrets in texts, found by one deterministic automaton for all rules.

A rule is a regular expression in three parts: an opening, a lead and the value.
Subset construction turns the openings of all rules into a single automaton,
minimisation merges equal states, and the result is one flat transition array
that reads every byte once. Where it completes an opening, the rule's own
automata find the start of that opening and the end of the whole match; they read
only the match.

A rule reports its leftmost matches without overlap, each as long as possible, and
drops those whose value is too short. No opening may start within another opening
of the same rule.

Defined cases: null is empty; empty texts have no secrets; texts of any length are
read whole; positions count characters, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    kind: str
    opening: str
    lead: str
    value: str
    least: int = 0  # characters that the value must have
    ignore_case: bool = False


BASE_RULES = (
    Rule("assign", r"(password|passwd|secret|token|api_?key)", r"""["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12, True),
    Rule("access", r"AKIA", "", r"[A-Z0-9]+", 14),
    Rule("hex", r"[0-9a-f]" * 16, "", r"[0-9a-f]*"),
)
#: Further kinds of credentials, by the prefixes that their issuers document.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN\x20", r"[A-Z\x20]*", r"PRIVATE\x20KEY-----"),
    Rule("web_token", r"eyJ", "", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 37),
    Rule("code_host", r"gh[pousr]_", "", r"[A-Za-z0-9]+", 36),
    Rule("chat_app", r"xox[abprs]-", "", r"[A-Za-z0-9-]+", 15),
)
RULES = BASE_RULES + MORE_RULES


class _Nfa:
    """Nondeterministic automaton over bytes, built from a parsed expression."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, node: tuple, start: int, reverse: bool) -> int:
        """Adds ``node`` behind ``start``; returns the state where it ends."""
        kind, *parts = node
        if kind == "bytes":
            end = self.state()
            self.moves[start].append((parts[0], end))
            return end
        if kind == "all":
            for part in reversed(parts[0]) if reverse else parts[0]:
                start = self.add(part, start, reverse)
            return start
        if kind == "any":
            end = self.state()
            for part in parts[0]:
                self.free[self.add(part, start, reverse)].append(end)
            return end
        item, least, repeat = parts
        first = self.state()
        self.free[start].append(first)
        last = self.add(item, first, reverse)
        end = self.state()
        self.free[last].append(end)
        if least == 0:
            self.free[first].append(end)
        if repeat:
            self.free[last].append(first)
        return end

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _parse(pattern: str, ignore_case: bool) -> tuple:
    """Syntax tree of an expression of literals, escapes, classes, groups, ``|`` and ``? * +``."""
    tokens = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|.", pattern)[::-1]

    def byte_set(token: str) -> frozenset[int]:
        one = re.compile(token if len(token) > 1 else re.escape(token), re.I * ignore_case | re.A)
        return frozenset(b for b in range(128) if one.fullmatch(chr(b)))

    def either() -> tuple:
        branches = [[]]
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                branches.append([])
                continue
            if token == "(":
                item = either()
                tokens.pop()
            else:
                item = ("bytes", byte_set(token))
            if tokens and tokens[-1] in ("?", "*", "+"):
                sign = tokens.pop()
                item = ("repeat", item, int(sign == "+"), sign != "?")
            branches[-1].append(item)
        return ("any", [("all", b) for b in branches]) if len(branches) > 1 else ("all", branches[0])

    return either()


@dataclass(frozen=True)
class Automaton:
    """``table[state + byte]`` is the next state, a multiple of 256; 0 is the start.

    States from ``accepting`` on end a match; ``kinds[state]`` has the rules as bits.
    A state below 0 is dead: nothing can match any more.
    """

    table: list[int]
    accepting: int
    kinds: dict[int, int]


def compile_patterns(patterns: Iterable[tuple[str, bool]], anywhere: bool = False, reverse: bool = False) -> Automaton:
    """Minimal automaton of all (expression, ignore case), for matches at the start of the text or ``anywhere``."""
    nfa = _Nfa()
    start = nfa.state()
    if anywhere:
        nfa.moves[start].append((frozenset(range(256)), start))
    ends = {}
    for bit, (pattern, ignore_case) in enumerate(patterns):
        begin = nfa.state()
        nfa.free[start].append(begin)
        ends[nfa.add(_parse(pattern, ignore_case), begin, reverse)] = 1 << bit

    # Bytes that no expression tells apart move alike; one of each class is enough.
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    signatures: dict[tuple, int] = {}
    classes = [signatures.setdefault(tuple(b in s for s in sets), len(signatures)) for b in range(256)]
    sample = [classes.index(c) for c in range(len(signatures))]

    numbers = {nfa.closure([start]): 0}
    order = list(numbers)
    moves: list[list[int]] = []
    for states in order:
        row = []
        for b in sample:
            reached = nfa.closure({t for s in states for chars, t in nfa.moves[s] if b in chars})
            if reached not in numbers:
                numbers[reached] = len(order)
                order.append(reached)
            row.append(numbers[reached])
        moves.append(row)
    accepts = [sum(ends[s] for s in states if s in ends) for states in order]
    return _flatten(*_minimise(moves, accepts, numbers.get(frozenset())), classes)


def _minimise(moves: list[list[int]], accepts: list[int], dead: int | None) -> tuple[list[list[int]], list[int], int | None]:
    """Merges states that accept alike and move to merged states alike."""
    block, count = accepts, 0
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *(block[t] for t in row)), len(names)) for s, row in enumerate(moves)]
        if len(names) == count:
            break
        count = len(names)
    first = [block.index(b) for b in range(count)]
    return ([[block[t] for t in moves[s]] for s in first], [accepts[s] for s in first],
            None if dead is None else block[dead])


def _flatten(moves: list[list[int]], accepts: list[int], dead: int | None, classes: list[int]) -> Automaton:
    """Numbers the start 0, then the other states, then the accepting ones."""
    order = sorted((s for s in range(len(moves)) if s != dead), key=lambda s: (s != 0, accepts[s] > 0))
    place = {s: i * 256 for i, s in enumerate(order)}
    table = [place.get(moves[s][c], -1) for s in order for c in classes]
    kinds = {place[s]: accepts[s] for s in order if accepts[s]}
    return Automaton(table, min(kinds), kinds)


@lru_cache(maxsize=4)
def _automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[tuple[Automaton, Automaton, Automaton]]]:
    """The automaton of all openings, and for each rule those of its reversed opening, its match and its beginning."""
    def one(rule: Rule, *parts: str, reverse: bool = False) -> Automaton:
        return compile_patterns([("".join(parts), rule.ignore_case)], reverse=reverse)

    return (compile_patterns([(r.opening, r.ignore_case) for r in rules], anywhere=True),
            [(one(r, r.opening, reverse=True), one(r, r.opening, r.lead, r.value), one(r, r.opening, r.lead)) for r in rules])


def _last_accepted(automaton: Automaton, data: Iterable[int]) -> int:
    """Length of the longest match from the start of ``data``."""
    table, accepting, state, longest = automaton.table, automaton.accepting, 0, 0
    for length, byte in enumerate(data, 1):
        state = table[state + byte]
        if state < 0:
            break
        if state >= accepting:
            longest = length
    return longest


def find_matches(data: bytes, rules: tuple[Rule, ...] = RULES) -> Iterator[tuple[int, int, int]]:
    """(start, rule number, end) in bytes of every match with a value that is long enough."""
    openings, single = _automata(rules)
    table, accepting = openings.table, openings.accepting
    done = [0] * len(rules)  # where the last match of each rule ends
    view = memoryview(data)
    state = 0
    for at, byte in enumerate(data):
        state = table[state + byte]
        if state >= accepting:
            for rule in range(len(rules)):
                if openings.kinds[state] >> rule & 1 and at >= done[rule]:
                    backward, whole, beginning = single[rule]
                    start = at + 1 - _last_accepted(backward, view[done[rule]:at + 1][::-1])
                    length = _last_accepted(whole, view[start:]) if start <= at else 0
                    if length:
                        done[rule] = start + length
                        if length - _last_accepted(beginning, view[start:done[rule]]) >= rules[rule].least:
                            yield start, rule, done[rule]


def secrets_in(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start, then in the order of the rules."""
    data = text.encode("utf-8", "surrogatepass")
    found = sorted(find_matches(data, rules))
    if len(data) == len(text):
        return [(rules[rule].kind, start, end) for start, rule, end in found]
    points, at, before = {}, 0, 0  # characters before each place, each byte decoded once
    for place in sorted({place for start, _, end in found for place in (start, end)}):
        before += len(data[at:place].decode("utf-8", "surrogatepass"))
        points[place], at = before, place
    return [(rules[rule].kind, points[start], points[end]) for start, rule, end in found]


def _scan(rules: tuple[Rule, ...]):
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(t or "", rules)] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(scan, "array<struct<kind:string,start:long,end:long>>")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of every secret in the text."""
    return docs.withColumn("secrets", _scan(rules)("text"))


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by base kind, a digest of the base spans, all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    base = [r.kind for r in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(_joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))
