"""Find secrets in texts with one automaton that holds all rules and reads every byte once.

Rules are regular expressions over UTF-8 bytes. They are turned round, joined, made
deterministic by subset construction and minimised into one transition table. Reading a text
from its end, the table marks each place where a match of any rule starts. From the first
such place on, a small table of that rule alone gives the longest match; the search for the
next one goes on behind it. So matches are the leftmost ones and don't overlap within a rule.

Tables are built once, in the planning process, and sent to the tasks (about 1 MB).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTS, DEAD = 256, 257  # places in a row behind those of the 256 bytes
SPANS = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match of ``pattern`` counts if ``whole`` matches all of it too.

    Matches that don't count still take up their place in the text. Patterns know literals,
    classes of characters, groups, ``|``, greedy repeats and ``(?i:...)``; the longest match is taken.
    """

    kind: str
    pattern: str
    whole: str | None = None


_ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]"
RULES = (
    Rule("assign", _ASSIGN + "+", _ASSIGN + "{12,}"),  # a name for a secret with its value
    Rule("access", "AKIA[A-Z0-9]{14,}"),  # a cloud access key
    Rule("hex", "[0-9a-f]{16,}"),  # a key or digest in hexadecimal digits
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class _Net:
    """States of all patterns with their moves (bytes, state) and free moves."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, at: int, any_case: bool = False) -> int:
        """Add the parts of a parsed pattern behind state ``at``; return the state behind them."""
        parts = list(tree)
        for kind, value in reversed(parts) if self.backwards else parts:
            at = self._part(str(kind), value, at, any_case)
        return at

    def _part(self, kind: str, value, at: int, any_case: bool) -> int:
        if kind == "SUBPATTERN":
            return self.add(value[3], at, any_case or bool(value[1] & re.IGNORECASE))
        if kind == "BRANCH":
            end = self.state()
            for option in value[1]:
                self.free[self.add(option, at, any_case)].append(end)
            return end
        if kind == "MAX_REPEAT":
            least, most, inner = value
            for _ in range(least):
                at = self.add(inner, at, any_case)
            end = self.state()
            self.free[at].append(end)
            if str(most) == "MAXREPEAT":
                self.free[self.add(inner, end, any_case)].append(end)
                return end
            for _ in range(most - least):
                at = self.add(inner, at, any_case)
                self.free[at].append(end)
            return end
        end = self.state()
        self.moves[at].append((_bytes(kind, value, any_case), end))
        return end


def _bytes(kind: str, value, any_case: bool) -> frozenset:
    """The bytes that a literal or a class of characters stands for."""
    found: set[int] = set()
    for name, item in value if kind == "IN" else [(kind, value)]:
        if str(name) == "LITERAL":
            found.add(item)
        elif str(name) == "RANGE":
            found.update(range(item[0], item[1] + 1))
        else:
            raise ValueError(f"a rule can't use {name}")
    if any_case:
        found |= {ord(c) for b in found if b < 128 for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


@dataclass(frozen=True)
class Table:
    """A minimal deterministic automaton: next state by state and byte, and the patterns each state accepts, as bits."""

    moves: np.ndarray
    accepts: np.ndarray
    start: int

    def rows(self) -> list:
        """The start state as a list: per byte the next state's list, then what it accepts and whether it is dead."""
        rows: list[list] = [[] for _ in self.accepts]
        for n, row in enumerate(rows):
            row.extend(rows[m] for m in self.moves[n])
            row += [int(self.accepts[n]), not self.accepts[n] and bool((self.moves[n] == n).all())]
        return rows[self.start]


def compile_table(patterns: list[str], backwards: bool = False) -> Table:
    """Join patterns into one table. Read backwards, a match may begin at any place; forwards, only at the first."""
    net = _Net(backwards)
    start, accepting = net.state(), {}
    for n, pattern in enumerate(patterns):
        own = net.state()
        net.free[start].append(own)
        # The parser of Python's own expressions reads the rules, so they mean the same here.
        accepting[net.add(re._parser.parse(pattern.encode()), own)] = 1 << n

    def closed(states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            new = set(net.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(s for s in seen if net.moves[s] or s in accepting)

    used = {chars for moves in net.moves for chars, _ in moves}
    alike: dict[tuple, list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in chars for chars in used), []).append(byte)
    first = closed([start])
    numbers, todo, moves = {first: 0}, [first], []
    for states in todo:
        row = np.zeros(256, dtype=np.int64)
        for same in alike.values():
            reached = closed({end for s in states for chars, end in net.moves[s] if same[0] in chars})
            reached = reached | first if backwards else reached
            if reached not in numbers:
                numbers[reached] = len(todo)
                todo.append(reached)
            row[same] = numbers[reached]
        moves.append(row)
    accepts = [reduce(int.__or__, (accepting.get(s, 0) for s in states), 0) for states in todo]
    return _minimal(np.array(moves), np.array(accepts))


def _minimal(moves: np.ndarray, accepts: np.ndarray) -> Table:
    """Merge states that accept the same patterns after any bytes; state 0 is the start."""
    group = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack((group, group[moves])), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    member = np.unique(group, return_index=True)[1]
    return Table(group[moves[member]], accepts[member], int(group[0]))


class Scanner:
    """The joined table of all rules and a small one of each, ready to read texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.joined = compile_table([r.pattern for r in rules], backwards=True)
        self.single = [compile_table([r.pattern, r.whole or r.pattern]) for r in rules]

    def opened(self):
        """The function that finds all spans of a text: (start, number of the rule, end) in bytes, in order."""
        joined, single = self.joined.rows(), [t.rows() for t in self.single]

        def find(text: bytes) -> list[tuple[int, int, int]]:
            starts: list[list[list[int]]] = [[] for _ in single]  # runs of places, from the last to the first
            row = joined
            for at, byte in zip(range(len(text) - 1, -1, -1), reversed(text)):
                row = row[byte]
                if row[ACCEPTS]:
                    for runs, n in zip(starts, range(len(single))):
                        if row[ACCEPTS] >> n & 1:
                            if runs and runs[-1][0] == at + 1:
                                runs[-1][0] = at
                            else:
                                runs.append([at, at])
            found = []
            for n, runs in enumerate(starts):
                end = 0
                for low, high in reversed(runs):
                    while (at := max(low, end)) <= high:
                        end, counts = _longest(text, at, single[n])
                        if counts:
                            found.append((at, n, end))
            return sorted(found)

        return find


def _longest(text: bytes, at: int, row: list) -> tuple[int, bool]:
    """The end of the longest match that starts at ``at``, and whether it counts."""
    end, accepted = at + 1, 0
    for place in range(at, len(text)):
        row = row[text[place]]
        if row[DEAD]:
            break
        if row[ACCEPTS] & 1:
            end, accepted = place + 1, row[ACCEPTS]
    return end, accepted > 1


def _in_characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans counted in characters instead of bytes."""
    if not spans or text.isascii():
        return spans
    places, at, characters = {}, 0, 0
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        characters += len(text[at:place].decode("utf-8", "replace"))
        places[place] = characters
        at = place
    return [(places[start], n, places[end]) for start, n, end in spans]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end) in characters, end exclusive.

    Spans are ordered by start, then by the order of ``rules``. Null and empty texts have none;
    repeated rows and rows without an id are each given back.
    """
    scanner = Scanner(rules)
    kinds = [r.kind for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner.opened()
        for batch in batches:
            spans = []
            for value in batch["text"]:
                text = value.as_py() or b""
                spans.append([{"kind": kinds[n], "start": start, "end": end} for start, n, end in _in_characters(text, find(text))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id long, spans {SPANS}")
