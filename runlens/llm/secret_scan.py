"""Secret scans: all rules in one deterministic automaton that reads each byte once."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.text import map_batches, utf8
from runlens.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """``opening`` is what any secret of the kind must begin with; the automaton searches for it.

    ``whole`` gives the exact span, from its leftmost match on; matches whose group ``part`` has
    fewer than ``least`` characters are dropped. Neither may match a line break.
    """

    kind: str
    opening: str
    whole: str
    least: int
    part: int = 0


# The first three are the base kinds that are counted; the others add spans.
ASSIGNED = "([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']? *[:=] *[\"']?"
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    SecretRule("assign", ASSIGNED + "[A-Za-z0-9+/_.=-]", ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 8, 2),
    SecretRule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32}", "[0-9a-f]+", 32),
    SecretRule("private_key", "-----BEGIN [A-Z]", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    SecretRule("web_token", "eyJ[A-Za-z0-9_-]", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule("host_token", "gh[oprsu]_[A-Za-z0-9]", "gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", "xox[abprs]-[0-9A-Za-z]", "xox[abprs]-[0-9A-Za-z-]+", 20),
)


class Automaton:
    """Patterns compiled together into one minimal transition array.

    Patterns use literals, ``\\`` escapes, ``[...]`` classes, groups, ``|``, ``* + ?`` and ``{n}``,
    over bytes. ``moves[state + byte]`` is the next state; states from ``hits`` on are reached
    where a pattern ends, and ``found[state]`` tells which.
    """

    def __init__(self, patterns: list[str]) -> None:
        self.steps: list[dict] = []  # of each loose state: bytes -> next, and free moves
        self.start, ends = self._new(), {}
        for number, pattern in enumerate(patterns):
            rest, first, last = self._either(pattern)
            assert not rest, f"unexpected {rest!r} in {pattern!r}"
            self.steps[self.start]["free"].append(first)
            ends[last] = number
        self._determine(ends)

    def _new(self) -> int:
        self.steps.append({"free": [], "on": []})
        return len(self.steps) - 1

    def _either(self, text: str) -> tuple[str, int, int]:
        first, last = self._new(), self._new()
        while True:
            text, a, b = self._sequence(text)
            self.steps[first]["free"].append(a)
            self.steps[b]["free"].append(last)
            if text[:1] != "|":
                return text, first, last
            text = text[1:]

    def _sequence(self, text: str) -> tuple[str, int, int]:
        first = last = self._new()
        while text and text[0] not in "|)":
            source = text
            text, a, b = self._atom(text)
            again = source[: len(source) - len(text)]
            if m := re.match(r"\{(\d+)\}", text):
                text = text[m.end():]
                for _ in range(int(m[1]) - 1):
                    _, c, d = self._atom(again)
                    self.steps[b]["free"].append(c)
                    b = d
            elif text[:1] in ("*", "+", "?") and text:
                end = self._new()
                self.steps[b]["free"].append(end)
                if text[0] != "?":
                    self.steps[b]["free"].append(a)
                if text[0] != "+":
                    self.steps[a]["free"].append(end)
                b, text = end, text[1:]
            self.steps[last]["free"].append(a)
            last = b
        return text, first, last

    def _atom(self, text: str) -> tuple[str, int, int]:
        if text[0] == "(":
            rest, a, b = self._either(text[1:])
            assert rest[:1] == ")", "a group is not closed"
            return rest[1:], a, b
        one = re.match(r"\[(?:\\.|[^\]])+\]|\\.|.", text, re.S)[0]
        a, b = self._new(), self._new()
        accepted = re.compile(one if one[0] in "[\\" else re.escape(one), re.S)
        self.steps[a]["on"].append((frozenset(i for i in range(128) if accepted.fullmatch(chr(i))), b))
        return text[len(one):], a, b

    def _closed(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.steps[todo.pop()]["free"]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    def _determine(self, ends: dict[int, int]) -> None:
        """Subset construction over classes of bytes that no pattern tells apart, then minimisation."""
        sets = {on for step in self.steps for on, _ in step["on"]}
        kinds: dict[tuple, list[int]] = {}
        for byte in range(256):
            kinds.setdefault(tuple(byte in s for s in sets), []).append(byte)
        samples = [group[0] for group in kinds.values()]
        start = self._closed([self.start])
        numbers, table = {start: 0}, []
        order = [start]
        for subset in order:  # grows while it is read
            row = []
            for byte in samples:
                after = self._closed([self.start, *(b for s in subset for on, b in self.steps[s]["on"] if byte in on)])
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            table.append(row)
        found = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in order]
        block = {f: i for i, f in enumerate(sorted(set(found)))}
        part = [block[f] for f in found]  # states stay together while their moves agree
        while True:
            keys = [(part[s], *(part[t] for t in row)) for s, row in enumerate(table)]
            names = {k: i for i, k in enumerate(dict.fromkeys(sorted(keys)))}
            if len(names) == len(set(part)):
                break
            part = [names[k] for k in keys]
        # Sorting kept the blocks in order of what they find, so the states without a hit come first.
        size = len(set(part))
        column = {byte: i for i, group in enumerate(kinds.values()) for byte in group}
        self.moves, self.found = [0] * (256 * size), {}
        for s, row in enumerate(table):
            base = 256 * part[s]
            self.found[base] = found[s]
            for byte in range(256):
                self.moves[base + byte] = 256 * part[row[column[byte]]]
        self.begin = 256 * part[0]
        self.hits = min((s for s, f in self.found.items() if f), default=256 * size)

    def scan(self, text: bytes) -> list[tuple[int, int]]:
        """Every (position, state) where a pattern ends."""
        moves, hits, out = self.moves, self.hits, []
        state = self.begin
        for at, byte in enumerate(text):
            state = moves[state + byte]
            if state >= hits:
                out.append((at, state))
        return out


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """All secret spans of every text, with counts and a digest of those of the base kinds.

    The automaton marks the lines where a rule's opening occurs; there the rule's exact pattern
    gives the leftmost spans that do not overlap within their kind. Spans are written as
    kind:start:end in characters, the end exclusive, by start and then in the order of the rules.
    NULL and empty texts have no spans. Rows are scanned one by one, so repeated rows and NULL ids
    come back as they are.
    """

    def start():
        automaton = Automaton([rule.opening for rule in rules])
        exact = [re.compile(rule.whole.encode()) for rule in rules]

        def spans(text: bytes) -> list[tuple[int, int, int]]:
            found, done = [], {}
            for at, state in automaton.scan(text):
                for k in automaton.found[state]:
                    if done.get(k, -1) < at:
                        begin, end = text.rfind(b"\n", 0, at) + 1, text.find(b"\n", at)
                        done[k] = end = len(text) if end < 0 else end
                        rule = rules[k]
                        found += [(m.start(), k, m.end()) for m in exact[k].finditer(text, begin, end)
                                  if len(m[rule.part]) >= rule.least]
            if found and not text.isascii():
                before = [0, *accumulate((byte & 0xC0) != 0x80 for byte in text)]
                found = [(before[a], k, before[b]) for a, k, b in found]
            return sorted(found)

        def scan(c: dict[str, list]) -> dict[str, list]:
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for text in c["bytes"]:
                found = [(rules[k].kind, f"{rules[k].kind}:{a}:{b}") for a, k, b in spans(text)]
                for kind in BASE_KINDS:
                    out[f"n_{kind}"].append(sum(f[0] == kind for f in found))
                base = ",".join(span for kind, span in found if kind in BASE_KINDS)
                out["base_sha256"].append(hashlib.sha256(base.encode()).hexdigest())
                out["spans"].append(",".join(span for _, span in found))
            return out | {"doc_id": c["doc_id"]}

        return scan

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes")), start,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    return find_secrets(read_table(spark, root, "documents"))
