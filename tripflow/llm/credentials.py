"""Find credentials in text with one automaton for all rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripflow.llm.arrow import with_columns
from tripflow.llm.automata import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the whole match or of its last part."""
    kind: str
    pattern: str
    least: int = 1
    last_part: str | None = None

    def holds(self, found: str) -> bool:
        if self.last_part:
            found = re.sub(self.last_part, "", found, count=1)
        return len(found) >= self.least


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6,
         r"""^[^:=]*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 39),
)


class Scanner:
    """Reports each rule's leftmost, longest matches that don't overlap.

    The shared automaton reads every byte once and tells where some match of a rule
    first ends. From there the rule's own automata, backwards and forwards, find where
    it begins and how far it goes.
    """

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        patterns = [r.pattern for r in rules]
        self.rules, self.all = rules, Automaton(patterns, anywhere=True)
        self.back = [Automaton([p], backwards=True) for p in patterns]
        self.ahead = [Automaton([p]) for p in patterns]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, end and rule number of each match in UTF-8 text, in bytes, by start and rule."""
        table, accepting, state = self.all.table, self.all.accepting, self.all.start
        done, out = [0] * len(self.rules), []
        for at, symbol in enumerate(data.translate(self.all.symbols)):
            state = table[state + symbol]
            if state >= accepting:
                for rule in self.all.found[state]:
                    if at < done[rule]:
                        continue
                    length = self.back[rule].reach(data[i] for i in range(at, done[rule] - 1, -1))
                    if length > 0:
                        start = at + 1 - length
                        end = start + self.ahead[rule].reach(data[i] for i in range(start, len(data)))
                        done[rule] = end
                        if self.rules[rule].holds(data[start:end].decode("utf-8", "replace")):
                            out.append((start, end, rule))
        return sorted(out, key=lambda s: (s[0], s[2]))

    def find(self, data: bytes) -> list[dict]:
        """The spans with their kinds, counted in code points."""
        out, seen, points = [], 0, 0
        for start, end, rule in self.spans(data):
            points += len(data[seen:start].decode())
            seen = start
            out.append({"kind": self.rules[rule].kind, "start": points, "end": points + len(data[start:end].decode())})
        return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: kind, start and end of each secret in the whole ``text``.

    Positions count code points, the end is exclusive. Matches of one rule never
    overlap; those of different rules may. Order is by start, then by rule. An empty
    or null text has none. A column named ``secrets`` is replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
        return [pa.array([scanner.value.find(t.as_py()) for t in texts], spans)]

    return with_columns(docs, columns, {"secrets": "array<struct<kind:string,start:int,end:int>>"})
