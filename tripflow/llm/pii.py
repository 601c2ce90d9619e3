"""Find and mask personal data: generous candidates, judged by boosted trees."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import with_columns
from tripflow.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}").finditer
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+").finditer
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
ANY_SIGN = re.compile(r"[0-9@]|[\[(] ?at ?[\])]").search
#: Forms that the exact rules miss: numbers in groups, and addresses written out.
NUMBER = re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}").finditer
WRITTEN = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}"
                     r"(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]{1,63}){1,5}").finditer
CUES = (
    re.compile(r"(?i)\b(?:phone|tel|telefon|téléphone|teléfono|mobile|call|fax|whatsapp)\b"),
    re.compile(r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b"),
    re.compile(r"(?i)\b(?:mail|email|e-mail|contact|write|kontakt|correo)\b"),
    re.compile(r"(?i)\b(?:order|invoice|version|isbn|id|no|ref|serial|part|page|date|bestellung|facture)\b"),
)
BEFORE = 24


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the digits have a card number's check digit."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ so that long words cost no more than their length."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN(text, at + 1)):
            yield Span(0, start, found.end())
            done = found.end()
        at = text.find("@", max(at + 1, done))


def certain(text: str) -> list[Span]:
    """Spans whose format alone settles them, by kind and start."""
    out = list(emails(text))
    out += [Span(1, *m.span()) for m in IP(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    out += [Span(2, *m.span()) for m in CARD(text) if 13 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    out += [Span(3, *m.span()) for m in PHONE(text) if 9 <= len(digits_of(m[0])) <= 15]
    return out


def candidates(text: str) -> list[Span]:
    """Every span that may be personal data; a number is offered as each kind it could be."""
    out = [Span(0, *m.span()) for m in WRITTEN(text)]
    for m in NUMBER(text):
        count = len(digits_of(m[0]))
        out += [Span(kind, *m.span()) for kind, least, most in ((2, 13, 19), (3, 7, 15)) if least <= count <= most]
    return out


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, as numbers for the trees."""
    own, digits = text[span.start: span.end], digits_of(text[span.start: span.end])
    before, after = text[max(0, span.start - BEFORE): span.start], text[span.end: span.end + 1]
    groups = re.findall("[0-9]+", own)
    return [
        span.kind, len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        own[0] == "+", own[0] == "(" or "(" in own, "/" in own, "." in own, passes_luhn(digits) if digits else 0,
        digits[:2] in ("19", "20"), "dot" in own, before[-1:].isalnum(), after.isalnum(),
        *(bool(cue.search(before)) for cue in CUES),
    ]


def examples(count: int = 3000, seed: int = 23) -> tuple[np.ndarray, np.ndarray]:
    """Made-up lines with one candidate each, to teach what people write and what only looks like it."""
    rng = random.Random(seed)

    def number(groups, separators):
        parts = ["".join(rng.choice("0123456789") for _ in range(g)) for g in groups]
        return rng.choice(separators).join(parts)

    def card():
        digits = "4" + number([14], [""])
        return next(digits + c for c in "0123456789" if passes_luhn(digits + c))

    def word():
        return "".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(3, 8)))

    personal = [
        (3, ("call", "phone", "tel", "mobile:", "fax"), lambda: f"({number([3], [''])}) {number([3, 4], '- ')}"),
        (3, ("call", "phone", "tel", "whatsapp"), lambda: number(rng.choice([(3, 3, 4), (4, 3, 3), (2, 2, 2, 2, 2), (4, 7)]), "- .")),
        (2, ("card", "visa", "credit card"), lambda: "/".join(re.findall("....", card()))),
        (0, ("mail", "contact", "write to", ""), lambda: f"{word()} {rng.choice(['[at]', '(at)'])} {word()}{rng.choice(['.', ' [dot] ', '(dot)'])}com"),
    ]
    other = [
        (3, ("order", "invoice", "serial", "ref", "no", "id"), lambda: number(rng.choice([(8,), (10,), (3, 3, 4), (4, 4), (12,)]), "- /")),
        (3, ("on", "date", "until", ""), lambda: f"20{number([2], [''])}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"),
        (3, ("", "about", "total", "isbn"), lambda: number(rng.choice([(7,), (9,), (1, 3, 5, 1), (3, 3, 3)]), " -.")),
        (2, ("order", "serial", "", "ref"), lambda: number(rng.choice([(13,), (16,), (4, 4, 4, 4), (18,)]), "- ")),
        (0, ("open", "", "see"), lambda: f"{word()} (at) {word()}.{rng.randint(1, 9)}"),
    ]
    x, y = [], []
    while len(y) < count:
        label = len(y) % 2
        kind, cues, make = rng.choice(personal if label else other)
        lead = f"{word()} {rng.choice(cues)} "
        text = f"{lead}{make()} {word()}"
        x.append(describe(text, Span(kind, len(lead), len(text) - len(text.split()[-1]) - 1)))
        y.append(label)
    return np.array(x, float), np.array(y)


class Judge:
    """Trees with a threshold for each kind, set on examples not trained on."""

    def __init__(self, precision: float = 0.99):
        x, y = examples()
        late = np.arange(len(y)) % 5 > 2
        self.trees = BoostedTrees().fit(x[~late], y[~late])
        p, x, y = self.trees.probabilities(x[late]), x[late], y[late]
        self.cuts = np.ones(len(KINDS)) * 2
        for kind in range(len(KINDS)):
            for cut in np.unique(np.floor(p[x[:, 0] == kind] * 1000) / 1000)[::-1]:
                chosen = (x[:, 0] == kind) & (p >= cut)
                if cut >= 0.5 and y[chosen].mean() >= precision:
                    self.cuts[kind] = cut

    def find(self, text: str) -> list[tuple[Span, bool]]:
        """All personal data of a text by kind and start, and whether its format settles it."""
        if not ANY_SIGN(text):
            return []
        sure = certain(text)
        out, used = [(s, True) for s in sure], bytearray(len(text))
        for s in sure:
            used[s.start: s.end] = b"x" * (s.end - s.start)
        open_ones = [c for c in candidates(text) if used.find(b"x", c.start, c.end) < 0]
        if open_ones:
            p = self.trees.probabilities(np.array([describe(text, c) for c in open_ones], float))
            for score, c in sorted(zip(p, open_ones), key=lambda x: (-x[0], x[1])):
                if score >= self.cuts[c.kind] and used.find(b"x", c.start, c.end) < 0:
                    used[c.start: c.end] = b"x" * (c.end - c.start)
                    out.append((c, False))
        return sorted(out)


@lru_cache(maxsize=1)
def judge() -> Judge:
    """The fitted judge; the same in every process, as its examples are."""
    return Judge()


def masked(text: str, found: list[tuple[Span, bool]]) -> str:
    """The text with each span replaced by its kind; where spans overlap, the first one names the whole."""
    out, done = [], 0
    for span in sorted((s for s, _ in found), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done: span.start], f"<{KINDS[span.kind]}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def apart(column: str) -> Column:
    """Spans of a ``personal`` column by start, without those that begin inside an earlier one."""
    ordered = F.array_sort(F.transform(column, lambda s: F.struct(s["start"], (-s["end"]).alias("_end"), s["end"], s["kind"])))
    kind = "array<struct<start:int,_end:int,end:int,kind:string>>"
    return F.aggregate(ordered, F.array().cast(kind), lambda kept, s: F.when(
        (F.size(kept) == 0) | (F.try_element_at(kept, F.lit(-1))["end"] <= s["start"]), F.concat(kept, F.array(s))).otherwise(kept))


def find_personal(docs: DataFrame) -> DataFrame:
    """Add ``personal``, the personal data of each whole ``text``, and ``masked``, the text without it.

    ``personal`` lists kind, start and end (code points, end exclusive) and ``certain``,
    by kind (email, ip, card, phone) and start. Spans whose format settles them are
    always kept; others count if the trees score them over their kind's threshold. An
    empty or null text has none and stays as it is. Columns of these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(judge())
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        spans, texts = [], []
        for text in batch.column("text").to_pylist():
            found = model.value.find(text) if text else []
            spans.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "certain": c} for s, c in found])
            texts.append(masked(text, found) if found else text)
        return [pa.array(spans, pa.list_(span)), pa.array(texts, pa.string())]

    return with_columns(docs, columns, {"personal": "array<struct<kind:string,start:int,end:int,certain:boolean>>", "masked": "string"})
