"""Regular expressions compiled to minimal deterministic automata over bytes."""

from __future__ import annotations

from collections import defaultdict


class Pattern:
    """Syntax tree of a pattern of literals, ``[...]``, ``(...)``, ``(?i:...)``, ``|``, ``?*+`` and ``{n,}``.

    Nodes are ``("bytes", set)``, ``("row", nodes)``, ``("any", nodes)`` and
    ``("repeat", node, least, most)``, where ``most`` may be None.
    """

    def __init__(self, source: str):
        self.rest, self.fold = source, False
        self.tree = self._choice()
        if self.rest:
            raise ValueError(f"can't read {self.rest!r} in {source!r}")

    def _take(self, start: str) -> bool:
        found = self.rest.startswith(start)
        self.rest = self.rest[len(start) * found:]
        return found

    def _choice(self):
        rows = [self._row()]
        while self._take("|"):
            rows.append(self._row())
        return ("any", rows)

    def _row(self):
        nodes = []
        while self.rest and self.rest[0] not in "|)":
            nodes.append(self._repeated(self._one()))
        return ("row", nodes)

    def _one(self):
        if self._take("("):
            outer, self.fold = self.fold, self._take("?i:") or self.fold
            node = self._choice()
            self.fold = outer
            if not self._take(")"):
                raise ValueError("a group isn't closed")
            return node
        if not self._take("["):
            return self._bytes({self._character()})
        inverse, found = self._take("^"), set()
        while not self._take("]"):
            low = high = self._character()
            if self.rest[0] == "-" and self.rest[1] != "]":
                self._take("-")
                high = self._character()
            found |= set(range(low, high + 1))
        return self._bytes(set(range(128)) - found if inverse else found)

    def _bytes(self, found: set[int]):
        text = "".join(map(chr, found))
        return ("bytes", frozenset(map(ord, text.lower() + text.upper() if self.fold else text)))

    def _character(self) -> int:
        letter, self.rest = self.rest[0], self.rest[1:]
        if letter == "\\":
            letter, self.rest = self.rest[0], self.rest[1:]
            if letter == "x":
                code, self.rest = self.rest[:2], self.rest[2:]
                return int(code, 16)
        return ord(letter)

    def _repeated(self, node):
        for sign, least, most in (("?", 0, 1), ("*", 0, None), ("+", 1, None)):
            if self._take(sign):
                return ("repeat", node, least, most)
        if self._take("{"):
            count, self.rest = self.rest.split("}", 1)
            least, comma, most = count.partition(",")
            return ("repeat", node, int(least), int(most) if most else None if comma else int(least))
        return node


def shortest(node):
    """The pattern without what only makes a match longer at its end."""
    if node[0] == "any":
        return ("any", [shortest(n) for n in node[1]])
    if node[0] == "row" and node[1]:
        return ("row", [*node[1][:-1], shortest(node[1][-1])])
    if node[0] == "repeat" and node[2]:
        return ("row", [node[1]] * (node[2] - 1) + [shortest(node[1])])
    return node


class Automaton:
    """One automaton for several patterns, by subset construction and minimisation.

    ``table[state + symbols[byte]]`` is the next state. States from ``accepting`` on
    end a match of the patterns in ``found[state]``. ``anywhere`` lets a match begin at
    each byte and looks only for where one first ends; ``backwards`` reads the patterns
    from their ends. State ``dead`` accepts nothing more.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backwards: bool = False):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.backwards = backwards
        starts, ends = [], {}
        for i, source in enumerate(patterns):
            start, end = self._state(), self._state()
            tree = Pattern(source).tree
            self._build(shortest(tree) if anywhere else tree, start, end)
            starts.append(start)
            ends[end] = i
        self._determine(self._closure(starts), ends, anywhere)

    def _state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def _build(self, node, start: int, end: int) -> None:
        kind = node[0]
        if kind == "bytes":
            inner = self._state()
            self.free[start].append(inner)
            self.moves[inner] = (node[1], end)
        elif kind == "any":
            for choice in node[1]:
                self._build(choice, start, end)
        elif kind == "row":
            for part in reversed(node[1]) if self.backwards else node[1]:
                middle = self._state()
                self._build(part, start, middle)
                start = middle
            self.free[start].append(end)
        else:
            _, part, least, most = node
            for i in range(most if most is not None else least):
                if i >= least:
                    self.free[start].append(end)
                middle = self._state()
                self._build(part, start, middle)
                start = middle
            if most is None:
                again = self._state()
                self.free[start].append(again)
                self._build(part, again, again)
                start = again
            self.free[start].append(end)

    def _closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.moves[s] or not self.free[s])

    def _determine(self, start: frozenset[int], ends: dict[int, int], anywhere: bool) -> None:
        alike = defaultdict(list)
        for byte in range(256):
            alike[tuple(i for i, m in enumerate(self.moves) if m and byte in m[0])].append(byte)
        symbols = bytearray(256)
        for symbol, group in enumerate(alike.values()):
            for byte in group:
                symbols[byte] = symbol
        self.symbols = bytes(symbols)
        numbers, rows, todo = {start: 0}, [], [start]
        for states in todo:
            row = []
            for group in alike.values():
                reached = {self.moves[s][1] for s in states if self.moves[s] and group[0] in self.moves[s][0]}
                after = self._closure(reached) | (start if anywhere else frozenset())
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                row.append(numbers[after])
            rows.append(row)
        self._minimise(rows, [tuple(sorted({ends[s] for s in states if s in ends})) for states in todo], len(alike))

    def _minimise(self, rows: list[list[int]], found: list[tuple[int, ...]], width: int) -> None:
        """Split states by what they accept, then by where they lead, until no group splits."""
        group, count = found, 0
        while len(set(group)) > count:
            count = len(set(group))
            names: dict = {}
            group = [names.setdefault((group[i], *(group[s] for s in row)), len(names)) for i, row in enumerate(rows)]
        one_of = {g: i for i, g in reversed(list(enumerate(group)))}
        order = sorted(one_of, key=lambda g: (bool(found[one_of[g]]), g))
        place = {g: i * width for i, g in enumerate(order)}
        self.table = [place[group[s]] for g in order for s in rows[one_of[g]]]
        self.start = place[group[0]]
        self.accepting = width * sum(not found[one_of[g]] for g in order)
        self.found = {place[g]: found[one_of[g]] for g in order}
        self.dead = next((place[g] for g in order if not found[one_of[g]]
                          and all(group[s] == g for s in rows[one_of[g]])), -1)

    def reach(self, data) -> int:
        """Length of the longest match from the beginning of ``data``; -1 if there's none."""
        state, longest, table, symbols = self.start, -1, self.table, self.symbols
        for i, byte in enumerate(data, 1):
            state = table[state + symbols[byte]]
            if state >= self.accepting:
                longest = i
            elif state == self.dead:
                break
        return longest
