"""Weighted finite-state transducers over short symbols.

A transducer reads one symbol at a time, writes one and multiplies its gain into
the symbol's weight.  It may have several starts, of which each one leaves a
single path; a path counts if it ends in a final state.  ``compose`` joins two
transducers into one that does both steps at once.  ``Phrases`` finds phrases of
several words in a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

END = "$"


@dataclass(frozen=True)
class Transducer:
    """``arcs`` leads from a state and a symbol to the next state, the written symbol and its gain."""

    starts: tuple[Any, ...]
    arcs: dict[tuple[Any, str], tuple[Any, str, float]]
    finals: frozenset[Any]

    def paths(self, symbols: Sequence[str]) -> list[list[tuple[str, float]]]:
        """What every path that reads all ``symbols`` writes, with the gains."""
        found = []
        for state in self.starts:
            written = []
            for symbol in symbols:
                state, out, gain = self.arcs.get((state, symbol), (None, "", 0.0))
                if state is None:
                    break
                written.append((out, gain))
            if state in self.finals:
                found.append(written)
        return found


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that writes what ``second`` makes of all that ``first`` writes."""
    starts = tuple((a, b) for a in first.starts for b in second.starts)
    leaving: dict[Any, list[str]] = {}
    for state, symbol in first.arcs:
        leaving.setdefault(state, []).append(symbol)
    arcs, states, waiting = {}, set(starts), list(starts)
    while waiting:
        a, b = waiting.pop()
        for symbol in leaving.get(a, ()):
            after_a, middle, gain_a = first.arcs[a, symbol]
            if (b, middle) in second.arcs:
                after_b, out, gain_b = second.arcs[b, middle]
                arcs[(a, b), symbol] = (after_a, after_b), out, gain_a * gain_b
                if (after_a, after_b) not in states:
                    states.add((after_a, after_b))
                    waiting.append((after_a, after_b))
    return Transducer(starts, arcs, frozenset(s for s in states if s[0] in first.finals and s[1] in second.finals))


class Phrases:
    """Reads words and tells after which of them a phrase is complete.

    A phrase is a text of slots with a blank between: words parted by ``|``, or
    ``*`` for any word; ``?`` behind a slot makes it optional, and ``$`` stands for
    the end.  States are sets of places within phrases; they are made when first
    needed.
    """

    def __init__(self, phrases: Iterable[str]):
        self._slots = [[(frozenset(s.rstrip("?").split("|")), s.endswith("?")) for s in p.split()] for p in phrases]
        self._words = frozenset(w for slots in self._slots for words, _ in slots for w in words)
        self._begin = frozenset(place for n in range(len(self._slots)) for place in self._reach(n, 0))
        self._arcs: dict[tuple[frozenset[tuple[int, int]], str], tuple[frozenset[tuple[int, int]], bool]] = {}
        self.start: frozenset[tuple[int, int]] = frozenset()

    def _reach(self, phrase: int, at: int) -> list[tuple[int, int]]:
        """The place ``at`` and those behind it that optional slots leave open."""
        places = [(phrase, at)]
        while at < len(self._slots[phrase]) and self._slots[phrase][at][1]:
            at += 1
            places.append((phrase, at))
        return places

    def step(self, state: frozenset[tuple[int, int]], word: str) -> tuple[frozenset[tuple[int, int]], bool]:
        """The state after ``word``, and whether a phrase ends there; the next one begins behind it."""
        key = state, word if word in self._words else ""
        if key not in self._arcs:
            after = {
                place
                for phrase, at in state | self._begin
                if word in self._slots[phrase][at][0] or ("*" in self._slots[phrase][at][0] and word != END)
                for place in self._reach(phrase, at + 1)
            }
            complete = any(at == len(self._slots[phrase]) for phrase, at in after)
            self._arcs[key] = (self.start if complete else frozenset(after)), complete
        return self._arcs[key]
