"""Finite-state transducers that tell what a clause does with its insults and threats.

A clause is a string of word classes, one letter a word. Five small transducers rewrite it in turn, each
letter by one letter: insults become events, harm done to somebody becomes a threat, insults in a clause with
a target are aimed at it, events soon after a negation are negated, and those in a clause with a word of reported speech
are reported. The transducers are composed into one, which reads a clause once.

A transducer may have several arcs for a letter, where only later words tell which is right. Wrong guesses
end in a dead or unaccepted state, so that exactly one path accepts each clause.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache, reduce
from typing import NamedTuple

# Word classes: other, insult, harm; objects after a verb, objects on both sides of one, subjects; negation, reporting.
OTHER, INSULT, HARM, OBJECT, CLITIC, SUBJECT, NEGATION, REPORTING = WORDS = "_IHOCSNR"
# What becomes of insults and threats.
PLAIN, AIMED, NEGATED, REPORTED, THREAT = EVENTS = "panrt"
TARGETS = OBJECT + CLITIC + SUBJECT
# Words after harm in which its object may come, and words that a negation reaches.
OBJECT_WITHIN, NEGATION_REACH = 3, 5


class Transducer(NamedTuple):
    """``arcs[state][letter]`` lists ``(output, next state)``; reading starts in state 0 and must end in ``final``."""

    arcs: list[dict[str, list[tuple[str, int]]]]
    final: set[int]


def transducer(states: Iterable[str], arcs: dict[str, str], unaccepted: str = "") -> Transducer:
    """A transducer from ``"state letters": "output next, ..."``.

    The output ``=`` copies the letter. Letters without an arc are copied and leave the state as it is; an empty
    list of arcs forbids them.
    """
    number = {name: i for i, name in enumerate(states)}
    table = [{x: [(x, i)] for x in WORDS + EVENTS} for i in range(len(number))]
    for source, targets in arcs.items():
        state, letters = source.split()
        for x in letters:
            table[number[state]][x] = [(x if out == "=" else out, number[to]) for out, to in (t.split() for t in targets.split(",") if t)]
    return Transducer(table, set(number.values()) - {number[s] for s in unaccepted.split()})


def insults() -> Transducer:
    """Every insult is an event."""
    return transducer(["any"], {f"any {INSULT}": f"{PLAIN} any"})


def threats() -> Transducer:
    """Harm is a threat if its object follows soon, or came before as in German, French and Spanish."""
    steps = range(OBJECT_WITHIN, 0, -1)
    arcs = {f"start {CLITIC}": "= object", f"start {HARM}": f"{THREAT} found{OBJECT_WITHIN},{OTHER} none{OBJECT_WITHIN}", f"object {HARM}": f"{THREAT} object"}
    rest = "".join(x for x in WORDS + EVENTS if x not in HARM + OBJECT + CLITIC)
    for n in steps:
        arcs |= {f"found{n} {rest}": f"= found{n - 1}" if n > 1 else "", f"none{n} {rest}": f"= none{n - 1}" if n > 1 else "= start",
                 f"found{n} {HARM}": f"{THREAT} found{OBJECT_WITHIN}", f"none{n} {HARM}": f"{OTHER} none{OBJECT_WITHIN}",
                 f"found{n} {OBJECT}": "= start", f"found{n} {CLITIC}": "= object", f"none{n} {OBJECT + CLITIC}": ""}
    found = [f"found{n}" for n in steps]
    return transducer(["start", "object", *found, *(f"none{n}" for n in steps)], arcs, " ".join(found))


def marked(marks: str, events: str, output: str) -> Transducer:
    """Events of a clause become ``output`` if one of the letters ``marks`` stands anywhere in it."""
    return transducer(["start", "seen", "expected", "absent"], {
        f"start {marks}": "= seen", f"start {events}": f"{output} expected,= absent", f"seen {events}": f"{output} seen",
        f"expected {events}": f"{output} expected", f"expected {marks}": "= seen", f"absent {marks}": ""}, "expected")


def negations() -> Transducer:
    """Events within reach of a negation before them are negated."""
    arcs, every = {}, WORDS + EVENTS
    for n in range(NEGATION_REACH, 0, -1):
        after = f"not{n - 1}" if n > 1 else "start"
        arcs |= {f"not{n} {every}": f"= {after}", f"not{n} {EVENTS}": f"{NEGATED} {after}", f"not{n} {NEGATION}": f"= not{NEGATION_REACH}"}
    return transducer(["start", *(f"not{n}" for n in range(NEGATION_REACH, 0, -1))], {f"start {NEGATION}": f"= not{NEGATION_REACH}", **arcs})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that rewrites with ``first`` and what comes out with ``second``."""
    number, arcs, todo = {(0, 0): 0}, [], [(0, 0)]
    for a, b in todo:
        row: dict[str, list[tuple[str, int]]] = {}
        for x in WORDS:
            row[x] = []
            for middle, next_a in first.arcs[a][x]:
                for out, next_b in second.arcs[b][middle]:
                    if (next_a, next_b) not in number:
                        number[next_a, next_b] = len(number)
                        todo.append((next_a, next_b))
                    row[x].append((out, number[next_a, next_b]))
        arcs.append(row)
    return Transducer(arcs, {i for (a, b), i in number.items() if a in first.final and b in second.final})


def steps() -> list[Transducer]:
    """The five transducers in their order."""
    return [insults(), threats(), marked(TARGETS, PLAIN, AIMED), negations(), marked(REPORTING, PLAIN + AIMED + THREAT, REPORTED)]


@lru_cache(maxsize=1)
def grammar() -> Transducer:
    """All transducers in one."""
    return reduce(compose, steps())


def read(clause: str, machine: Transducer) -> list[tuple[int, str]]:
    """``(place, event)`` of the accepted path of a clause."""
    # Each live state with its path so far, as a chain of events.
    live: dict[int, tuple | None] = {0: None}
    for place, x in enumerate(clause):
        live = {to: (path, place, out) if out in EVENTS else path for state, path in live.items() for out, to in machine.arcs[state][x]}
    path = next(path for state, path in live.items() if state in machine.final)
    events = []
    while path:
        path, place, out = path
        events.append((place, out))
    return events[::-1]


@lru_cache(maxsize=1 << 16)
def _read_short(clause: str) -> list[tuple[int, str]]:
    return read(clause, grammar())


def events_of(clause: str) -> list[tuple[int, str]]:
    """``(place, event)`` for the insults and threats in a string of word classes; results of short ones are kept."""
    return _read_short(clause) if len(clause) <= 50 else read(clause, grammar())
