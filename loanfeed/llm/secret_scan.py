"""Secrets in texts: known formats, and strings whose windows are as random as a key.

Known formats are assignments to names such as `password` or `api_key`, access key ids, and long runs
of lower-case hexadecimal digits. Beside them, every long string of key characters is scanned with a
sliding window. The Shannon entropy of a window is kept by incremental counts: a step changes two
counts, so a string costs its length, not length times window. A string is a secret if a window of one
character class reaches the class's threshold, unless the allow-list knows it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Kinds with a fixed format, in the order in which spans of one start are listed.
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
                    r"""["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")


@dataclass(frozen=True)
class CharacterClass:
    """A window is as random as a key if it reaches the threshold of any class that holds all of its characters."""

    name: str
    characters: frozenset[str]
    threshold: float  # bits a character, over a full window
    changes: int = 0  # least changes between digits and other characters in the window


#: Digits alone reach at most log2(10) = 3.3 bits and are no secrets by themselves. Words reach about 3.7
#: bits in a window of 20; random letters and digits lie near 4. Keys of one letter case often stay below that,
#: but change between letters and digits more often than words with a number do.
CLASSES = (
    CharacterClass("hex", frozenset("0123456789abcdef"), 3.0),
    CharacterClass("hex", frozenset("0123456789ABCDEF"), 3.0),
    CharacterClass("base64", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 3.8),
    CharacterClass("base36", frozenset("abcdefghijklmnopqrstuvwxyz0123456789"), 3.4, 4),
    CharacterClass("base36", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 3.4, 4),
)
WINDOW = 20
#: Words of four letters or more, each with a number; classes that ask for changes pass them over.
NUMBERED_WORDS = re.compile(r"[0-9]{0,4}+(?:[A-Za-z]{4,}+[0-9]{1,4}+)+(?:[A-Za-z]{4,}+)?")

#: Strings of key characters that are no secrets: names, paths and rules made of words, UUIDs, version tags, runs of one kind.
ALLOWED = tuple(re.compile(p) for p in (
    r"[A-Za-z]+(?:[-_/=+][A-Za-z]+)*[-_/=+]*",
    r"[0-9+/_=-]+",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[A-Za-z]{3,}[-_/]?[0-9]{1,6}",
    r"(?:[A-Za-z]++[-_/])++(?:v?[0-9]++[-_/]?)++",
))


def most_random_window(text: str, characters: frozenset[str], size: int = WINDOW, least_changes: int = 0) -> float:
    """The greatest entropy, in bits a character, of a window of `size` characters that all lie in `characters`.

    Windows with fewer than `least_changes` changes between digits and other characters don't count. 0 if there is
    no such window. The sum of c * log2(c) over the window's counts is kept up to date.
    """
    counts: dict[str, int] = {}
    total = best = 0.0
    start = changes = 0
    for end, c in enumerate(text):
        if c not in characters:
            counts.clear()
            total, start, changes = 0.0, end + 1, 0
            continue
        changes += end > start and c.isdigit() != text[end - 1].isdigit()
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += (n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0)
        if end - start == size:
            old = text[start]
            n = counts[old]
            counts[old] = n - 1
            total -= n * log2(n) - ((n - 1) * log2(n - 1) if n > 1 else 0.0)
            start += 1
            changes -= old.isdigit() != text[start].isdigit()
        if end - start == size - 1 and changes >= least_changes:
            best = max(best, log2(size) - total / size)
    return best


def is_random(text: str) -> bool:
    """Whether a string has a window as random as a key and is not on the allow-list."""
    if any(p.fullmatch(text) for p in ALLOWED):
        return False
    digits = sum(c.isdigit() for c in text)
    if not 0 < digits < len(text):
        return False
    classes = [c for c in CLASSES if not c.changes] if NUMBERED_WORDS.fullmatch(text) else CLASSES
    return any(most_random_window(text, c.characters, WINDOW, c.changes) >= c.threshold for c in classes)


def find(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by start, then kind as listed; a null text has none.

    Matches of one kind don't overlap. A random string that overlaps a span of a known format isn't listed again.
    """
    text = text or ""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(spans, key=lambda s: s[1])
    at, reach = 0, 0  # the furthest end among known spans that begin before a candidate's end
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][1] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= m.start() and is_random(m[0]):
            spans.append(("entropy", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(text: Column) -> Column:
    """An array of `kind`, `start` and `end` (code points, end exclusive) for a text column, ordered as by `find`."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(t.as_py())] for t in texts], kind)

    return scanned(text)
