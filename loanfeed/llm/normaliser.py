"""The first part of the piece transducer: characters rewritten before pieces are looked for.

A SentencePiece model may carry a character map: rules from a run of characters to another. At each place the
longest rule that fits applies, and characters without a rule stay. The map is stored as a double-array trie of
UTF-8 bytes, whose leaves point into a list of zero-terminated results.
"""

from __future__ import annotations

import re

import numpy as np

LABEL = np.uint32(0x800000FF)


def read_rules(charsmap: bytes) -> dict[str, str]:
    """All rules of a character map, read off the trie one level at a time."""
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units, results = np.frombuffer(charsmap, "<u4", size // 4, 4), charsmap[4 + size :]
    below = lambda unit: (unit >> 10) << ((unit & 512) >> 6)  # where a unit's children are, relative to it
    byte, rules = np.arange(1, 256), {}
    nodes, spelled = np.array([below(int(units[0]))]), [b""]
    while len(nodes):
        places = nodes[:, None] ^ byte
        found = units[np.minimum(places, len(units) - 1)]
        parent, child = np.nonzero((places < len(units)) & (found & LABEL == byte))
        unit = found[parent, child].astype(np.int64)
        nodes = places[parent, child] ^ below(unit)
        spelled = [spelled[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), child.tolist(), strict=True)]
        for leaf in np.flatnonzero(unit >> 8 & 1).tolist():
            start = int(units[nodes[leaf]]) & 0x7FFFFFFF
            rules[spelled[leaf].decode()] = results[start : results.index(b"\0", start)].decode()
    return rules


def _one_of(chars: set[str]) -> str:
    return "[" + "".join(map(re.escape, sorted(chars))) + "]"


class Normaliser:
    """Rewrites texts by rules. With `trim`, blanks at both ends go and runs of blanks become one."""

    def __init__(self, rules: dict[str, str], trim: bool = False):
        self.rules, self.trim = rules, trim
        self.longest = max(map(len, rules), default=0)
        later = {c for r in rules for c in r[1:]}
        alone, first = {r for r in rules if len(r) == 1}, {r[0] for r in rules if len(r) > 1}
        # A rule that begins in one of these runs also ends in it, so all other text is passed over.
        runs = [f"{_one_of(alone)}{_one_of(later)}*" if later else _one_of(alone)] * bool(alone) + [f"{_one_of(first)}{_one_of(later)}+"] * bool(first)
        self.runs = re.compile("|".join(runs)) if runs else None

    def _rewrite(self, run: re.Match) -> str:
        text, at, out = run[0], 0, []
        while at < len(text):
            size = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at : at + n] in self.rules), 0)
            out.append(self.rules[text[at : at + size]] if size else text[at])
            at += size or 1
        return "".join(out)

    def __call__(self, text: str) -> str:
        if self.runs:
            text = self.runs.sub(self._rewrite, text)
        return re.sub("  +", " ", text).lstrip(" ").rstrip(" ▁") if self.trim else text
