"""SentencePiece segmentation as the cheapest path through a weighted transducer.

The machine reads characters and writes piece ids. It is compiled from three parts:

* the normaliser: the model's own character map, if it has one, rewrites characters; then a blank becomes the
  word mark U+2581, and one mark is put before the text;
* the pieces: a path for each piece of the vocabulary, with a weight at its end;
* byte fallback: a character that no piece holds is written as the byte pieces of its UTF-8 form.

Weights add up along a path and the path of least weight wins (the tropical semiring). In a unigram
model a piece weighs its negative score. In a merge (BPE) model a piece weighs nothing where merging
by rank would leave it standing after the piece before it, and infinity elsewhere; exactly one path
of finite weight is left, the one the merges make.

Composition with the texts is lazy and deterministic: a state holds every piece begun but not yet
ended, with the weight it has over the best path. States are made when a text first needs them and
kept in a table, so nearly every later character costs one table look-up, done for all words of a
batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from loanfeed.llm.normaliser import Normaliser, read_rules

MARK = "▁"
UNKNOWN = -1  # the output of a character that no piece holds
BEGIN = -2  # stands before the first piece of a word
FREQUENT = 80  # symbols with a column of their own in the table of arcs
GROWTH = 20_000  # rows added to the table at a time
MAX_STATES = 200_000  # the table is begun anew beyond this, which bounds its memory


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id; None for control, unknown and byte pieces. `byte_ids` has the 256 byte pieces."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]
    merges: bool = True
    normalise: Normaliser = Normaliser({})

    @classmethod
    def parse(cls, model: bytes) -> "Vocabulary":
        """Read a SentencePiece model. Models without a leading word mark, or that keep blanks as they are, are refused."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if not norm.add_dummy_prefix or not norm.escape_whitespaces:
            raise ValueError("only models with a leading word mark and blanks written as marks are supported")
        sp = SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        plain = [not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)) for i in range(n)]
        return cls([sp.id_to_piece(i) if plain[i] else None for i in range(n)], [sp.get_score(i) for i in range(n)],
                   [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], trainer.model_type == trainer.BPE,
                   Normaliser(read_rules(norm.precompiled_charsmap), norm.remove_extra_whitespaces))


@dataclass
class Transducer:
    vocabulary: Vocabulary
    _valid: dict = field(default_factory=dict)

    def __post_init__(self):
        v = self.vocabulary
        self.rank = {p: (-s, i) for i, (p, s) in enumerate(zip(v.pieces, v.scores, strict=True)) if p}
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [UNKNOWN]
        for piece, (_, i) in self.rank.items():
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(UNKNOWN)
                node = self.children[node][c]
            self.ends[node] = i
        if any(MARK in p.lstrip(MARK) for p in self.rank):
            raise ValueError("a piece that spans words can't be used: words are read apart")
        # Symbols, the most frequent characters first: single characters are ranked by how common they are.
        known = sorted({c for p in self.rank for c in p}, key=lambda c: self.rank.get(c, (np.inf, 0)))
        known.sort(key=lambda c: c != MARK)
        self.symbols = ["", *known]
        self.symbol_of = np.zeros(0x110000, np.int32)
        self.symbol_of[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
        self.symbol_of[ord(" ")] = self.symbol_of[ord(MARK)]
        self.unknown_cost = max((-s for p, s in zip(v.pieces, v.scores, strict=True) if p), default=0.0) + 10
        self.length = np.array([len(p) if p else 1 for p in v.pieces] + [1], np.int64)  # the last: unknown
        self._restart()

    def _restart(self) -> None:
        self.ids: dict[tuple, int] = {}
        self.begun: dict[tuple, tuple] = {}  # begun pieces, which many states share
        self.states: list[tuple] = []
        self.table = np.full((GROWTH, FREQUENT), -1, np.int32)
        self.emits = np.full(GROWTH, UNKNOWN, np.int32)
        self.rare: dict[tuple[int, int], int] = {}
        self._state(((0, BEGIN, 0.0),), BEGIN)

    def _state(self, open_pieces: tuple, emit: int) -> int:
        open_pieces = tuple([self.begun.setdefault(p, p) for p in open_pieces])
        key = (open_pieces, emit)
        if key not in self.ids:
            self.ids[key] = s = len(self.states)
            self.states.append(open_pieces)
            if s == len(self.emits):
                self.table = np.concatenate([self.table, np.full((GROWTH, FREQUENT), -1, np.int32)])
                self.emits = np.concatenate([self.emits, np.full(GROWTH, UNKNOWN, np.int32)])
            self.emits[s] = emit
        return self.ids[key]

    def merged(self, text: str) -> list[str]:
        """Merge neighbours whose union is a piece, the best-ranked and then leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            score, at = min((self.rank[p][0], i) if (p := a + b) in self.rank else (np.inf, i)
                            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def weight(self, before: int, piece: int) -> float:
        """Of writing `piece` after `before`."""
        v = self.vocabulary
        if not v.merges:
            return -v.scores[piece]
        key = (before, piece)
        if key not in self._valid:
            left = [v.pieces[before]] if before >= 0 else []
            self._valid[key] = self.merged("".join([*left, v.pieces[piece]])) == [*left, v.pieces[piece]]
        return 0.0 if self._valid[key] else np.inf

    def _arc(self, state: int, symbol: int) -> int:
        """Follow one character from a state, making the state it leads to if that is new."""
        c, open_pieces = self.symbols[symbol], self.states[state]
        going, best, emit = [], np.inf, UNKNOWN
        for node, before, over in open_pieces:
            if (child := self.children[node].get(c)) is not None:
                going.append((child, before, over))
                if (piece := self.ends[child]) >= 0 and (w := over + self.weight(before, piece)) < best:
                    best, emit = w, piece
        if best == np.inf:  # the character stands alone, after the best path up to it
            best = open_pieces[-1][2] + self.unknown_cost
        kept = tuple((n, b, round(w - best, 6) if not self.vocabulary.merges else 0.0) for n, b, w in going if self.children[n])
        return self._state((*kept, (0, emit if self.vocabulary.merges else BEGIN, 0.0)), emit)

    def _follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        frequent = symbols < FREQUENT
        out = np.where(frequent, self.table[states, np.where(frequent, symbols, 0)], -1)
        if len(missing := np.flatnonzero(out < 0)):
            pairs, which = np.unique(states[missing].astype(np.int64) << 32 | symbols[missing], return_inverse=True)
            found = np.empty(len(pairs), np.int32)
            for k, pair in enumerate(pairs.tolist()):
                s, c = pair >> 32, pair & 0xFFFFFFFF
                if c < FREQUENT:
                    found[k] = to = self._arc(s, c)
                    self.table[s, c] = to
                else:
                    if (s, c) not in self.rare:
                        self.rare[s, c] = self._arc(s, c)
                    found[k] = self.rare[s, c]
            out[missing] = found[which]
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's ids begin (one more entry for the end)."""
        if len(self.states) > MAX_STATES:
            self._restart()
        texts = [self.vocabulary.normalise(t) for t in texts]
        chars = np.frombuffer("".join([MARK + t if t else "" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(t) + bool(t) for t in texts], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        if not len(chars):
            return np.zeros(0, np.int32), offsets
        symbols = self.symbol_of[chars]
        mark = symbols == self.symbol_of[ord(MARK)]
        first = mark.copy()
        first[1:] &= ~mark[:-1]
        first[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.append(starts, len(chars)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        # Forward: all words advance by one character at a time; shorter words drop out at the end.
        longer = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        emitted = np.empty(len(chars), np.int32)
        state = np.zeros(len(starts), np.int32)
        for k, n in enumerate(longer.tolist()):
            state = self._follow(state[:n], symbols[starts[:n] + k])
            emitted[starts[:n] + k] = self.emits[state]
        # Backward: from the end of each word, the piece that ends there, then the one before it.
        chosen = np.zeros(len(chars), bool)
        at, begin = starts + lengths - 1, starts
        while len(at):
            chosen[at] = True
            at = at - self.length[emitted[at]]
            left = at >= begin
            at, begin = at[left], begin[left]
        ends = np.flatnonzero(chosen)
        ids = emitted[ends]
        counts = np.ones(len(ids), np.int64)
        if len(odd := np.flatnonzero(ids == UNKNOWN)):
            spelled = [chr(c).encode("utf-8", "replace") for c in chars[ends[odd]].tolist()]
            counts[odd] = [len(b) for b in spelled]
            into = np.repeat(ids == UNKNOWN, counts)
            ids = np.repeat(ids, counts)
            ids[into] = np.array(self.vocabulary.byte_ids, np.int32)[np.frombuffer(b"".join(spelled), np.uint8)]
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids, before[np.searchsorted(ends, offsets)]


def spelling(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes that each piece stands for; none for control pieces."""
    byte_of = {piece: b for b, piece in enumerate(vocabulary.byte_ids)}
    return [bytes([byte_of[i]]) if i in byte_of else (p or "").replace(MARK, " ").encode() for i, p in enumerate(vocabulary.pieces)]


def decode(ids: list[int], spelled: list[bytes]) -> str:
    """The text that ids stand for, without the leading word mark; broken byte runs become U+FFFD."""
    text = b"".join([spelled[i] for i in ids]).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " else text
