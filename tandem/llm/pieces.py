"""Cutting texts into the pieces that a BPE vocabulary merges, vectorised over a batch.

BPE tokenizers first split a text by a pattern (contractions, runs of letters, digits,
other characters, white space) and then merge within each piece. Most pieces recur, so
the split and a hash per piece are computed on arrays of code points, and only pieces
not seen before go to the tokenizer library.

The arrays cover the scripts in :data:`SCRIPTS`. A text with any other character, or
with the string of a special token, is left to the library as a whole.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from tokenizers import Tokenizer

from tandem.llm.words import _powers, mix

#: First and last code point: Latin, Cyrillic, general punctuation, euro sign, kana, Han.
SCRIPTS = [(0x00, 0x24F), (0x410, 0x44F), (0x2010, 0x2027), (0x20AC, 0x20AC), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x4E00, 0x9FA5)]
#: Its lower case is two characters.
_LEFT_OUT = [0x130]
_WHITE, _LETTER, _NUMBER, _OTHER, _ODD = 1, 2, 3, 4, 5
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE, _APOSTROPHE = 0x20, 0x27


def _classes() -> np.ndarray:
    out = np.full(0x110000, _ODD, np.uint8)
    for low, high in SCRIPTS:
        for c in range(low, high + 1):
            kind = unicodedata.category(chr(c))
            white = chr(c).isspace() and not 0x1C <= c <= 0x1F
            out[c] = _WHITE if white else {"L": _LETTER, "N": _NUMBER}.get(kind[0], _OTHER)
    out[_LEFT_OUT] = _ODD
    return out


_tables: dict[str, np.ndarray] = {}


def _table(name: str, n: int = 0) -> np.ndarray:
    if name == "class":
        if name not in _tables:
            _tables[name] = _classes()
        return _tables[name]
    if len(_tables.get(name, ())) < n:
        _tables[name] = _powers(_BASE if name == "up" else _INVERSE, n)
    return _tables[name]


@dataclass
class Pieces:
    """Pieces of a batch of texts: ``joined[starts[i]:ends[i]]``, text ``t`` having ``first[t]`` up to ``first[t + 1]``."""

    joined: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    #: Texts that only the library may encode; they have no pieces here.
    odd: np.ndarray


def split(texts: list[str], keep_white_space: bool) -> Pieces:
    """Cut texts into pieces.

    With ``keep_white_space``, a space belongs to the piece after it, other white space
    makes pieces of its own, and digits run together. Without, white space only
    separates, and every digit is a piece.
    """
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _table("class")[chars]
    kind[bounds[1:] - 1] = 0
    odd_at = np.flatnonzero(kind == _ODD)
    odd = np.zeros(len(texts), bool)
    if len(odd_at):
        odd[np.searchsorted(bounds, odd_at, "right") - 1] = True
        for t in np.flatnonzero(odd).tolist():
            kind[bounds[t] : bounds[t + 1]] = 0
    before = np.concatenate(([np.uint8(0)], kind[:-1]))
    after = np.concatenate((kind[1:], [np.uint8(0)]))
    begins = kind != before
    if keep_white_space:
        begins &= (before != _WHITE) | (np.concatenate(([0], chars[:-1])) != _SPACE)
        begins |= (kind == _WHITE) & (after >= _LETTER)
        inside = kind != 0
    else:
        begins |= kind == _NUMBER
        inside = kind >= _LETTER
    begins &= inside
    at = np.flatnonzero((chars == _APOSTROPHE) & begins & (after == _LETTER))
    if len(at):
        one, two = chars[at + 1], chars[np.minimum(at + 2, len(chars) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        at, width = at[short | long], np.where(short, 2, 3)[short | long]
        begins[at + 1] = False
        rest = at + width
        begins[rest[kind[rest] == _LETTER]] = True
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(begins | ~inside)  # a piece ends at the next piece or gap
    ends = np.append(stops, len(chars))[np.searchsorted(stops, starts, "right")]
    running = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _table("up", len(chars) + 1)[: len(chars)], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * _table("down", len(chars) + 1)[starts])
    return Pieces(joined, starts, ends, hashes, np.searchsorted(starts, bounds), odd)


class Memo:
    """What the tokenizer made of each piece, in a table of fixed size; a colliding piece replaces an older one."""

    SLOTS = 1 << 21

    def __init__(self, resolve: Callable[[list[str]], np.ndarray]):
        self._resolve = resolve
        self._keys = np.zeros(self.SLOTS, np.uint64)
        self._values = np.zeros(self.SLOTS, np.int64)

    def clear(self) -> None:
        self._keys[:] = 0

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        self._values[slots] = values
        self._keys[slots] = hashes
        # of several that share a slot numpy keeps the last in both arrays

    def look_up(self, pieces: Pieces) -> np.ndarray:
        slots = (pieces.hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        values = self._values[slots]
        missing = np.flatnonzero(self._keys[slots] != pieces.hashes)
        if len(missing):
            new, at, back = np.unique(pieces.hashes[missing], return_index=True, return_inverse=True)
            at = missing[at]
            strings = [pieces.joined[a:b] for a, b in zip(pieces.starts[at].tolist(), pieces.ends[at].tolist(), strict=True)]
            found = self._resolve(strings)
            values[missing] = found[back]
            self.put(new, found)
        return values


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Merger:
    """Merges single pieces with a byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self._characters = byte_characters()

    def merge(self, piece: str) -> list:
        """The library's tokens of one piece."""
        return self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(self._characters))

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)
