"""Word and shingle hashing of whole texts, vectorised over a batch of documents.

A batch of texts is joined to one UTF-8 byte array and cut into words by byte class,
so no Python string is made per word. A word's hash is a polynomial of its bytes
modulo 2**64, taken from running sums; two different words share a hash with a
chance of about 2**-64, which the callers accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes hashed at a time; a block ends at a separator, so only a single longer word exceeds it.
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each unsigned 64-bit value over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for ``n`` positions at least."""
    if n > BLOCK * 2:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if "up" not in _cache:
        _cache["up"], _cache["down"] = _powers(_BASE, BLOCK * 2), _powers(_INVERSE, BLOCK * 2)
    return _cache["up"], _cache["down"]


def _byte_values() -> np.ndarray:
    """A random value per byte; A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


def hash_words(texts: Iterable[str | None], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and the index of each text's first word (one more at the end).

    A-Z count as a-z. A null or empty text has no words.
    """
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded), np.uint8)
    starts_at = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=starts_at[1:])
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    hashes, begins, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        inside = is_word[data[at:end]]
        if end < len(data) and inside[-1]:
            gaps = np.flatnonzero(~inside)
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word fills the block: go on to its end
                while end < len(data) and is_word[data[end]]:
                    end += 1
            inside = is_word[data[at:end]]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        up, down = _tables(end - at + 1)
        running = np.zeros(end - at + 1, np.uint64)
        np.cumsum(_VALUES[data[at:end]] * up[: end - at], out=running[1:])
        hashes.append(mix((running[last] - running[first]) * down[first]))
        begins.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(encoded) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), starts_at)


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles of ``size`` words as sorted 64-bit hashes.

    A text with fewer words gives its whole word sequence as one shingle; one without
    words gives an empty set.
    """
    words, starts = hash_words(texts)
    combined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        combined = combined * np.uint64(_BASE) + words[k : k + len(combined)]
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(combined[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            value = b - a
            for w in words[a:b].tolist():
                value = (value * _BASE + w) % (1 << 64)
            yield np.array([value], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
