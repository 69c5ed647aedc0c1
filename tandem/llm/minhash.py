"""MinHash signatures of shingle sets: many universal hash permutations in vectorised numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tandem.llm.words import mix

#: Shingles hashed at a time, so that one step's values stay in the CPU's cache.
_STEP = 1024
#: Signature value of an empty set in every position.
EMPTY = np.uint32(0xFFFFFFFF)


def permutations(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """``count`` pairs (odd factor, summand) of the hash ``factor * x + summand`` modulo 2**32."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors[:, None], rng.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]


def signatures(sets: Sequence[np.ndarray], count: int, seed: int = 7) -> np.ndarray:
    """One row of ``count`` minima per set of 64-bit shingle hashes; all :data:`EMPTY` for an empty set."""
    factors, summands = permutations(count, seed)
    out = np.full((len(sets), count), EMPTY, np.uint32)
    for row, shingles in zip(out, sets, strict=True):
        high = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(high), _STEP):
            np.minimum(row, (factors * high[at : at + _STEP] + summands).min(axis=1), out=row)
    return out


def band_keys(signature_rows: np.ndarray, bands: int) -> np.ndarray:
    """Per signature, one 64-bit key for each of ``bands`` equal runs of its positions."""
    n, count = signature_rows.shape
    parts = signature_rows.reshape(n, bands, count // bands).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands)).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, k])
    return keys.view(np.int64)


def low_bytes(signature_rows: np.ndarray) -> np.ndarray:
    """One byte per position of each signature. Different values share it with a chance of 1 in 256."""
    return (signature_rows & np.uint32(0xFF)).astype(np.uint8)
