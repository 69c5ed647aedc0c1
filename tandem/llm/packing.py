"""Packing of documents into training sequences of several context sizes.

Each document becomes its token ids and an end id. Ids that fill a longest window are
cut off as windows; what is left of the document goes to the tier of the smallest
context that holds it. Tiers are packed from the longest: a window opens with the
longest piece of its tier, its gap takes the longest fitting pieces of shorter tiers,
and what is still free takes the head of one more piece, so windows are full. The last
pieces of a block become windows whose lengths are powers of two. No sequence needs
padding.

Documents are packed in blocks of a bounded number of tokens inside the task that reads
them, so nothing is shuffled and memory does not grow with the table. Within a block,
windows are dealt to step groups so that the groups hold about the same number of tokens.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.pieces import Memo, Merger, split
from tandem.llm.tables import in_blocks, in_frames, read_table

TIERS = (256, 512, 1024, 2048)
END_ID = 1
#: Tokens packed together; a longer document makes a longer block.
BLOCK_TOKENS = 1_000_000
#: Tokens of one training step.
STEP_TOKENS = 65_536

#: A run of one document's ids: (length, document, start).
Piece = tuple[int, int, int]

SCHEMA = (
    "sequence_id long, sequence_length long, step_group long, offset long, "
    "doc_id long, start long, length long, doc_tokens long, ids binary"
)


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer; equal to the library, special strings included."""

    #: Ids kept for seen pieces before the memo starts anew.
    POOL = 8_000_000

    def __init__(self, tokenizer_json: str):
        self._merger = Merger(tokenizer_json)
        self._memo = Memo(self._resolve)
        self._pool, self._used = np.zeros(self.POOL, np.uint32), 0

    def _resolve(self, pieces: list[str]) -> np.ndarray:
        """Store each piece's ids; a value holds where they begin and, in its low 24 bits, how many they are."""
        out = np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            ids = [token.id for token in self._merger.merge(piece)]
            if self._used + len(ids) > len(self._pool):
                self._pool = np.concatenate((self._pool, np.zeros(max(self.POOL, len(ids)), np.uint32)))
            self._pool[self._used : self._used + len(ids)] = ids
            out[i] = self._used << 24 | len(ids)
            self._used += len(ids)
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null one."""
        if self._used > self.POOL * 3 // 4:
            self._memo.clear()
            self._pool, self._used = np.zeros(self.POOL, np.uint32), 0
        whole = {i for i, t in enumerate(texts) if t and self._merger.has_special(t)}
        pieces = split(["" if t is None or i in whole else t for i, t in enumerate(texts)], keep_white_space=True)
        values = self._memo.look_up(pieces)
        counts = values & 0xFFFFFF
        ends = np.concatenate(([0], np.cumsum(counts)))
        ids = self._pool[np.arange(ends[-1]) + np.repeat((values >> 24) - ends[:-1], counts)]
        cuts = ends[pieces.first]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for i in whole.union(np.flatnonzero(pieces.odd).tolist()):
            out[i] = np.array(self._merger.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return out


@cache
def _encoder(tokenizer_json: str) -> Encoder:
    """One per Python worker, kept between batches."""
    return Encoder(tokenizer_json)


def _tier(length: int, tiers: tuple[int, ...]) -> int:
    return next(t for t in tiers if length <= t)


def _fill(gap: int, shorter: list[list[Piece]]) -> Iterator[Piece]:
    """Take the longest pieces that fit the gap, from the longest tier down."""
    for pool in reversed(shorter):
        while gap and (at := bisect_right(pool, (gap, float("inf"), 0))):
            piece = pool.pop(at - 1)
            gap -= piece[0]
            yield piece


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Pack documents of the given token counts into full windows.

    Every id lies in exactly one piece. A window's length is a tier's or, for the last
    few, another power of two.
    """
    longest = tiers[-1]
    windows: list[list[Piece]] = []
    pools: dict[int, list[Piece]] = {t: [] for t in tiers}
    for doc, n in enumerate(lengths):
        whole = n // longest * longest
        windows += [[(longest, doc, start)] for start in range(0, whole, longest)]
        if n > whole:
            pools[_tier(n - whole, tiers)].append((n - whole, doc, whole))
    for pool in pools.values():
        pool.sort()
    for k in reversed(range(len(tiers))):
        shorter = [pools[t] for t in tiers[:k]]
        while pools[tiers[k]]:
            window = [pools[tiers[k]].pop()]
            gap = tiers[k] - window[0][0]
            for piece in _fill(gap, shorter):
                window.append(piece)
                gap -= piece[0]
            while gap and (pool := next((p for p in [*shorter, pools[tiers[k]]] if p), None)):
                length, doc, start = pool.pop()
                taken = min(gap, length)
                window.append((taken, doc, start))
                gap -= taken
                if length > taken:
                    insort(pools[_tier(length - taken, tiers)], (length - taken, doc, start + taken))
            windows += [window] if not gap else _powers_of_two(window)
    return windows


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal pieces out to windows whose lengths are the powers of two that add up to theirs."""
    left, total = pieces[::-1], sum(p[0] for p in pieces)
    while total:
        size = 1 << total.bit_length() - 1
        total -= size
        window = []
        while size:
            length, doc, start = left.pop()
            taken = min(size, length)
            window.append((taken, doc, start))
            size -= taken
            if length > taken:
                left.append((length - taken, doc, start + taken))
        yield window


def step_groups(window_lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group per window, so that groups hold about ``step_tokens`` and differ little: longest first, to the emptiest group."""
    groups = [(0, g) for g in range(-(-sum(window_lengths) // step_tokens))]
    out = [0] * len(window_lengths)
    for w in sorted(range(len(window_lengths)), key=lambda w: -window_lengths[w]):
        load, out[w] = groups[0]
        heapq.heapreplace(groups, (load + window_lengths[w], out[w]))
    return out


def _packed(
    doc_ids: list, ids: list[np.ndarray], tiers: tuple[int, ...], step_tokens: int, next_sequence: int, next_group: int
) -> pd.DataFrame:
    windows = pack([len(i) for i in ids], tiers)
    sizes = [sum(p[0] for p in w) for w in windows]
    rows = []
    for sequence, (window, size, group) in enumerate(zip(windows, sizes, step_groups(sizes, step_tokens), strict=True)):
        offset = 0
        for length, doc, start in window:
            rows.append((
                next_sequence + sequence, size, next_group + group, offset,
                doc_ids[doc], start, length, len(ids[doc]), ids[doc][start : start + length].tobytes(),
            ))
            offset += length
    return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")], dtype=object)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int = END_ID,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences; other columns are ignored.

    Returns one row per piece: its sequence with length and step group, the piece's
    ``offset`` there, its document with ``start``, ``length`` and the document's
    ``doc_tokens`` (end id included), and ``ids`` as little-endian unsigned 32-bit
    values. A null or empty text is its end id alone. Repeated rows are packed each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4")

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_json)
        sequence = group = TaskContext.get().partitionId() << 40
        doc_ids: list = []
        ids: list[np.ndarray] = []
        waiting = 0

        def flush() -> pd.DataFrame:
            nonlocal sequence, group, waiting
            out = _packed(doc_ids, ids, tiers, step_tokens, sequence, group)
            sequence, group, waiting = int(out["sequence_id"].max()) + 1, int(out["step_group"].max()) + 1, 0
            doc_ids.clear()
            ids.clear()
            return out

        for frame in in_blocks(frames):
            for doc, encoded in zip(frame["doc_id"].tolist(), encoder.encode(frame["text"].tolist()), strict=True):
                doc_ids.append(doc)
                ids.append(np.concatenate((encoded, end)))
                waiting += len(encoded) + 1
                if waiting >= block_tokens:
                    yield flush()
        if ids:
            yield flush()

    return in_frames(docs.select("doc_id", "text"), packed, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the ``documents`` table lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "sequence_length", "step_group",
    )
