"""Removal of long passages that recur anywhere in a corpus, by merging Burrows-Wheeler transforms.

Two equal passages of ``length`` bytes have their smallest byte group (by a hash), the
*anchor*, in the same place. So only stretches of text around an anchor that occurs more
than once can hold repeats, and stretches with one anchor can be compared by themselves:

1. Each document is cut into stretches: an anchor with all the passages it stands for.
   Equal stretches are counted, and one of them stands for all.
2. Stretches whose anchor recurs are dealt to tasks by anchor. A task sorts the suffixes
   of each shard of them into a Burrows-Wheeler transform, then merges the transforms:
   starting from the shards one after the other, each pass reads the preceding symbols
   in the current order and so refines the interleaving by one symbol. A border between
   rows that appears in pass h means a common prefix of h - 1 symbols. Suffixes are never
   sorted again.
3. After ``length`` bytes' worth of passes, rows without a border between them are equal
   passages. They are marked in every document that holds the stretch, and the bytes they
   cover are removed.

A symbol is a run of bytes (100 by default) under a 64-bit hash, and a suffix continues
after each whole symbol, so every byte position is a suffix and few passes are needed.
An anchor with more stretches than one task should hold is dealt to several. Each of
them hands on one of every kind of passage it has seen, as packed hashes, and those are
compared in a second round, dealt by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.tables import in_blocks, in_frames, read_table, stored
from tandem.llm.words import _BASE, _INVERSE, _powers, mix

LENGTH = 400
ANCHOR_BYTES = 64
SYMBOL_BYTES = 100
#: Passages looked at together; a longer text is taken in overlapping steps.
_STEP = 1 << 20
#: Bytes of stretches that one merge holds, and that one of its shards holds.
MERGE_BYTES, SHARD_BYTES = 1_000_000, 250_000
#: What a task hands on about a passage: its hash, and where in which stretch it begins.
_HANDED_ON = np.dtype([("passage", "<u8"), ("stretch", "<i8"), ("begin", "<i4")])
#: Different stretches with one anchor that one task compares.
MOST_STRETCHES = 1_500
_NO_ID = -(1 << 63)

_tables: dict[str, np.ndarray] = {}


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the factors that move a difference of them to position 0."""
    n = len(data) + 1
    if len(_tables.get("up", ())) < n:
        size = max(n, 1 << 16)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    out = np.zeros(n, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _tables["up"][: n - 1], out=out[1:])
    return out, _tables["down"]


def stretches(data: np.ndarray, length: int, anchor_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's passages into runs with one anchor.

    Returns, per run, hashes of its anchor and of all its bytes, and where its first and
    its last passage begin. A text shorter than a passage has none.
    """
    parts = []
    width = length - anchor_bytes + 1
    for at in range(0, max(0, len(data) - length + 1), _STEP):
        part = data[at : at + _STEP + length - 1]
        running, down = _running(part)
        groups = mix((running[anchor_bytes:] - running[:-anchor_bytes]) * down[: len(part) - anchor_bytes + 1])
        low = np.uint64((1 << 22) - 1)
        keyed = (groups & ~low) | np.arange(len(groups), dtype=np.uint64)
        rows = np.append(keyed, np.full(-len(keyed) % width, ~np.uint64(0))).reshape(-1, width)
        forward = np.minimum.accumulate(rows, axis=1).ravel()
        backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        passages = len(part) - length + 1
        anchor = (np.minimum(backward[:passages], forward[width - 1 : width - 1 + passages]) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], passages) - 1
        whole = mix((running[last + length] - running[first]) * down[first] + (last - first).astype(np.uint64))
        parts.append((groups[anchor[first]], whole, first + at, last + at))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


class _Shard:
    """The Burrows-Wheeler transform of some stretches.

    A stretch is ``SYMBOL_BYTES`` strings of symbols, one for each way to begin, and each
    string has an end mark of its own. Rows are sorted completely, end marks first.
    """

    def __init__(self, symbols: np.ndarray, follows: np.ndarray, positions: np.ndarray):
        """``follows``: for each suffix, the index of the one a symbol later, or -1 at the end of a string."""
        n = len(symbols)
        last = np.flatnonzero(follows < 0)
        self.ends = len(last)
        follows = follows.copy()
        follows[last] = n + np.arange(self.ends)
        follows = np.append(follows, n + np.arange(self.ends))
        rank = np.append(symbols + self.ends, np.arange(self.ends)).astype(np.uint64)
        step = follows
        while True:  # each time, ranks count twice as many symbols
            keys = rank << np.uint64(32) | rank[step]
            order = np.argsort(keys)
            new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
            rank[order] = new
            if new[-1] == len(keys) - 1:
                break
            step = step[step]
        #: The symbol before each row's suffix; -1 if the suffix begins its string.
        before = np.full(n + self.ends, -1, np.int64)
        before[follows[:n]] = symbols
        self.before = before[order]
        #: Where each row's suffix begins; -1 for end marks.
        self.positions = np.append(positions, np.full(self.ends, -1))[order]


def merge(shards: list[_Shard], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows into the order of their first ``passes`` symbols.

    Returns each row's position and how many symbols, up to ``passes``, its suffix has in
    common with the row above.
    """
    before = np.concatenate([s.before for s in shards])
    bases = np.cumsum([0, *(len(s.before) for s in shards)])
    ends = np.repeat(np.arange(len(shards)), [s.ends for s in shards])
    source = np.repeat(np.arange(len(shards)), np.diff(bases))
    rows = np.arange(len(before))
    common = np.full(len(before), passes)
    common[0] = 0
    block = np.zeros(len(before), np.int64)
    for done in range(passes):
        symbols = before[rows]
        inner = np.flatnonzero(symbols >= 0)
        keys = np.sort(symbols[inner].astype(np.uint64) << np.uint64(32) | inner.astype(np.uint64))
        came_from = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        symbol = (keys >> np.uint64(32)).astype(np.int64)
        # end marks all differ and stay where they are, first
        source = np.concatenate((ends, source[came_from]))
        border = np.ones(len(source), bool)
        border[len(ends) + 1 :] = (np.diff(symbol) != 0) | (np.diff(block[came_from]) != 0)
        common[border & (common == passes)] = done
        block = np.cumsum(border)
        rows = np.empty(len(source), np.int64)
        for shard, base in enumerate(bases[:-1]):
            own = np.flatnonzero(source == shard)
            rows[own] = base + np.arange(len(own))
    return np.concatenate([s.positions for s in shards])[rows], common


def repeated_passages(
    texts: list[bytes], counts: list[int], length: int = LENGTH, symbol_bytes: int = SYMBOL_BYTES, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which passages recur among texts, text ``i`` standing for ``counts[i]`` equal ones.

    Returns the texts joined, as bytes' beginnings; for every byte whether a repeated
    passage begins there; and the same for the first of each group of equal passages.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    running, down = _running(data)
    left = np.repeat(begins[1:], sizes) - np.arange(len(data))
    positions = np.flatnonzero(left >= symbol_bytes)
    symbols = np.unique((running[positions + symbol_bytes] - running[positions]) * down[positions], return_inverse=True)[1]
    index = np.full(len(data) + symbol_bytes, -1)
    index[positions] = np.arange(len(positions))
    shards = []
    cuts = [0, *(np.flatnonzero(np.diff(begins[:-1] // shard_bytes)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        low, high = np.searchsorted(positions, (begins[a], begins[b]))
        own = positions[low:high]
        if len(own):
            follows = np.where(left[own] >= 2 * symbol_bytes, index[own + symbol_bytes] - low, -1)
            shards.append(_Shard(symbols[low:high], follows, own))
    repeated, leading = np.zeros(len(data), bool), np.zeros(len(data), bool)
    if shards:
        passes = length // symbol_bytes
        order, common = merge(shards, passes)
        group = np.cumsum(common < passes) - 1
        passage = (order >= 0) & (left[order] >= length)
        many = np.repeat(np.array(counts), sizes)
        weight = np.bincount(group, np.where(passage, many[order], 0))
        repeated[order[passage & (weight[group] >= 2)]] = True
        firsts = order[np.flatnonzero(common < passes)]
        firsts = firsts[firsts >= 0]
        leading[firsts[left[firsts] >= length]] = True
    return begins, repeated, leading


def _runs(at: np.ndarray, length: int) -> list[dict]:
    """The byte ranges covered by passages that begin at the ascending positions ``at``."""
    if not len(at):
        return []
    new = np.flatnonzero(np.concatenate(([True], np.diff(at) > length)))
    ends = at[np.append(new[1:], len(at)) - 1] + length
    return [{"begin": a, "end": b} for a, b in zip(at[new].tolist(), ends.tolist(), strict=True)]


def _handed_on(data: bytes, stretch: int, begins: np.ndarray, length: int) -> np.ndarray:
    running, down = _running(np.frombuffer(data, np.uint8))
    out = np.empty(len(begins), _HANDED_ON)
    out["passage"] = mix((running[begins + length] - running[begins]) * down[begins])
    out["stretch"], out["begin"] = stretch, begins
    return out


def remove_repeated(
    docs: DataFrame,
    *,
    length: int = LENGTH,
    anchor_bytes: int = ANCHOR_BYTES,
    symbol_bytes: int = SYMBOL_BYTES,
    most_stretches: int = MOST_STRETCHES,
) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` every byte of a passage that also begins elsewhere.

    A passage is a string of ``length`` bytes of UTF-8 (a multiple of ``symbol_bytes``)
    inside one document. All its occurrences are removed, overlapping ones included.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs) and ``kept``, the remaining bytes, which may end inside a
    character. A null text counts as empty. ``doc_id`` names one text; repeated rows
    repeat each other.
    """
    if length % symbol_bytes or anchor_bytes > length:
        raise ValueError("length must be a multiple of symbol_bytes and at least anchor_bytes")
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("place"), "doc_id", "text")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_blocks(frames):
            found = [stretches(np.frombuffer(_bytes_of(t), np.uint8), length, anchor_bytes) for t in frame["text"]]
            yield pd.DataFrame({
                "place": frame["place"],
                "anchor": [f[0].view(np.int64) for f in found],
                "stretch": [f[1].view(np.int64) for f in found],
                "first": [f[2].astype(np.int32) for f in found],
            })

    cut_docs = stored(
        docs.mapInPandas(cut, "place long, anchor array<long>, stretch array<long>, first array<int>").where(F.size("anchor") > 0)
    )
    occurrences = cut_docs.select("place", F.explode(F.arrays_zip("anchor", "stretch", "first")).alias("s")).select("place", "s.*")
    different = occurrences.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("count"), F.min("place").alias("place"))
    recurring = different.groupBy("anchor").agg(F.sum("count").alias("in_all"), F.count(F.lit(1)).alias("kinds")).where("in_all > 1")
    tasks = F.ceil(F.col("kinds") / F.lit(most_stretches))
    wanted = different.join(recurring, "anchor").groupBy("place").agg(
        F.collect_list(F.struct("anchor", "stretch", "count", tasks.alias("tasks"))).alias("wanted")
    )

    def copy(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_blocks(frames):
            rows = []
            for text, some in zip(frame["text"], frame["wanted"], strict=True):
                data = _bytes_of(text)
                _, stretch, first, last = stretches(np.frombuffer(data, np.uint8), length, anchor_bytes)
                where = dict(zip(stretch.view(np.int64).tolist(), zip(first.tolist(), last.tolist(), strict=True), strict=True))
                for s in some:
                    begin, end = where[s["stretch"]]
                    rows.append((s["anchor"], s["stretch"] % s["tasks"], s["tasks"], s["stretch"], s["count"], data[begin : end + length]))
            yield pd.DataFrame(rows, columns=["anchor", "task", "tasks", "stretch", "count", "data"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(frames, ["anchor", "task"], "data", MERGE_BYTES):
            begins, repeated, leading = repeated_passages(group["data"].tolist(), group["count"].tolist(), length, symbol_bytes)
            bounds = list(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True))
            yield pd.DataFrame({
                "anchor": group["anchor"],
                "task": None,
                "stretch": group["stretch"],
                "runs": [_runs(np.flatnonzero(repeated[a:b]), length) for a, b in bounds],
                "packed": None,
            })
            shared = group["tasks"] > 1
            for (anchor, tasks), part in group[shared].groupby(["anchor", "tasks"]):
                handed = np.concatenate([
                    _handed_on(group["data"][i], group["stretch"][i], np.flatnonzero(leading[slice(*bounds[i])]), length)
                    for i in part.index
                ])
                dealt = (handed["passage"] % np.uint64(tasks)).astype(np.int64)
                yield pd.DataFrame({
                    "anchor": anchor, "task": range(tasks), "stretch": None, "runs": None,
                    "packed": [handed[dealt == k].tobytes() for k in range(tasks)],
                })

    def compare_across(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(frames, ["anchor", "task"], "packed", MERGE_BYTES):
            handed = np.frombuffer(b"".join(group["packed"]), _HANDED_ON)
            _, back, count = np.unique(handed["passage"], return_inverse=True, return_counts=True)
            again = np.sort(handed[count[back] > 1], order=["stretch", "begin"])
            if len(again):
                stretch, first = np.unique(again["stretch"], return_index=True)
                begins = np.split(again["begin"], first[1:])
                yield pd.DataFrame({"stretch": stretch, "runs": [_runs(b, length) for b in begins]})

    runs_type = "runs array<struct<begin:int,end:int>>"
    compared = stored(
        docs.join(wanted, "place").select("text", "wanted")
        .mapInPandas(copy, "anchor long, task long, tasks long, stretch long, count long, data binary")
        .repartition("anchor", "task").sortWithinPartitions("anchor", "task")
        .mapInPandas(compare, f"anchor long, task long, stretch long, {runs_type}, packed binary")
    )
    across = (
        compared.where("packed IS NOT NULL").select("anchor", "task", "packed")
        .repartition("anchor", "task").sortWithinPartitions("anchor", "task")
        .mapInPandas(compare_across, f"stretch long, {runs_type}")
    )
    runs = compared.select("stretch", "runs").where(F.size("runs") > 0).unionByName(across)
    removed = (
        occurrences.select("place", "stretch", "first").join(runs, "stretch")
        .select("place", "first", F.explode("runs").alias("run"))
        .groupBy("place")
        .agg(F.collect_list(F.struct(
            (F.col("first") + F.col("run.begin")).alias("begin"), (F.col("first") + F.col("run.end")).alias("end")
        )).alias("runs"))
    )

    def strip(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_blocks(frames):
            rows = []
            for doc, text, runs in zip(frame["doc_id"], frame["text"], frame["runs"], strict=True):
                data, kept, at, spans = _bytes_of(text), [], 0, 0
                for begin, end in sorted((r["begin"], r["end"]) for r in (runs if runs is not None else ())):
                    if begin > at or not spans:
                        kept.append(data[at:begin])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], dtype=object)

    return in_frames(
        docs.join(removed, "place", "left").select("doc_id", "text", "runs"), strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str], data: str, least: int) -> Iterator[pd.DataFrame]:
    """Join sorted frames and cut them anew, so that rows with equal keys stay together, at ``least`` bytes each but the last."""
    waiting: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        starts = np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1).to_numpy())
        total = frame[data].str.len().cumsum().to_numpy()
        begin = 0
        for cut in starts.tolist():
            new = cut > 0 or not waiting or (waiting[-1][keys].iloc[-1] != frame[keys].iloc[0]).any()
            ready = size + (total[cut - 1] if cut else 0) - (total[begin - 1] if begin else 0)
            if new and ready >= least:
                yield pd.concat([*waiting, frame.iloc[begin:cut]], ignore_index=True)
                waiting, size, begin = [], 0, cut
        waiting.append(frame.iloc[begin:])
        size += int(total[-1] - (total[begin - 1] if begin else 0)) if len(frame) else 0
    if size:
        yield pd.concat(waiting, ignore_index=True)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each text of the ``documents`` table."""
    return remove_repeated(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
