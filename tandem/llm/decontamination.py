"""Passages of a benchmark inside a training corpus, found with a positional inverted index.

The corpus is indexed in segments, each over whole documents: for every word of the
segment, the sorted list of positions where it stands. The index is stored and can be
searched for any number of benchmarks.

A benchmark item is searched window by window (ten consecutive words; a shorter item is
one window). In a segment, windows with a missing word are dropped at once. For the
rest, the rarest word's positions, moved by its place in the window, are the candidate
beginnings; the other words' lists thin them out, rarest first. What is left are exact
phrase matches. With ``slop``, places are found too where all the window's words stand
close together in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.llm.tables import in_blocks, in_frames, read_table, stored
from tandem.llm.words import NOT_ALPHANUMERIC, hash_words

WINDOW_WORDS = 10
#: Characters of benchmark text sent to the tasks at a time; a larger benchmark takes several searches of the index.
QUERY_CHARS = 8_000_000

INDEX_SCHEMA = (
    "doc_ids array<long>, first_positions array<long>, n_words array<long>, "
    "terms binary, list_starts binary, positions binary"
)


def _segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index one block of documents per row. A free position between documents keeps phrases inside them."""
    for frame in in_blocks(frames):
        words, first = hash_words(frame["text"], NOT_ALPHANUMERIC)
        counts = np.diff(first)
        positions = np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(words, kind="stable")
        terms, starts = np.unique(words[order], return_index=True)
        yield pd.DataFrame({
            "doc_ids": [frame["doc_id"].to_numpy()],
            "first_positions": [first[:-1] + np.arange(len(counts))],
            "n_words": [counts],
            "terms": [terms.tobytes()],
            "list_starts": [np.append(starts, len(words)).astype(np.uint32).tobytes()],
            "positions": [positions[order].astype(np.uint32).tobytes()],
        })


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index over ``docs(doc_id, text)``. Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z."""
    return stored(in_frames(docs.select("doc_id", "text"), _segments, INDEX_SCHEMA))


def windows_of(words: np.ndarray, size: int) -> np.ndarray:
    """All runs of ``size`` words, or the whole item if it is shorter."""
    return np.lib.stride_tricks.sliding_window_view(words, min(size, len(words)))


def _contains(positions: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = positions.searchsorted(wanted)
    at[at == len(positions)] = 0
    return positions[at] == wanted


def _phrases(lists: list[np.ndarray]) -> np.ndarray:
    """Positions where words with these position lists follow each other."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    begins = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(begins):
            break
        begins = begins[_contains(lists[k], begins + k)]
    return begins


def _together(lists: list[np.ndarray], span: int) -> np.ndarray:
    """Beginnings of runs of ``span`` positions in which every word with these lists stands."""
    lists = sorted(lists, key=len)
    begins = np.unique(lists[0][:, None] - np.arange(span))
    for positions in lists[1:]:
        at = positions.searchsorted(begins)
        near = np.append(positions, np.iinfo(np.int64).max)[at]
        begins = begins[near < begins + span]
    return begins


def _merged(begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    order = np.argsort(begins)
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], begins[1:] > ends[:-1])))
    yield from zip(begins[new].tolist(), ends[np.append(new[1:], len(begins)) - 1].tolist(), strict=True)


def _search(
    frames: Iterator[pd.DataFrame], items: list[tuple[str | None, np.ndarray]], slop: int | None
) -> Iterator[pd.DataFrame]:
    """``items``: each item's id and its windows as a matrix of word hashes."""
    wanted, back = np.unique(np.concatenate([w.ravel() for _, w in items]), return_inverse=True)
    edges = np.cumsum([0, *(w.size for _, w in items)])
    shaped = [(i, back[a:b].reshape(w.shape)) for (i, w), a, b in zip(items, edges[:-1], edges[1:], strict=True)]
    for segment in (row for frame in frames for row in frame.itertuples()):
        terms = np.frombuffer(segment.terms, np.uint64)
        starts = np.frombuffer(segment.list_starts, np.uint32)
        positions = np.frombuffer(segment.positions, np.uint32)
        firsts = np.asarray(segment.first_positions)
        if not len(terms):
            continue
        at = terms.searchsorted(wanted)
        at[at == len(terms)] = 0
        there = terms[at] == wanted
        lists: dict[int, np.ndarray] = {}

        def postings(word: int) -> np.ndarray:
            if word not in lists:
                k = at[word]
                lists[word] = positions[starts[k] : starts[k + 1]].astype(np.int64)
            return lists[word]

        rows = []
        for item, windows in shaped:
            found: dict[str, tuple[list, list]] = {"phrase": ([], []), "proximity": ([], [])}
            for window in windows[there[windows].all(axis=1)].tolist():
                begins = _phrases([postings(w) for w in window])
                found["phrase"][0].append(begins)
                found["phrase"][1].append(begins + len(window))
                if slop is not None:
                    begins = _together([postings(w) for w in set(window)], len(window) + slop)
                    doc = firsts.searchsorted(begins, "right") - 1
                    ends = begins + len(window) + slop
                    inside = (doc >= 0) & (doc == firsts.searchsorted(ends - 1, "right") - 1)
                    found["proximity"][0].append(begins[inside])
                    found["proximity"][1].append(ends[inside])
            for kind, (begins, ends) in found.items():
                if sum(map(len, begins)):
                    for begin, end in _merged(np.concatenate(begins), np.concatenate(ends)):
                        doc = int(firsts.searchsorted(begin, "right")) - 1
                        rows.append((segment.doc_ids[doc], item, kind, begin - firsts[doc], end - firsts[doc]))
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "kind", "begin", "end"], dtype=object)


def benchmark_matches(
    index: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS, slop: int | None = None
) -> DataFrame:
    """Where windows of ``benchmark(item_id, text)`` stand in the indexed documents.

    Returns ``doc_id``, ``item_id`` (text), ``kind`` (``phrase``, or ``proximity`` if
    ``slop`` is given: all words within ``slop`` more words than the window has, in any
    order), and the word range ``begin`` to ``end`` (exclusive); overlapping ranges of
    one item are one. An item without words has no window.
    """
    spark = index.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // QUERY_CHARS))
    schema = "doc_id long, item_id string, kind string, begin long, end long"
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        words, first = hash_words([r["text"] for r in rows], NOT_ALPHANUMERIC)
        items = [
            (r["item_id"], windows_of(words[a:b], window_words))
            for r, a, b in zip(rows, first[:-1], first[1:], strict=True) if b > a
        ]
        if items:
            found = found.union(in_frames(index, lambda frames, items=items: _search(frames, items, slop), schema))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each of ``docs(doc_id, text)`` stands in the benchmark.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of any window), ``n_items`` and ``items_sha256`` (the items with such
    windows, sorted as text and joined by commas) and ``contaminated``. A null or empty
    text has no words. ``doc_id`` names one text; repeated rows each get its result.
    """
    index = positional_index(docs)
    matches = benchmark_matches(index, benchmark, window_words=window_words)
    earlier = Window.partitionBy("doc_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("end").over(earlier), F.lit(0))
    per_doc = (
        matches.where("doc_id IS NOT NULL")
        .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", seen)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    sizes = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("doc")).select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(per_doc, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the ``documents`` table by the ``benchmark`` table."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
