"""Near-duplicate groups by MinHash bands with sequential Bayesian verification.

Texts are sets of distinct five-word shingles. Two texts are linked when their sets'
Jaccard similarity is at least the threshold, and linked texts form groups.

1. Each text gets a MinHash signature; its bands are the keys of candidate buckets.
   Texts with equal sets stand as one from here on, however many copies there are.
2. Bands whose buckets hold the same members are kept once. Within each remaining bucket,
   signatures are compared a batch of positions at a time, and a pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold is below
   ``miss`` (uniform prior). Surviving pairs merge into candidate groups. One byte of each
   position is enough for this: equal positions have equal bytes, so no pair is lost.
3. Only the texts of candidate groups are read again, once for each group's block. There,
   every surviving pair that could join two groups is checked on the full shingle sets.
4. A block reports only links that join groups within it, fewer than it has members,
   so the links never grow with the square of a group. Connected components over
   those links are the groups.

With 32 bands of 4 positions, a pair at similarity 0.75 shares no bucket with a chance
of 5 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.minhash import band_keys, low_bytes, signatures
from tandem.llm.tables import in_blocks, in_frames, read_table, stored
from tandem.llm.words import shingle_sets
from tandem.operators.components import connected_components
from tandem.session import stored_table

THRESHOLD_PERCENT = 75
BANDS = 32
POSITIONS = 128
#: Signature positions compared before each look at the posterior.
BATCH = 16
MISS = 1e-6
#: Members that one block holds; a larger bucket or group is compared block against block.
BLOCK_MEMBERS = 2000


@cache
def fewest_matches(threshold_percent: int, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest equal positions at which a pair may still reach the threshold.

    With a uniform prior and ``m`` of ``n`` positions equal, the similarity has the
    posterior Beta(m + 1, n - m + 1); its tail above ``t`` equals the chance of at most
    ``m`` successes in ``n + 1`` trials of chance ``t``.
    """
    t = threshold_percent / 100
    out = []
    for n in range(BATCH, POSITIONS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in in_blocks(frames):
        sets = list(shingle_sets(frame["text"]))
        rows = signatures(sets, POSITIONS)
        yield pd.DataFrame({
            "doc_id": frame["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "digest": [set_digest(s) for s in sets],
            "bands": list(band_keys(rows, BANDS)),
            "print": [p.tobytes() for p in low_bytes(rows)],
        })


def _similar(a: np.ndarray, b: np.ndarray, threshold_percent: int) -> bool:
    """Exact test on two sorted sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < threshold_percent * len(large):
        return False
    at = large.searchsorted(small)
    at[at == len(large)] = 0
    both = int(np.count_nonzero(large[at] == small))
    return 100 * both >= threshold_percent * (len(a) + len(b) - both)


def _block_links(
    ids: list[int], sides: np.ndarray, rows: np.ndarray, floors: tuple[int, ...], similar: Callable[[int, int], bool]
) -> Iterator[tuple[int, int]]:
    """Links that join groups within one block. With two sides, only pairs across them are compared.

    Pairs whose signature ``rows`` survive are linked if ``similar``, given their places, says so.
    """
    root = np.arange(len(ids))
    two_sided = sides.min() != sides.max()
    for i in range(len(ids) - 1):
        open_ = root[i + 1 :] != root[i]
        if two_sided:
            open_ &= sides[i + 1 :] != sides[i]
        others = np.flatnonzero(open_) + i + 1
        matches = np.zeros(len(others), np.int64)
        for batch, floor in enumerate(floors):
            if not len(others):
                break
            span = slice(batch * BATCH, (batch + 1) * BATCH)
            matches = matches + (rows[others, span] == rows[i, span]).sum(axis=1)
            keep = matches >= floor
            others, matches = others[keep], matches[keep]
        for j in others[np.argsort(-matches, kind="stable")].tolist():
            if root[i] != root[j] and similar(i, j):
                root[root == root[j]] = root[i]
                yield ids[i], ids[j]


def _by_block(frames: Iterator[pd.DataFrame], links: Callable[[list, np.ndarray, list], Iterator[tuple[int, int]]], value: str) -> Iterator[pd.DataFrame]:
    """Links of every run of rows with equal (key, low, high); one may span several frames."""

    def members() -> Iterator[tuple]:
        for frame in in_blocks(frames, value):
            yield from zip(
                zip(frame["key"], frame["low"], frame["high"], strict=True),
                frame["rep"].tolist(), frame["side"].tolist(),
                shingle_sets(frame[value]) if value == "text" else frame[value], strict=True,
            )

    found: list[tuple[int, int]] = []
    for _, block in groupby(members(), key=lambda m: m[0]):
        _, ids, sides, values = zip(*block, strict=True)
        found += links(list(ids), np.array(sides), list(values))
        if len(found) > 10_000:
            yield pd.DataFrame(found, columns=["src", "dst"])
            found = []
    yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _in_blocks_of(members: DataFrame, size: Column, block_members: int) -> DataFrame:
    """Deal ``members(key, rep, ...)`` to pairs of blocks of their group; a group of one block has one pair."""
    blocks = F.greatest(F.lit(1), F.ceil(size / F.lit(block_members)))
    return (
        members.withColumn("side", F.pmod(F.xxhash64("rep"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .drop("other", "size")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )


def candidate_groups(classes: DataFrame, *, threshold_percent: int, miss: float, block_members: int) -> DataFrame:
    """Groups of stored ``classes(rep, bands, print)`` that may hold links: ``rep``, ``key`` and ``size`` of its group.

    No link leads out of a group. Representatives without a candidate are left out.
    """
    keys = classes.select("rep", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("rep")).alias("low_half"),
        F.bit_xor(F.xxhash64("rep", F.lit("again"))).alias("high_half"),
    )
    distinct_buckets = buckets.where("size > 1").groupBy("size", "low_half", "high_half").agg(F.min("key").alias("key"))
    members = stored(keys.join(distinct_buckets.select("key", "size"), "key").select("key", "rep", "size"))
    floors = fewest_matches(threshold_percent, miss)

    def survivors(ids: list, sides: np.ndarray, prints: list) -> Iterator[tuple[int, int]]:
        rows = np.frombuffer(b"".join(prints), np.uint8).reshape(len(ids), POSITIONS)
        return _block_links(ids, sides, rows, floors, lambda i, j: True)

    pairs = _in_blocks_of(members.join(classes.select("rep", "print"), "rep"), F.col("size"), block_members).mapInPandas(
        lambda frames: _by_block(frames, survivors, "print"), "src long, dst long"
    )
    groups = connected_components(pairs).select(F.col("node").alias("rep"), F.col("component").alias("key"))
    return stored_table(groups.join(groups.groupBy("key").agg(F.count(F.lit(1)).alias("size")), "key"), "candidates")


def set_digest(shingles: np.ndarray) -> bytes | None:
    """Names a shingle set; an empty one has no name."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def linked_sets(
    docs: DataFrame, sketches: DataFrame, *,
    threshold_percent: int = THRESHOLD_PERCENT, miss: float = MISS, block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Join stored ``sketches(doc_id, digest, bands, print)`` of ``docs(doc_id, text)`` by band and verify the candidates.

    Returns ``digest`` and ``component``, the smallest ``doc_id`` of its group, for each distinct shingle set.
    Spark copies the list of candidates to all executors if it is short; else it shuffles the texts to it.
    """
    classes = sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min_by(F.struct("bands", "print"), "doc_id").alias("sketch"), F.min("doc_id").alias("rep")
    )
    classes = stored(classes.select("digest", "rep", "sketch.*"))
    candidates = candidate_groups(classes, threshold_percent=threshold_percent, miss=miss, block_members=block_members)
    floors = fewest_matches(threshold_percent, miss)

    def verified(ids: list, sides: np.ndarray, sets: list) -> Iterator[tuple[int, int]]:
        rows = signatures(sets, POSITIONS)
        return _block_links(ids, sides, rows, floors, lambda i, j: _similar(sets[i], sets[j], threshold_percent))

    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(candidates, "rep")
    links = _in_blocks_of(texts, F.col("size"), block_members).mapInPandas(
        lambda frames: _by_block(frames, verified, "text"), "src long, dst long"
    )
    groups = connected_components(links)
    return stored(
        classes.select("digest", "rep")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select("digest", F.coalesce("component", "rep").alias("component"))
    )


def near_duplicate_groups(
    docs: DataFrame, *, threshold_percent: int = THRESHOLD_PERCENT, miss: float = MISS, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Group the near-duplicates among ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest ``doc_id`` of its group) and ``kept`` (true for that
    document). A text without words, or a null one, is a group of its own. Repeated
    rows are near-duplicates of each other under one id, so each of them is kept.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(in_frames(docs, _sketch, "doc_id long, n_shingles long, digest binary, bands array<long>, print binary"))
    labels = linked_sets(docs, sketches, threshold_percent=threshold_percent, miss=miss, block_members=block_members)
    component = F.coalesce("component", "doc_id")
    return sketches.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
