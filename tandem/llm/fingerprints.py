"""MinHash fingerprints of documents and of edited versions of them.

A fingerprint holds one byte for each of 128 universal hash permutations over the
distinct five-word shingles of a text. The share of equal bytes, corrected for equality
by chance, estimates how much of two texts is the same.

Near copies are found wherever they stand in the table: the signatures behind the
fingerprints are joined by bands, and candidates count as near copies only if the exact
Jaccard similarity of their shingle sets reaches the threshold. Each document gets the
class of near copies to which it belongs, so the result never grows with their pairs.

Each document is followed by the next one in the order of ``doc_id``. To give every
document its successor, the table is dealt once into blocks of neighbouring ids, and
the first document of each block is copied to the block before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.minhash import band_keys, low_bytes, signatures
from tandem.llm.near_duplicates import BANDS, linked_sets, set_digest
from tandem.llm.tables import in_blocks, in_frames, read_table, stored
from tandem.llm.words import shingle_sets

PERMUTATIONS = 128
#: Characters of text in one block of neighbouring documents, about.
BLOCK_CHARS = 16_000_000
_NO_ID = -(1 << 63)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, from 0 to 1, of the texts behind two arrays of fingerprints."""
    equal = (a == b).mean(axis=1)
    return np.clip((equal - 1 / 256) / (1 - 1 / 256), 0, 1)


def spliced(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``, as far as that goes."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs(doc_id, text)`` dealt into blocks of neighbours: ``block``, ``borrowed``, ``place``, ``doc_id``, ``text``.

    Rows are sorted by block, ``borrowed`` and ``place``. A block ends with the document
    after its last one, marked as borrowed; the first document follows the last.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    cuts = rows.agg(F.percentile_approx("place", [k / blocks for k in range(1, blocks)] or [0.5], 100 * blocks)).first()[0]
    cuts = np.unique(np.array(cuts if blocks > 1 and cuts else [], np.int64))

    def block_of(place: pd.Series) -> pd.Series:
        return pd.Series(cuts.searchsorted(place.to_numpy(), "right"), dtype="int64")

    firsts = sorted(
        (r["block"], r["place"])
        for r in rows.groupBy(F.pandas_udf(block_of, "long")("place").alias("block")).agg(F.min("place").alias("place")).collect()
    )
    lenders = np.array([place for _, place in firsts], np.int64)
    borrowers = np.array([firsts[k - 1][0] for k in range(len(firsts))], np.int64)

    def blocks_of(place: pd.Series) -> pd.Series:
        own = cuts.searchsorted(place.to_numpy(), "right")
        at = np.minimum(lenders.searchsorted(place.to_numpy()), len(lenders) - 1)
        lent = lenders[at] == place.to_numpy()
        return pd.Series([[a, b] if both else [a] for a, b, both in zip(own.tolist(), borrowers[at].tolist(), lent, strict=True)])

    dealt = rows.select("place", "doc_id", "text", F.posexplode(F.pandas_udf(blocks_of, "array<long>")("place")).alias("borrowed", "block"))
    return dealt.repartition(max(1, len(firsts)), "block").sortWithinPartitions("block", "borrowed", "place")


def _compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in the order of :func:`with_next`. The last row of a frame waits for the next one."""
    waiting = None
    for frame in in_blocks(frames):
        if waiting is not None:
            frame = pd.concat([waiting, frame], ignore_index=True)
        waiting = frame.iloc[-1:]
        texts, block = frame["text"].tolist(), frame["block"].to_numpy()
        own = np.flatnonzero((frame["borrowed"].to_numpy()[:-1] == 0) & (block[:-1] == block[1:]))
        if not len(own):
            continue
        sets = list(shingle_sets(texts))
        rows = signatures(sets, PERMUTATIONS)
        prints = low_bytes(rows)
        edited = [spliced(texts[i], texts[i + 1]) for i in own.tolist()]
        edited_prints = low_bytes(signatures(list(shingle_sets(edited)), PERMUTATIONS))
        yield pd.DataFrame({
            "doc_id": frame["doc_id"].iloc[own].to_numpy(),
            "n_chars": [len(texts[i]) for i in own.tolist()],
            "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in edited],
            "fingerprint": [p.tobytes() for p in prints[own]],
            "edited_fingerprint": [p.tobytes() for p in edited_prints],
            "near_edited": likeness(prints[own], edited_prints),
            "near_next": likeness(prints[own], prints[own + 1]),
            "digest": [set_digest(sets[i]) for i in own.tolist()],
            "bands": list(band_keys(rows[own], BANDS)),
        })


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs(doc_id, text)`` and an edited version of each, and class near copies; other columns are ignored.

    The edited text ends in the beginning of the next document instead of the document's
    own second half. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints
    as hexadecimal text, and the likeness of the document's fingerprint to that of its
    edited text and to that of the next document. ``class_id`` is the smallest ``doc_id``
    among the document's near copies and their near copies. One row per input row; a null
    text counts as empty. Texts without words have like fingerprints, but each is a class
    of its own.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_next double, digest binary, bands array<long>"
    )
    compared = stored(in_frames(with_next(docs), _compared, schema))
    sketches = compared.select("doc_id", "digest", "bands", F.col("fingerprint").alias("print"))
    return compared.join(linked_sets(docs.select("doc_id", "text"), sketches), "digest", "left").select(
        "doc_id", "n_chars",
        *(F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
        "near_edited", "near_next", F.coalesce("component", "doc_id").alias("class_id"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near copies of the ``documents`` table, and fingerprints of edited versions of its texts."""
    return compare_edited(read_table(spark, data_dir, "documents"))
