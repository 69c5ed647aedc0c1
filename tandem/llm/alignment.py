"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends, the text falls into groups,
and the tokens of a group are linked. An id pair counts once for every document that links
it, so the pairs with the highest counts translate one vocabulary into the other.

Tokens are handled as Arrow arrays from end to end: lists are flattened with the indices of
their documents, cumulative sums per document give the byte where each token ends, a hash
join on (document, end) finds the common ends, and grouped tables give each document's pairs
and partial counts, which Spark adds up. Counts go back to the documents in two ways: those
of the commonest pairs, :data:`COMMON` at most, travel to the tasks; all others are joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.packing import Encoder
from tandem.llm.pieces import byte_characters
from tandem.llm.tables import BLOCK_ROWS, read_table, stored
from tandem.session import stored_table

#: Pairs whose counts are sent to every task, at most.
COMMON = 1 << 20
#: Bytes of text aligned at a time; every token takes part in about a dozen arrays.
BLOCK_CHARS = 500_000
#: Links of a group up to which they are written out one by one.
SMALL = 64
#: An id pair is one number: the first id, and the second in this many bits.
_SECOND = 16
_SPACE_MARK = "▁"

_FOUND = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)
_COUNTED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, best long, total long, pairs array<long>, times array<long>"


class _PlainEncoder(Encoder):
    """The strings of special tokens are plain text."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._merger.special = []
        self._merger.tokenizer.encode_special_tokens = True


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    if model.is_byte(i):
        return bytes([int(model.id_to_piece(i)[3:-1], 16)])
    return model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()


class Aligner:
    """Aligns a byte-level BPE tokenizer (first) with a sentencepiece model (second), which adds a leading space itself."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self._first = _PlainEncoder(tokenizer_json)
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        back = {c: b for b, c in byte_characters().items()}
        tokenizer = self._first._merger.tokenizer
        first = [bytes(back.get(c, 0) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
        second = [_piece_bytes(self._second, i) for i in range(self._second.get_piece_size())]
        self._bytes = [pa.array(b, pa.large_binary()) for b in (first, second)]
        self._lengths = [np.array([len(b) for b in bytes_], np.int64) for bytes_ in (first, second)]
        # every id as text with what may follow it: another id of its group, the second tokenizer's ids, the next group, the end
        self._size = max(len(first), len(second))
        self._names = pa.array([f"{i}{after}" for after in (",", "|", ";", "") for i in range(self._size)], pa.large_string())

    def _tokens(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Both tokenizers' ids as lists; none where either does not give back the text."""
        first = self._first.encode([f" {t}" if t else "" for t in texts])
        second = self._second.encode(texts, num_threads=1)
        counts = [np.array([len(x) for x in own], np.int64) for own in (first, second)]
        ids = [np.concatenate([*first, np.zeros(0, np.uint32)]), np.fromiter(chain.from_iterable(second), np.uint32, counts[1].sum())]
        same = np.array([bool(t) for t in texts], bool)
        for side in (0, 1):
            joined = memoryview(self._bytes[side].take(pa.array(ids[side])).buffers()[2] or b"").cast("B")
            ends = np.concatenate(([0], np.cumsum(self._lengths[side][ids[side]])))[np.cumsum(counts[side])]
            for i, (at, end) in enumerate(zip([0, *ends.tolist()], ends.tolist(), strict=False)):
                same[i] &= joined[at:end] == f" {texts[i]}".encode()
        return tuple(
            pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(n * same))), own[np.repeat(same, n)].astype(np.int64))
            for own, n in zip(ids, counts, strict=True)
        )

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Per text: tokens, groups, links, a digest of the groups, and its different pairs with how often each is linked."""
        texts = [t or "" for t in texts]
        n = len(texts)
        lists = self._tokens(texts)
        ids = [pc.list_flatten(x).to_numpy(zero_copy_only=False) for x in lists]
        docs = [pc.list_parent_indices(x).to_numpy(zero_copy_only=False) for x in lists]
        counts = [np.bincount(d, minlength=n) for d in docs]
        tables = []
        for own, doc, count, lengths in zip(ids, docs, counts, self._lengths, strict=True):
            ends = np.cumsum(lengths[own])
            before = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(count)))[:-1]]
            key = pa.array(doc << 40 | ends - before[doc])
            tables.append(pa.table({"end": key, "at": pa.array(np.arange(len(own)))}))
        common = tables[0].join(tables[1], "end", join_type="inner", right_suffix="_second", use_threads=False)
        cuts = [np.sort(common[c].to_numpy()) for c in ("at", "at_second")]

        sizes = [np.diff(c, prepend=-1) for c in cuts]
        group = [np.repeat(np.arange(len(s)), s) for s in sizes]
        of_doc = docs[0][cuts[0]]
        n_groups, links = np.bincount(of_doc, minlength=n), sizes[0] * sizes[1]
        pair_doc, pair, times = self._pairs(ids, group, sizes, of_doc)
        found = pa.table({"key": pa.array(pair_doc << 34 | pair), "times": pa.array(times)})
        found = found.group_by("key", use_threads=False).aggregate([("times", "sum")])
        key, times = found["key"].to_numpy(), found["times_sum"].to_numpy()
        order = np.argsort(key)
        key, times = key[order], times[order]
        offsets = np.concatenate(([0], np.cumsum(np.bincount(key >> 34, minlength=n))))
        return {
            "n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]), "n_groups": pa.array(n_groups),
            "n_links": pa.array(np.bincount(of_doc, links, n).astype(np.int64)),
            "groups_sha256": pa.array(self._digests(ids, group, cuts, sizes, counts)),
            "pairs": pa.ListArray.from_arrays(offsets.astype(np.int32), key & (1 << 34) - 1),
            "times": pa.ListArray.from_arrays(offsets.astype(np.int32), times),
        }

    @staticmethod
    def _pairs(ids, group, sizes, of_doc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked id pairs with their documents; a large group gives each of its different pairs once, with how often."""
        small = sizes[0] * sizes[1] <= SMALL
        starts = [np.cumsum(s) - s for s in sizes]
        first = np.flatnonzero(small[group[0]])
        partners = sizes[1][group[0][first]]
        at = np.repeat(first, partners)
        inner = np.arange(len(at)) - np.repeat(np.cumsum(partners) - partners, partners)
        of = group[0][at]
        out = [(of_doc[of], ids[0][at] << _SECOND | ids[1][starts[1][of] + inner], np.ones(len(at), np.int64))]
        for g in np.flatnonzero(~small).tolist():
            (a, n_a), (b, n_b) = (np.unique(i[s[g] : s[g] + z[g]], return_counts=True) for i, s, z in zip(ids, starts, sizes, strict=True))
            pair = (a[:, None] << _SECOND | b).ravel()
            out.append((np.full(len(pair), of_doc[g]), pair, np.outer(n_a, n_b).ravel()))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def _digests(self, ids, group, cuts, sizes, counts) -> list[str]:
        """SHA-256 of each document's groups as text; empty without tokens."""
        codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        own = ids[0].copy()
        own[cuts[0]] += self._size
        codes[np.arange(len(own)) + (np.cumsum(sizes[1]) - sizes[1])[group[0]]] = own
        own = ids[1].copy()
        own[cuts[1]] += 2 * self._size
        ends = np.cumsum(counts[1])[counts[1] > 0] - 1
        own[ends] += self._size
        codes[np.arange(len(own)) + np.cumsum(sizes[0])[group[1]]] = own
        names = self._names.take(pa.array(codes))
        offsets = np.frombuffer(names.buffers()[1], np.int64, len(names) + 1)
        text = memoryview(names.buffers()[2] or b"")
        bounds = offsets[np.concatenate(([0], np.cumsum(counts[0] + counts[1])))].tolist()
        return [hashlib.sha256(text[a:b]).hexdigest() if b > a else "" for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@cache
def _aligner(tokenizer_json: str, model: str) -> Aligner:
    """One per Python worker, kept between batches."""
    return Aligner(tokenizer_json, base64.b64decode(model))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about :data:`BLOCK_CHARS` bytes of text; a longer text gets a run of its own."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = total[at - 1] if at else 0
            end = min(at + BLOCK_ROWS, max(at + 1, int(total.searchsorted(before + BLOCK_CHARS, "right"))))
            yield batch.slice(at, end - at)
            at = end


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
        counted = pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counted.rename_columns(["pair", "n"]).to_batches()


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str, common: int = COMMON) -> DataFrame:
    """Align the tokens of ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b``, its tokens by the byte-level
    tokenizer and by the sentencepiece model; ``n_groups``; ``n_links``, the linked token pairs;
    ``n_best``, those whose id pair no other pair with that first id surpasses in the corpus;
    ``count_sum``, the documents that link the same ids, added up over all links;
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``. A text that is
    null or empty, or that one of the tokenizers alters, has no tokens: zeros and an empty digest.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(model_path, "rb") as file:
        model = base64.b64encode(file.read()).decode()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(tokenizer_json, model), TaskContext.get().partitionId() << 40
        for block in _blocks(batches):
            found = aligner.align(block["text"].to_pylist())
            rows = pa.array(np.arange(row, row + len(block)))
            row += len(block)
            yield pa.RecordBatch.from_pydict({"row": rows, "doc_id": block["doc_id"], **found})

    found = stored_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, _FOUND), "alignment")
    counts = stored(found.select("pairs").mapInArrow(_partial_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    first = F.shiftright("pair", _SECOND)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))  # as many rows as the vocabulary has ids, at most
    counts = counts.withColumn("first", first).join(F.broadcast(highest), "first").select(
        "pair", "n", (F.col("n") == F.col("highest")).alias("best"), F.floor(4 * F.log2("n")).alias("size")
    )

    least, room = 0, common
    for r in sorted(counts.groupBy("size").count().collect(), key=lambda r: -r["size"]):  # a few hundred sizes at most
        room -= r["count"]
        if room < 0:
            least = r["size"] + 1
            break
    known = counts.where(F.col("size") >= least).select("pair", "n", "best").toArrow().sort_by("pair")
    context = docs.sparkSession.sparkContext
    table = context.broadcast((known["pair"].to_numpy(), known["n"].to_numpy(), known["best"].to_numpy()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = table.value
        for batch in batches:
            pairs, times = (pc.list_flatten(batch[c]).to_numpy() for c in ("pairs", "times"))
            doc = pc.list_parent_indices(batch["pairs"]).to_numpy()
            at = np.minimum(keys.searchsorted(pairs), max(0, len(keys) - 1))
            there = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], doc[there], times[there] * best[at[there]])
            np.add.at(sums[1], doc[there], times[there] * n[at[there]])
            offsets = np.concatenate(([0], np.cumsum(np.bincount(doc[~there], minlength=len(batch))))).astype(np.int32)
            rest = {c: pa.ListArray.from_arrays(offsets, x[~there]) for c, x in (("pairs", pairs), ("times", times))}
            kept = {c: batch[c] for c in batch.schema.names if c not in rest}
            yield pa.RecordBatch.from_pydict({**kept, "best": pa.array(sums[0]), "total": pa.array(sums[1]), **rest})

    near = found.mapInArrow(counted, _COUNTED)
    rare = near.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rare = rare.withColumnRenamed("pairs", "pair").join(counts.where(F.col("size") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_total")
    )
    return near.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("total") + F.coalesce("rare_total", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The byte-level and the sentencepiece vocabulary aligned over the ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
