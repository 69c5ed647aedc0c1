"""Toxicity scores from a classifier that doesn't hold the mention of a group against a text.

The classifier is a logistic regression on which words, and which beginnings of words, a
text has. It learns from a bounded sample of labelled texts. Where such a text names a
group of people, it is also taken with the name of another group in its place, and the fit
penalises the squared difference of the two scores. A group that the sample happens to name
in toxic texts therefore raises no score by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.tables import in_blocks, read_table, stored
from tandem.llm.words import NOT_ALPHANUMERIC, mix

#: Score from which a text counts as toxic.
THRESHOLD = 0.3
#: Labelled texts to learn from, about so many.
IN_ALL = 20_000
#: Words and beginnings of words that the classifier looks at.
FEATURES = 1024
RIDGE = 1.0
#: Weight of the penalty on score changes between a text and its counterfactuals.
FAIRNESS = 100.0
#: Names of groups of people; those of one line can stand for each other in a sentence.
GROUPS = (
    ("women", "men"),
    ("woman", "man"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "refugees", "natives"),
    ("deaf", "blind", "disabled"),
)
#: Lengths, in bytes, of the beginnings of words.
_BEGINNINGS = range(2, 9)
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[list(NOT_ALPHANUMERIC)] = False


def word_features(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kind by kind, 64-bit keys of whole words or of their beginnings, and the text in which each stands."""
    encoded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join([*encoded, b" " * 8])
    inside = _SEPARATORS[np.frombuffer(joined, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, length = edges[::2], edges[1::2] - edges[::2]
    doc = np.cumsum([len(e) + 1 for e in encoded]).searchsorted(first, "right")
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))  # the eight bytes from each place on
    begins = eight[first]
    short = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - np.minimum(length, 8)).astype(np.uint64))
    ends = np.where(length > 8, eight[np.maximum(first + length - 8, 0)], 0)
    yield mix(mix(begins & short) ^ ends ^ length.astype(np.uint64)), doc
    for n in _BEGINNINGS:
        longer = length > n
        yield mix((begins[longer] & np.uint64((1 << 8 * n) - 1)) ^ np.uint64(n << 59)), doc[longer]


def swapped(text: str, groups: Sequence[Sequence[str]] = GROUPS) -> list[str]:
    """``text`` with every group name replaced by another of its line, once for each other name."""
    places = {name: (line, i) for line in groups for i, name in enumerate(line)}
    pattern = re.compile(rf"\b({'|'.join(map(re.escape, places))})\b", re.IGNORECASE)
    most = max((len(places[name.lower()][0]) for name in pattern.findall(text)), default=1)

    def other(found: re.Match, step: int) -> str:
        line, i = places[found[0].lower()]
        return line[(i + 1 + (step - 1) % (len(line) - 1)) % len(line)]

    return [pattern.sub(lambda m, k=k: other(m, k), text) for k in range(1, most)]


@dataclass(frozen=True)
class Model:
    #: Ascending keys of the words and beginnings, and what each adds to the log-odds.
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def presence(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and a feature that it has, each once."""
        likely = np.zeros(1 << 16, bool)
        likely[self.keys & np.uint64(0xFFFF)] = True
        out = [np.zeros(0, np.int64)]
        for keys, doc in word_features(texts):
            maybe = np.flatnonzero(likely[keys & np.uint64(0xFFFF)])
            at = np.minimum(self.keys.searchsorted(keys[maybe]), len(self.keys) - 1)
            there = self.keys[at] == keys[maybe]
            out.append(np.unique(doc[maybe][there] * len(self.keys) + at[there]))
        return np.divmod(np.concatenate(out), max(1, len(self.keys)))

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        if not len(self.keys):
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        doc, feature = self.presence(texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(doc, self.weights[feature], len(texts)), -50, 50)))


def fit(there: np.ndarray, toxic: np.ndarray, changes: np.ndarray, ridge: float = RIDGE, fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights and bias of the regression, by Newton's method.

    ``there`` has a row of zeros and ones per text, ``changes`` a row per counterfactual: its
    features less those of its text.
    """
    rows = np.column_stack((there, np.ones(len(there)))).astype(np.float32)
    changes = np.column_stack((changes, np.zeros(len(changes)))).astype(np.float32)
    penalty = fairness * (changes.T @ changes).astype(float) + ridge * np.eye(rows.shape[1])
    penalty[-1, -1] = 1e-3
    weights = np.zeros(rows.shape[1])

    def loss(w: np.ndarray) -> float:
        z = rows @ w.astype(np.float32)
        return float(np.logaddexp(0, z).sum() - z @ toxic + w @ penalty @ w / 2)

    now = loss(weights)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-(rows @ weights.astype(np.float32)).astype(float)))
        curve = np.sqrt(chance * (1 - chance)).astype(np.float32)[:, None] * rows
        slope = rows.T @ (chance - toxic).astype(np.float32) + penalty @ weights
        step = np.linalg.solve((curve.T @ curve).astype(float) + penalty, slope)
        while (then := loss(weights - step)) > now and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if now - then < 1e-4 * abs(now):
            break
        now = then
    return weights[:-1], float(weights[-1])


def learn(
    labelled: DataFrame, *, in_all: int = IN_ALL, features: int = FEATURES,
    groups: Sequence[Sequence[str]] = GROUPS, fairness: float = FAIRNESS,
) -> Model:
    """Fit on a sample of ``labelled(doc_id, text, toxic)``, with ``toxic`` 0 or 1; rows without it are left out.

    The sample is chosen by a hash of ``doc_id`` and holds about ``in_all`` texts. The driver
    gets only the chosen features and, for each text, which of them it has. Without labelled
    texts every text scores 0.
    """
    rows = labelled.where("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    total = rows.count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = stored(rows.where(place < min(1.0, in_all / max(1, total))))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 50.0 if 1 in sizes else -50.0)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_blocks(frames):
            toxic = frame["toxic"].to_numpy()
            for keys, doc in word_features(frame["text"].tolist()):
                found = pd.DataFrame({"key": keys.view(np.int64), "doc": doc}).drop_duplicates()
                found["toxic"] = toxic[found["doc"]]
                yield found.groupby("key", as_index=False).agg(n=("toxic", "size"), toxic=("toxic", "sum"))

    share = sizes[1] / (sizes[0] + sizes[1])
    surprise = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    chosen = (
        sample.mapInPandas(counted, "key long, n long, toxic long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .orderBy(surprise.desc(), "key").limit(features).select("key").collect()
    )
    keys = np.sort(np.array([r["key"] for r in chosen], np.int64).view(np.uint64))
    blank = Model(keys, np.zeros(len(keys)), 0.0)

    def vectors(texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(keys)), np.uint8)
        out[blank.presence(texts)] = 1
        return out

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_blocks(frames):
            others = [swapped(t or "", groups) for t in frame["text"]]
            texts = [*frame["text"], *(t for own in others for t in own)]
            of = [*range(len(frame)), *(i for i, own in enumerate(others) for _ in own)]
            packed = np.packbits(vectors(texts), axis=1)
            yield pd.DataFrame({
                "toxic": frame["toxic"].to_numpy()[of], "own": [packed[i].tobytes() for i in of], "there": [p.tobytes() for p in packed],
                "original": np.arange(len(texts)) < len(frame),
            })

    found = sample.mapInPandas(described, "toxic int, own binary, there binary, original boolean").toPandas()
    found = found.sort_values(["original", "toxic", "there", "own"])

    def unpacked(column: pd.Series) -> np.ndarray:
        return np.unpackbits(np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1), axis=1, count=len(keys))

    own, others = found[found["original"]], found[~found["original"] & (found["there"] != found["own"])]
    changes = unpacked(others["there"]).astype(np.int8) - unpacked(others["own"]).astype(np.int8) if len(others) else np.zeros((0, len(keys)), np.int8)
    return Model(keys, *fit(unpacked(own["there"]), own["toxic"].to_numpy(float), changes, fairness=fairness))


def toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Score ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), one row
    per input row. A text that is null or has no words gets the score of a text without features.
    """

    def scored(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            parts = [model.predict(block["text"].tolist()) for block in in_blocks(iter([texts.to_frame("text")]))]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    scores = docs.select("doc_id", F.pandas_udf(scored, "double")(F.coalesce("text", F.lit(""))).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: F.Column) -> F.Column:
    """A quarter of all documents, by a checksum of the id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from its documents in ``labels`` that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = learn(docs.join(labels, "doc_id"))
    return toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
