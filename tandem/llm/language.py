"""Language identification with a string kernel.

Two texts are compared by the character n-grams (one to four characters) that occur in
both, whatever their frequency: the blended-spectrum presence kernel, normalised to 1
for equal sets. A few labelled texts are landmarks; the Nyström method turns the kernel
values against them into coordinates, on which one ridge regression per language is
fitted against the rest.

Because the kernel is a product of presence vectors, landmarks and regressions fold into
one weight per n-gram and language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.tables import in_blocks, in_frames, read_table
from tandem.llm.words import mix

UNDETERMINED = "und"
LONGEST = 4
#: n-grams share this many slots.
SLOTS = 1 << 15
#: Labelled texts to learn from, about so many per language and at most so many in all.
PER_LANGUAGE, IN_ALL = 250, 20_000
LANDMARKS = 400
RIDGE = 1e-2
#: Characters looked at together; texts are taken whole, in overlapping steps.
_STEP = 1 << 18
#: Texts whose presence vectors are held at a time.
_ROWS = 256

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, which n-gram slots occur (0 or 1), and whether it has a letter.

    Letters count in lower case; each run of other characters is one space.
    """
    lowered = [(t or "").lower() for t in texts]
    out = np.zeros((len(texts), SLOTS), np.uint8)
    has_letter = np.zeros(len(texts), bool)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    chars = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(chars), _STEP):
        part = chars[at : at + _STEP + 64]
        letter = _is_letter()[part]
        kept = letter | np.concatenate(([True], letter[:-1]))
        doc = ends.searchsorted(np.flatnonzero(kept) + at, "right")
        part = np.where(letter, part, 0)[kept].astype(np.uint64)
        has_letter[doc[part > 0]] = True
        grams = np.zeros(len(part), np.uint64)
        for n in range(LONGEST):
            size = len(part) - n
            if size <= 0:
                break
            grams = mix(grams[:size] ^ part[n:] + np.uint64(n + 1))
            same = doc[:size] == doc[n:]
            out[doc[:size][same], (grams[same] & np.uint64(SLOTS - 1)).astype(np.int64)] = 1
    return out, has_letter


@dataclass(frozen=True)
class Model:
    languages: list[str]
    #: One row per n-gram slot, one column per language.
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and a score from 0 to 1; undetermined, with 0, if it has no letter."""
        if len(texts) > _ROWS:
            parts = [self.predict(texts[i : i + _ROWS]) for i in range(0, len(texts), _ROWS)]
            return [name for names, _ in parts for name in names], np.concatenate([score for _, score in parts])
        there, has_letter = presence(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        size = np.maximum(1, there.sum(axis=1, dtype=np.int64))
        values = np.concatenate([there[i : i + 64].astype(np.float32) @ self.weights for i in range(0, len(texts), 64)])
        values /= np.sqrt(size)[:, None]
        best = values.argmax(axis=1)
        score = np.clip((values.max(axis=1).astype(float) + 1) / 2, 0, 1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), has_letter, strict=True)]
        return names, np.where(has_letter, score, 0.0)


def fit(there: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Fit on presence vectors; landmarks are taken from each language in turn."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((SLOTS, 0), np.float32))
    rows = there.astype(np.float32)
    rows /= np.sqrt(np.maximum(1, rows.sum(axis=1)))[:, None]
    turn = pd.Series(labels).groupby(pd.Series(labels)).cumcount().to_numpy()
    marks = rows[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    coordinates = (rows @ marks.T).astype(float) @ root
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    # languages weigh the same, however many texts each has
    weight = np.array([1 / labels.count(name) for name in languages])[np.searchsorted(languages, labels)][:, None]
    square = coordinates.T @ (coordinates * weight) + ridge * np.eye(coordinates.shape[1]) / len(labels)
    solved = np.linalg.solve(square, coordinates.T @ (targets * weight))
    return Model(languages, (marks.T @ (root @ solved)).astype(np.float32))


def learn(labelled: DataFrame, *, per_language: int = PER_LANGUAGE, in_all: int = IN_ALL) -> Model:
    """Fit on a sample of ``labelled(doc_id, text, lang)``.

    The sample is chosen by a hash of ``doc_id``: about ``per_language`` texts of each
    language, fewer if there are so many languages that ``in_all`` would be exceeded.
    Only presence vectors of fixed size reach the driver.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, SLOTS), np.uint8), [])
    each = min(per_language, max(1, in_all // len(counts)))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, each / n)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in in_blocks(frames):
            for at in range(0, len(block), _ROWS):
                frame = block.iloc[at : at + _ROWS]
                there, has_letter = presence(frame["text"].tolist())
                packed = [np.packbits(row).tobytes() for row in there[has_letter]]
                yield pd.DataFrame({"doc_id": frame["doc_id"][has_letter], "lang": frame["lang"][has_letter], "packed": packed})

    sample = in_frames(rows.where(place < share[F.col("lang")]), vectors, "doc_id long, lang string, packed binary")
    found = sorted(sample.limit(2 * in_all).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["lang"]))
    there = np.unpackbits(np.frombuffer(b"".join(r["packed"] for r in found), np.uint8)).reshape(-1, SLOTS)
    return fit(there, [r["lang"] for r in found])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, ``lang_pred`` and ``score``, one row per input row. A text that is
    null or has no letter is undetermined (``und``) with score 0.
    """

    def predicted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_blocks(frames):
            names, score = model.predict(frame["text"].tolist())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": names, "score": score})

    return in_frames(docs.select("doc_id", "text"), predicted, "doc_id long, lang_pred string, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """A fifth of all documents, by a checksum of the id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from its labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
