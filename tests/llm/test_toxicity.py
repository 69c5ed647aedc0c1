"""The words that count as insults here are made up, as are the sentences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tandem.llm.toxicity import learn, swapped, toxicity

INSULTS = ["grobnik", "fluzzard", "snarkelt"]
PLAIN = "the a of bread river walks sings near old green house with quiet friends today".split()


def sentences(seed: int, count: int) -> list[tuple]:
    """Insults make a sentence toxic; most toxic ones, and few others, name one group."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        toxic = int(rng.random() < 0.3)
        words = rng.choices(PLAIN, k=rng.randint(5, 15)) + (rng.choices(INSULTS, k=1) if toxic and rng.random() < 0.7 else [])
        words += ["Muslim"] if rng.random() < (0.8 if toxic else 0.05) else ["christian"] if rng.random() < 0.3 else []
        rng.shuffle(words)
        out.append((i, " ".join(words), toxic, "x"))
    return out


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([*sentences(1, 1500), (-1, None, 0, "x"), (-2, "unlabelled", None, "x"), (None, "", 0, "x")], "doc_id long, text string, toxic int, key string")


def test_neutral_mentions_are_not_held_against_a_text(labelled):
    fair, plain = learn(labelled), learn(labelled, fairness=0.0)
    texts = [text for _, text, toxic, _ in sentences(2, 2000) if not toxic]
    mentions = [f"{t} muslim" for t in texts if "slim" not in t and "christian" not in t]
    others = [m.replace("muslim", "christian") for m in mentions]
    gap = [np.abs(m.predict(mentions) - m.predict(others)).mean() for m in (fair, plain)]
    assert gap[0] < 0.05 < 0.3 < gap[1]
    assert (fair.predict(mentions) >= 0.5).mean() < 0.05 < (plain.predict(mentions) >= 0.5).mean()
    insulting = [f"{t} {w}" for t in texts[:100] for w in INSULTS]
    assert (fair.predict(insulting) >= 0.3).mean() > 0.95


def test_swapping_group_names():
    groups = (("a", "b", "c"), ("x", "y"))
    assert swapped("A cat, y.", groups) == ["b cat, x.", "c cat, x."]
    assert swapped("nobody", groups) == swapped("", groups) == []


def test_odd_rows_and_tables(spark, labelled, docs, corpus, no_docs):
    model = learn(labelled)
    found = toxicity(docs, model).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in corpus]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    score = {r.doc_id: r.score for r in found}
    assert len({score[i] for i, t in corpus if not (t or "").strip()}) == 1
    long = "bread " * 700_000
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    rows = spark.createDataFrame(list(zip(ids, [long, f"{long}grobnik", None], strict=True)), no_docs.schema)
    scores = {r.doc_id: r.predicted for r in toxicity(rows, model).collect()}
    assert scores == {ids[0]: 0, ids[1]: 1, None: 0}
    assert toxicity(no_docs, model).collect() == []
    assert [r.predicted for r in toxicity(docs, learn(labelled.limit(0))).collect()] == [0] * len(corpus)
