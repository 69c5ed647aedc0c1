"""Small corpora, invented for these tests, with odd rows: null, empty, repeated and very short texts."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "ta")]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(20, 120))) for _ in range(60)]
    for text in texts[:20]:  # near copies, some beyond the threshold
        words = text.split()
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), "", None, "two words", "two  WORDS\n", "é😀", "1 2 3", " \n\t "]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """With further columns whose names the operators use inside."""
    rows = [(i, t, "x", 1) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, count long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
