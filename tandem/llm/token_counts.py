"""Token counts of whole texts without encoding them.

A vocabulary string that encodes alone as one token needs no merging wherever it
stands as a piece. Those strings are proved once per tokenizer, by encoding each of
them; a piece found among them counts one. Only other pieces are merged, once each
while they stay in a bounded memo. Counts equal the library's.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.pieces import Memo, Merger, split
from tandem.llm.tables import in_blocks, read_table

LIMIT = 2048
_FINAL_SIGMA = "Σ"


def whole_tokens(merger: Merger) -> list[str]:
    """Pieces, as text, that the tokenizer gives as one token: each vocabulary string with a word end, encoded to prove it."""
    back = {ord(c): b for b, c in merger._characters.items()}
    out = []
    for token in merger.tokenizer.get_vocab(with_added_tokens=False):
        if token.endswith("</w>") and all(ord(c) in back for c in token[:-4]):
            try:
                piece = bytes(back[ord(c)] for c in token[:-4]).decode()
            except UnicodeDecodeError:
                continue  # part of a character, never a piece
            if len(merger.merge(piece)) == 1:
                out.append(piece)
    return out


class TokenCounter:
    """Counts tokens as a lower-casing word BPE tokenizer gives them, without added tokens."""

    def __init__(self, tokenizer_json: str):
        self._merger = Merger(tokenizer_json)
        self._memo = Memo(lambda pieces: np.array([len(self._merger.merge(p)) for p in pieces], np.int64))
        proved = whole_tokens(self._merger)
        found = split(proved, keep_white_space=False)
        alone = np.flatnonzero(np.diff(found.first) == 1)  # a string the pattern would cut is no piece
        self._memo.put(found.hashes[found.first[alone]], np.ones(len(alone), np.int64))

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; 0 for a null one."""
        plain = []
        left = []
        for i, text in enumerate(texts):
            text = text or ""
            if self._merger.has_special(text) or _FINAL_SIGMA in text:
                left.append(i)
                text = ""
            plain.append((text if text.isascii() else unicodedata.normalize("NFC", text)).lower())
        pieces = split(plain, keep_white_space=False)
        running = np.concatenate(([0], np.cumsum(self._memo.look_up(pieces))))
        out = running[pieces.first[1:]] - running[pieces.first[:-1]]
        for i in left + np.flatnonzero(pieces.odd).tolist():
            out[i] = len(self._merger.tokenizer.encode(texts[i], add_special_tokens=False))
        return out


@cache
def _counter(tokenizer_json: str) -> TokenCounter:
    """One per Python worker, kept between batches."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of ``docs(doc_id, text)``; other columns are ignored.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens), one row per input row. A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def tokens(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_json)
        for texts in series:
            parts = [counter.count(block["text"].tolist()) for block in in_blocks(iter([texts.to_frame("text")]))]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.pandas_udf(tokens, "long")(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table with the lower-casing word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
