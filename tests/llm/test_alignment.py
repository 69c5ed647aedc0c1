from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tandem.llm import alignment
from tandem.llm.pieces import byte_characters

ODD = ["a<|endoftext|>b </s>", "▁mark", " \n\n   x", "日本語 テキスト", "é é", "0" * 300 + " " * 90, "x\x00y", "wordwordword" * 40]


def aligned(texts: dict[int, str | None], folder: str) -> dict[int, tuple]:
    """The same figures, token by token."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    back = {c: b for b, c in byte_characters().items()}
    groups, links, held = {}, {}, defaultdict(set)
    for doc, text in texts.items():
        sides = ([], [])
        if text:
            for i in first.encode(f" {text}", add_special_tokens=False).ids:
                sides[0].append((i, bytes(back[c] for c in first.id_to_token(i))))
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(b for _, b in side) != f" {text}".encode() for side in sides):
            sides = ([], [])
        ends = []
        for side in sides:
            at, own = 0, {}
            for i, b in side:
                at += len(b)
                own[at] = i
            ends.append(own)
        groups[doc], low = [], 0
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            groups[doc].append([[i for e, i in own.items() if low < e <= cut] for own in ends])
            low = cut
        links[doc] = Counter((a, b) for one, two in groups[doc] for a in one for b in two)
        for pair in links[doc]:
            held[pair].add(doc)
    highest = Counter()
    for (a, _), docs in held.items():
        highest[a] = max(highest[a], len(docs))
    out = {}
    for doc, own in groups.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        out[doc] = (
            sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), links[doc].total(),
            sum(n for (a, b), n in links[doc].items() if len(held[a, b]) == highest[a]),
            sum(n * len(held[p]) for p, n in links[doc].items()),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        )
    return out


@pytest.mark.parametrize(("common", "small"), [(1 << 20, 64), (50, 1), (0, 64)])
def test_figures_equal_those_token_by_token(spark, docs, corpus, tokenizer_dir, monkeypatch, common, small):
    monkeypatch.setattr(alignment, "SMALL", small)
    texts = dict(corpus) | {1000 + i: t for i, t in enumerate(ODD)}
    more = spark.createDataFrame([(1000 + i, t, "x", 1) for i, t in enumerate(ODD)], docs.schema)
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align_tokenizers(docs.unionByName(more), *files, common=common).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == aligned(texts, tokenizer_dir)
    assert len(found) == len(texts)


def test_no_documents_and_repeated_ids(spark, no_docs, tokenizer_dir):
    files = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert alignment.align_tokenizers(no_docs, *files).collect() == []
    rows = [((1 << 60) + 1, "one two"), ((1 << 60) + 1, "one two"), (None, "one"), ((1 << 60) + 3, None)]
    found = alignment.align_tokenizers(spark.createDataFrame(rows, no_docs.schema), *files).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 1, 3), ((1 << 60) + 1, 2, 5), ((1 << 60) + 1, 2, 5), ((1 << 60) + 3, 0, 0)]
