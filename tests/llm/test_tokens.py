from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from tandem.llm.packing import pack, pack_documents, step_groups
from tandem.llm.pieces import SCRIPTS
from tandem.llm.token_counts import TokenCounter, count_tokens

ODD = ["a<|endoftext|>b", "''s 's' it's'll \n's", "Σας", "é é", "\x1c\x85\xa0x", "İ", "don't  stop\n\n now "]


def test_counts_equal_the_library(docs, corpus, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, limit=100).collect()}
    for i, text in corpus:
        n = len(library.encode(text or "", add_special_tokens=False))
        assert found[i] == (len((text or "").encode()), n, n > 100)
    letters = [chr(c) for low, high in SCRIPTS for c in range(low, min(high, low + 600) + 1)]
    texts = ODD + ["".join(letters[i : i + 9]) for i in range(0, len(letters), 9)]
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert count_tokens(no_docs, path).collect() == []


def test_packed_pieces_give_back_every_document(docs, corpus, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, tiers=(16, 32, 64), step_tokens=256).collect()
    for i, text in corpus:
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length, r.sequence_length) for r in rows if r.sequence_id == sequence)
        length = sum(o[1] for o in own)
        assert [o[0] for o in own] == [sum(o[1] for o in own[:k]) for k in range(len(own))]
        assert own[0][2] == length <= 64 and length & (length - 1) == 0
    assert pack_documents(no_docs, path).collect() == []


def test_step_groups_are_balanced():
    sizes = [sum(p[0] for p in w) for w in pack([5000, 300, 20, 1, 2048, 700, 900] * 30)]
    loads = np.bincount(step_groups(sizes, 16_384), sizes)
    assert loads.max() - loads.min() <= 2048
