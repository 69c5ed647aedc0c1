from __future__ import annotations

import re
from collections import Counter

import pytest

from tandem.llm.fingerprints import compare_edited
from tandem.llm.near_duplicates import near_duplicate_groups
from tandem.llm.repeated_passages import remove_repeated


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_members", [2000, 2])
def test_groups_equal_those_of_all_pairs(docs, corpus, block_members):
    sets = {i: shingles(t) for i, t in corpus}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicate_groups(docs, block_members=block_members).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert len(set(group.values())) < len(group) - 5  # the corpus has groups to find
    assert {r.doc_id: r.class_id for r in compare_edited(docs).collect()} == group


@pytest.mark.parametrize("most_stretches", [1500, 3])
def test_removed_bytes_equal_those_of_all_passages(docs, corpus, most_stretches):
    length = 40
    data = {i: (t or "").encode() for i, t in corpus}
    seen = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    expected = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        spans = len(re.findall(b"\1+", gone))
        expected[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    found = remove_repeated(docs, length=length, anchor_bytes=12, symbol_bytes=10, most_stretches=most_stretches).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_empty_tables(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
    assert remove_repeated(no_docs).collect() == []
