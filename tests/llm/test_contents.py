from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tandem.llm import secrets
from tandem.llm.decontamination import benchmark_matches, contamination, positional_index
from tandem.llm.fingerprints import compare_edited, spliced
from tandem.llm.language import identify, learn


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_scan_of_all_windows(spark, docs, corpus, no_docs):
    items = [(1, " ".join(corpus[3][1].split()[5:18])), (2, "two words"), (10, corpus[5][1]), (3, None), (4, "..."), (5, "nowhere at all")]
    windows = {i: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for i, t in items if (w := words_of(t))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination(docs, benchmark).collect()}
    for i, text in corpus:
        words, hit, there = words_of(text), set(), set()
        for item, own in windows.items():
            for w in own:
                for k in range(len(words) - len(w) + 1):
                    if tuple(words[k : k + len(w)]) == w:
                        hit.update(range(k, k + len(w)))
                        there.add(item)
        assert found[i] == (len(words), len(hit), len(there))
    assert contamination(no_docs, benchmark).collect() == []


def test_proximity_finds_words_in_another_order(spark):
    index = positional_index(spark.createDataFrame([(1, "x b and a c x"), (2, "a x x x x x b c")], "doc_id long, text string"))
    items = spark.createDataFrame([(7, "a b c")], "item_id long, text string")
    assert benchmark_matches(index, items).collect() == []
    assert {(r.doc_id, r.kind) for r in benchmark_matches(index, items, slop=1).collect()} == {(1, "proximity")}


# The credentials below are made up for the test.
SECRETS = [
    (1, "é password = 'abcdef12' and token: token: abcdef"), (2, "AKIA" + "Z" * 16 + " " + "0af" * 9), (3, "API_KEY=short api-key=abcdefgh"),
    (4, None), (5, ""), (6, "é password = 'abcdef12' and token: token: abcdef"), (7, "secret=" + "ab12" * 8),
]


def test_secrets_are_found_redacted_and_scanned_once(spark):
    docs = spark.createDataFrame(SECRETS, "doc_id long, text string")
    found = {r.doc_id: [(f.kind, f.begin, f.end) for f in r.findings] for r in secrets.find_secrets(docs).collect()}
    assert found == {
        1: [("assign", 2, 22)], 2: [("access", 0, 20), ("hex", 21, 48)], 3: [], 4: [], 5: [], 6: [("assign", 2, 22)],
        7: [("assign", 0, 39), ("hex", 7, 39)],
    }
    cleaned = secrets.find_secrets(docs).join(docs, "doc_id").select("doc_id", secrets.redacted(F.col("text"), F.col("findings")).alias("t"))
    texts = {r.doc_id: r.t for r in cleaned.collect()}
    assert texts[1] == "é [SECRET]' and token: token: abcdef" and texts[7] == "[SECRET]" and texts[2] == "[SECRET] [SECRET]"
    unnamed = spark.createDataFrame([(None, "a token=abcdef"), (None, "a token=abcdef"), (None, "none"), (8, "none")], docs.schema)
    assert sorted(len(r.findings) for r in secrets.find_secrets(unnamed).collect()) == [0, 0, 1, 1]
    ledger = secrets.update_ledger(docs)
    assert ledger.count() == 5 * len(secrets.RULES)
    assert secrets.update_ledger(docs, ledger).count() == ledger.count()
    changed = (*secrets.RULES[:2], secrets.Rule("hex", r"[0-9a-f]{30,}", 30))
    assert secrets.update_ledger(docs, ledger, changed).count() == ledger.count() + 5


def test_edited_texts_use_the_next_document(docs, corpus, no_docs):
    found = {r.doc_id: r for r in compare_edited(docs).collect()}
    for (i, text), (_, following) in zip(corpus, [*corpus[1:], corpus[0]], strict=True):
        assert found[i].edited_sha256 == hashlib.sha256(spliced(text or "", following or "").encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1
    assert found[0].fingerprint == found[80].fingerprint == found[81].fingerprint
    assert compare_edited(no_docs).collect() == []


def test_languages_of_texts_not_learned_from(spark, no_docs):
    rng = random.Random(2)
    parts = {"aa": ["tion", "the", "ing", "and"], "bb": ["eux", "oi", "que", "é"], "cc": ["sch", "ung", "ei", "ß"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang)
        for i, lang in enumerate(["aa"] * 80 + ["bb"] * 40 + ["cc"] * 20)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn(table.where("doc_id % 2 = 0"))
    found = {r.doc_id: r.lang_pred for r in identify(table.where("doc_id % 2 = 1"), model).collect()}
    assert all(found[i] == lang for i, _, lang in rows if i % 2)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 $$")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify(odd, model).collect()} == {("und", 0.0)}
    assert identify(no_docs, learn(table.where("lang IS NULL"))).collect() == []


@pytest.mark.parametrize("text", ["", "a"])
def test_splicing_short_texts(text):
    assert spliced(text, "xyz") == text
