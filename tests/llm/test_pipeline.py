from __future__ import annotations

import pytest

import corpus_pipeline


def test_unlabelled_documents_with_a_letter_stay(spark):
    rows = [(1, "some words", None), (2, "12 $$", None), (3, None, None), (4, "1 é", None), (5, "", None), (6, "語", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 6}


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, "common words"), (2, passage), (3, "été, là"), (4, None), (5, "...")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {
        1: "a clean text may use common words as well", 2: "Common words!", 3: f"here {passage} again " + "and more " * 20,
        4: "one two three four five six seven eight nine", 5: "été là", 6: None, 7: "...",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.unseen_by_benchmarks(spark, docs, str(tmp_path)).collect()} == {1, 4, 6, 7}


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"word{k}" for k in range(60))
    rows = [(4, words), (2, words + " more"), (3, "another text"), (5, None), (6, None), (None, words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {2, 3, 5, 6}


def test_secrets_are_masked_and_other_columns_stay(spark):
    # The credential is made up for the test.
    rows = [(1, "a token=abcdef b", 16, "x"), (2, None, None, None), (3, "clean", 5, "y"), (None, "token=abcdef", 12, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, _findings string")
    cleaned = corpus_pipeline.without_secrets(spark, docs, "")
    assert cleaned.schema == docs.schema
    assert {tuple(r) for r in cleaned.collect()} == {(1, "a [SECRET] b", 12, "x"), (2, None, None, None), (3, "clean", 5, "y")}


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_in_turn(spark, tmp_path, empty):
    passage = "one two three four five six seven eight nine ten"
    long = " ".join(f"word{k}" for k in range(40_000))
    texts = [long, long + " more", f"it says {passage}", "a clean text", "12 $$", None, "my token=abcdef"]  # made up
    rows = [] if empty else [(k, t, None, "s", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == (set() if empty else {0, 3, 6})
    for doc in {r.doc_id for r in pieces}:
        own = [r for r in pieces if r.doc_id == doc]
        assert sum(r.length for r in own) == own[0].doc_tokens
