"""Corpus preparation in five stages, from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and decides over all rows its predecessor
left. Stages before the last return the columns of ``documents``; ``doc_id`` is unique.
They drop documents without an id, on which no decision could be told.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm import decontamination, language, near_duplicates, packing, secrets
from tandem.llm.tables import read_table
from tandem.session import output_dir

#: A benchmark item shorter than a window counts only where such items make up this share of a document's words.
SHORT_ITEMS_SHARE = 0.5
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without a letter.

    Without labelled documents no language can be learned; all texts with a letter stay then too.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return docs.join(found.where(F.col("lang_pred") != language.UNDETERMINED).select("doc_id"), "doc_id", "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a full window of the benchmark, or consist of shorter items by half or more."""
    benchmark = read_table(spark, data_dir, "benchmark")
    words = F.regexp_count("text", F.lit(_WORD))
    found = decontamination.contamination(docs, benchmark.where(words >= decontamination.WINDOW_WORDS))
    kept = docs.join(found.where("NOT contaminated").select("doc_id"), "doc_id", "left_semi")
    short = benchmark.where((words > 0) & (words < decontamination.WINDOW_WORDS))
    if short.isEmpty():
        return kept
    found = decontamination.contamination(docs, short)
    mostly = F.col("contaminated") & (F.col("n_hit") >= SHORT_ITEMS_SHARE * F.col("n_words"))
    return kept.join(found.where(~mostly).select("doc_id"), "doc_id", "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; no document with an id is dropped."""
    docs = docs.where("doc_id IS NOT NULL")
    name = "_" * (1 + max(map(len, docs.columns)))  # longer than the name of any other column
    found = secrets.find_secrets(docs).where(F.size("findings") > 0).withColumnRenamed("findings", name)
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(secrets.redacted(F.col("text"), F.col(name)))
    cleaned = docs.join(found, "doc_id", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece, with its token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", unseen_by_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = output_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
