"""Ids above 2**53 stay exact when a row without an id lies beside them."""

from __future__ import annotations

import os

import pytest

from llm.conftest import WORDS
from tandem.llm.decontamination import contamination
from tandem.llm.language import identify, learn
from tandem.llm.near_duplicates import near_duplicate_groups
from tandem.llm.packing import pack_documents

IDS = [2**60 + 1, None, 2**60 + 3]


@pytest.fixture(scope="module")
def large_ids(spark):
    rows = [(i, " ".join(WORDS[30 * k : 30 * k + 30]), "aa") for k, i in enumerate(IDS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)


def test_matches_name_exact_ids(large_ids):
    found = contamination(large_ids, large_ids.where("doc_id IS NOT NULL").selectExpr("1 AS item_id", "text"))
    assert {r.doc_id: r.contaminated for r in found.collect()} == {IDS[0]: True, None: False, IDS[2]: True}
