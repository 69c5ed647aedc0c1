from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tandem.llm import prefix_trie as trie

COLUMNS = "conv_id long, turn long, role string, text string, depth long, low string"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node with its figures, by going through all prefixes."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


@pytest.mark.parametrize(("columns", "span"), [(8, 4096), (2, 3)])
def test_nodes_equal_those_of_a_walk(spark, monkeypatch, columns, span):
    monkeypatch.setattr(trie, "SPAN", span)
    monkeypatch.setattr(trie, "IDS", 4)
    rng = random.Random(3)
    turns = [("user", "é"), ("user", ""), ("bot", ""), ("", "user"), ("bot", "yes"), ("bot", "no " * 50)]
    conversations = {c: rng.choices(turns[:3], k=rng.randint(0, 5)) + rng.choices(turns, k=rng.choice([0, 0, 3, 20])) for c in range(-3, 60)}
    conversations[70] = rng.choices(turns, k=300)
    conversations |= {c: conversations[5] for c in range(71, 90)}
    rows = [
        (c, t if t else None, r or None, x or None, 1, "x") for c, own in conversations.items() for t, (r, x) in enumerate(own)
    ]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation", 1, "x"))
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, COLUMNS), ids, columns).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == walked(conversations)


def test_ties_repeats_and_no_rows(spark):
    rows = [(1, 2, "a", "x", 0, ""), (1, 2, "a", "y", 0, ""), (1, 2, "a", "y", 0, ""), (2, 7, "a", "y", 0, ""), (2, 7, "a", "x", 0, ""), (2, 8, "a", "y", 0, "")]
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found[1, 1].n_convs == found[1, 0].n_convs == 2  # ties come in one order everywhere
    assert trie.prefix_trie(spark.createDataFrame([], COLUMNS)).collect() == []
