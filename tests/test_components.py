from __future__ import annotations

import random

import pytest

from tandem.operators import components as cc
from tandem.session import checkpoint_dir
from test_encounters import SAMPLE_OUTPUT


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {min(g): sorted(g) for g in groups.values()}


def pairs_df(spark, rows):
    return spark.createDataFrame(rows, "car_id1 bigint, car_id2 bigint, repeat_num bigint")


def sample_pairs():
    rows = []
    for (a, b), n in SAMPLE_OUTPUT.items():
        rows += [(a, b, n), (b, a, n)]
    return rows


def test_sample_convoys_by_level(spark):
    got = {(r["repeat_num"], tuple(r["cars"])) for r in cc.convoys(pairs_df(spark, sample_pairs())).collect()}
    assert got == {
        (1280, (125427, 342658)), (530, (47522, 101836)), (507, (2605, 56798)), (451, (58925, 248739)),
        (441, (346080, 359714)), (420, (346080, 359714, 362949)), (399, (346080, 359714, 362235)),
        (380, (362235, 362949)),
    }


def test_sample_convoys_all_levels(spark):
    got = {tuple(r["cars"]): r["max_repeat_num"] for r in cc.convoys(pairs_df(spark, sample_pairs()), by_level=False).collect()}
    assert got == {
        (125427, 342658): 1280, (47522, 101836): 530, (2605, 56798): 507, (58925, 248739): 451,
        (346080, 359714, 362235, 362949): 441,
    }


def test_long_chain_and_big_level(spark):
    # a 600-car chain at one level (deep), and a 600-car star at another (wide)
    chain = [(i, i + 1, 50) for i in range(1, 600)]
    star = [(10_000, 10_001 + i, 60) for i in range(600)]
    rows = chain + star
    got = {(r["repeat_num"], r["convoy_id"]): r["cars"] for r in cc.convoys(pairs_df(spark, rows)).collect()}
    assert got == {(50, 1): list(range(1, 601)), (60, 10_000): list(range(10_000, 10_601))}


@pytest.mark.parametrize("seed", [5, 6])
def test_random_graphs_match_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randint(1, 300), rnd.randint(1, 300)) for _ in range(260)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {}
    for r in cc.connected_components(df).collect():
        got.setdefault(r["component"], []).append(r["node"])
    want = union_find([(a, b) for a, b in edges if a != b])
    assert {k: sorted(v) for k, v in got.items()} == want


def test_membership_and_levels(spark):
    pairs = pairs_df(spark, sample_pairs())
    edges = pairs.selectExpr("repeat_num", "car_id1 AS src", "car_id2 AS dst")
    member = {r["car_id"]: (r["n_convoys"], r["max_repeat_num"])
              for r in cc.convoy_membership(cc.connected_components(edges, ["repeat_num"])).collect()}
    assert member[346080] == (3, 441)
    assert member[362235] == (2, 399)
    levels = {r["repeat_num"]: (r["n_pairs"], r["n_cars"]) for r in cc.count_levels(pairs).collect()}
    assert levels[420] == (2, 3) and levels[1280] == (1, 2)


def test_drop_last_level_reproduces_the_original_merge(spark):
    got = cc.convoys(pairs_df(spark, sample_pairs()), drop_last_level=True).collect()
    assert len(got) == 7 and 380 not in {r["repeat_num"] for r in got}


def test_convoys_within_a_level_are_disjoint(spark):
    rnd = random.Random(8)
    rows = []
    for level in (30, 40):
        for _ in range(120):
            a, b = rnd.randint(1, 150), rnd.randint(1, 150)
            if a != b:
                rows += [(a, b, level), (b, a, level)]
    got = cc.convoys(pairs_df(spark, rows)).collect()
    for level in (30, 40):
        seen = set()
        for r in got:
            if r["repeat_num"] == level:
                assert not seen & set(r["cars"])
                seen |= set(r["cars"])
                assert r["convoy_id"] == min(r["cars"]) and len(r["cars"]) >= 2


def test_rounds_send_no_nodes_through_the_driver(spark):
    checkpoint_dir(spark)
    edges = spark.createDataFrame([(1, k, k - 1) for k in range(2, 30)], "level int, src long, dst long")
    for star in (cc._large_star, cc._small_star):
        plan = star(edges, ["level"])._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
