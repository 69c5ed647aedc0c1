from __future__ import annotations

import collections
import itertools
import random

import pytest

from pyspark.sql import functions as F

from tandem.operators import mining
from tandem.operators.closed_sets import closed_itemsets


def brute_itemsets(baskets, min_count):
    counts = collections.Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {s: n for s, n in counts.items() if n >= min_count}


def baskets_df(spark, baskets):
    return spark.createDataFrame([(b,) for b in baskets], "cars array<bigint>")


@pytest.mark.parametrize("seed", [3, 4])
def test_itemsets_match_enumeration(spark, seed):
    rnd = random.Random(seed)
    baskets = [rnd.sample(range(1, 9), rnd.randint(1, 5)) for _ in range(60)]
    for min_count in (2, 5, 12):
        got = {
            tuple(r["items"]): r["freq"]
            for r in mining.frequent_itemsets(baskets_df(spark, baskets), min_count=min_count).collect()
        }
        assert got == brute_itemsets(baskets, min_count)


def test_support_threshold_is_exact():
    assert mining.min_count_for_support(700, 0.01) == 7
    assert mining.min_count_for_support(701, 0.01) == 8
    assert mining.min_count_for_support(25, 7 / 25) == 7
    assert mining.min_count_for_support(3, 0.5) == 2


def test_min_support_counts_baskets(spark):
    baskets = [[1, 2]] * 7 + [[3]] * 693  # 700 baskets; 1% is exactly 7
    got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(baskets_df(spark, baskets)).collect()}
    assert got == {(1,): 7, (2,): 7, (1, 2): 7, (3,): 693}


def test_item_support_and_frequent_cars(spark):
    baskets = [[1, 2], [2, 1, 2], [3], [2]]
    df = baskets_df(spark, baskets)
    members = df.select(F.explode(F.array_distinct("cars")).alias("car_id"))
    assert {r["car_id"]: r["support"] for r in mining.item_support(members).collect()} == {1: 2, 2: 3, 3: 1}
    assert {r["car_id"] for r in mining.frequent_cars(members, min_count=2).collect()} == {1, 2}
    singles = {r["items"][0]: r["freq"] for r in mining.frequent_itemsets(df, min_count=2).collect() if len(r["items"]) == 1}
    assert singles == {r["car_id"]: r["support"] for r in mining.frequent_cars(members, min_count=2).collect()}


def closed_only(sets):
    """Of enumerated sets with their frequency, those that no larger one matches."""
    return {s: n for s, n in sets.items() if not any(n == m and set(s) < set(t) for t, m in sets.items())}


def members_df(spark, baskets):
    rows = [(b, 0, c) for b, cars in enumerate(baskets) for c in set(cars)]
    return spark.createDataFrame(rows, "road_id bigint, session_start bigint, car_id bigint")


@pytest.mark.parametrize("seed", [3, 4])
def test_closed_sets_match_enumeration(spark, seed):
    rnd = random.Random(seed)
    baskets = [rnd.sample(range(1, 9), rnd.randint(1, 5)) + [9] * (seed % 2) for _ in range(60)]
    for least in (2, 7):
        found = closed_itemsets(members_df(spark, baskets), ["road_id", "session_start"], min_count=least).collect()
        assert len(found) == len({tuple(r["items"]) for r in found})
        assert {tuple(r["items"]): r["freq"] for r in found} == closed_only(brute_itemsets(baskets, least))


def test_a_large_group_is_one_closed_set(spark):
    """All subsets of the group would be 2**70 sets."""
    group = list(range(100, 170))
    baskets = [group] * 20 + [[*group, 1]] * 5 + [[1, 2]] * 3 + [[7]] * 100
    found = closed_itemsets(members_df(spark, baskets), ["road_id", "session_start"], min_support=0.03).collect()
    assert {tuple(r["items"]): r["freq"] for r in found} == {tuple(group): 25, (1, *group): 5, (1,): 8, (7,): 100}
    assert closed_itemsets(members_df(spark, []), ["road_id", "session_start"]).collect() == []
