from __future__ import annotations

import random
import re

import pytest
from sample_rows import sightings_df

from pyspark.sql import functions as F

from tandem.operators import mining
from tandem.operators import sessions as ss

# Sessions with a 60 s gap, case by case:
SESSION_ROWS = [
    (1, 10, 100), (2, 10, 159), (3, 10, 218),  # 59 s gaps chain: basket [1, 2, 3]
    (4, 10, 278),                              # exactly 60 s breaks; a lone row makes none
    (5, 10, 400), (5, 10, 410),                # one car twice: basket [5]
    (6, 10, 600), (6, 10, 600),                # a duplicate collapses to a lone row
    (1, 10, 800), (2, 10, 810),                # the road's last session: basket [1, 2]
    (1, 11, 100), (2, 11, 110),                # closed by the next row: basket [1, 2]
    (9, 11, 900),                              # the road's last session, lone
]


def brute_sessions(rows, gap=60):
    """Sessions by walking each road's sorted distinct rows."""
    out = []
    by_road = {}
    for car, road, ts in sorted(set(rows), key=lambda r: (r[1], r[2], r[0])):
        by_road.setdefault(road, []).append((ts, car))
    for road, seq in by_road.items():
        cur = [seq[0]]
        for prev, row in zip(seq, seq[1:]):
            if row[0] - prev[0] >= gap:
                out.append((road, cur))
                cur = []
            cur.append(row)
        out.append((road, cur))
    return out


def brute_baskets(rows, gap=60):
    result = {}
    for road, sess in brute_sessions(rows, gap):
        if len(sess) >= 2:
            cars = []
            for _, car in sess:
                if car not in cars:
                    cars.append(car)
            result[(road, sess[0][0])] = cars
    return result


def test_fixture_baskets(spark):
    rows = ss.distinct_rows(sightings_df(spark, SESSION_ROWS))
    got = {(r["road_id"], r["start_ts"]): r["cars"] for r in ss.baskets(rows).collect()}
    assert got == {(10, 100): [1, 2, 3], (10, 400): [5], (10, 800): [1, 2], (11, 100): [1, 2]}
    dropped = {(r["road_id"], r["start_ts"]) for r in ss.baskets(rows, drop_last_session=True).collect()}
    assert dropped == {(10, 100), (10, 400), (11, 100)}


def test_fixture_itemsets_and_supports(spark):
    rows = ss.distinct_rows(sightings_df(spark, SESSION_ROWS))
    for drop, freq in ((False, 3), (True, 2)):
        b = ss.baskets(rows, drop_last_session=drop)
        sets = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(b, min_support=0.5).collect()}
        assert sets == {(1,): freq, (2,): freq, (1, 2): freq}
        cars = {r["car_id"] for r in mining.frequent_cars(b.select(F.explode("cars").alias("car_id")), min_count=2).collect()}
        assert cars == {1, 2}


@pytest.mark.parametrize("block_s", [7, 60, 250, 3600])
def test_sessions_match_walk_for_any_block(spark, block_s):
    rnd = random.Random(block_s)
    rows = [(rnd.randint(1, 9), rnd.randint(1, 3), rnd.randint(-2000, 4000)) for _ in range(300)]
    rows += rows[:30]
    distinct = ss.distinct_rows(sightings_df(spark, rows))
    got = {
        (r["road_id"], r["start_ts"]): (r["end_ts"], r["n_rows"], r["n_cars"])
        for r in ss.sessions(distinct, block_s=block_s).collect()
    }
    want = {
        (road, s[0][0]): (s[-1][0], len(s), len({c for _, c in s}))
        for road, s in brute_sessions(rows)
    }
    assert got == want
    got_b = {(r["road_id"], r["start_ts"]): r["cars"] for r in ss.baskets(distinct, block_s=block_s).collect()}
    assert got_b == brute_baskets(rows)


def test_headways_cross_empty_blocks(spark):
    rows = [(1, 1, 10), (2, 1, 10), (3, 1, 50), (1, 1, 20000), (1, 2, 5)]
    got = {
        (r["road_id"], r["ts"], r["car_id"]): r["gap"]
        for r in ss.headways(ss.distinct_rows(sightings_df(spark, rows)), block_s=100).collect()
    }
    assert got == {(1, 10, 1): None, (1, 10, 2): 0, (1, 50, 3): 40, (1, 20000, 1): 19950, (2, 5, 1): None}


def test_text_ids_order_by_code_point(spark):
    rows = [("007", "r", 1), ("7", "r", 2), ("10", "r", 3)]
    df = spark.createDataFrame(rows, "car string, road string, ts bigint")
    b = ss.baskets(ss.distinct_rows(df, car="car", road="road")).collect()
    assert [r["cars"] for r in b] == [["007", "7", "10"]]


def test_largest_baskets_and_sizes(spark):
    rows = ss.distinct_rows(sightings_df(spark, SESSION_ROWS))
    b = ss.baskets(rows)
    sizes = {r["n_cars"]: r["n_baskets"] for r in ss.basket_sizes(b).collect()}
    assert sizes == {3: 1, 1: 1, 2: 2}
    top = ss.largest_baskets(b, 2).collect()
    assert [(r["rank"], r["road_id"], r["start_ts"]) for r in top] == [(1, 10, 100), (2, 10, 800)]


def test_session_windows_are_partitioned(spark):
    rows = ss.plate_rows(sightings_df(spark, SESSION_ROWS))
    plan = ss.baskets(rows)._jdf.queryExecution().executedPlan().toString()
    specs = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert specs and all(s.strip() for s in specs)  # every window has partition keys
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan


@pytest.mark.parametrize("block_s", [1, 45, 900])
def test_basket_members_equal_baskets_and_take_one_shuffle_of_the_rows(spark, block_s):
    rnd = random.Random(block_s)
    rows = [(rnd.randint(1, 12), rnd.randint(1, 3), rnd.randint(-3000, 6000)) for _ in range(300)]
    # a lone row that is there three times is still alone
    rows += rnd.sample(rows, 60) + [(99, 4, 100)] * 3
    log = sightings_df(spark, rows)
    members = ss.basket_members(log, 60, block_s)
    want = {(b["road_id"], b["start_ts"], car) for b in ss.baskets(log, 60).collect() for car in b["cars"]}
    got = [tuple(m) for m in members.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    plan = members._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.splitlines() if "- Exchange hashpartitioning(road_id" in line]
    assert len(shuffles) <= 4 and "ReusedExchange" in plan
