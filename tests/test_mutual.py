from __future__ import annotations

import os
import random
from itertools import combinations

from tandem.operators.mutual import mutual_groups
from tandem.plans import convoys, pairs


def grown(counts: dict) -> dict:
    """All groups that no car can join, by growing every complete group car by car."""
    cars = sorted({c for pair in counts for c in pair})
    waiting, done, out = [frozenset(p) for p in counts], set(), {}
    while waiting:
        group = waiting.pop()
        if group in done:
            continue
        done.add(group)
        larger = [group | {c} for c in cars if c not in group and all(tuple(sorted((c, g))) in counts for g in group)]
        waiting += larger
        if not larger:
            out[tuple(sorted(group))] = min(counts[p] for p in combinations(sorted(group), 2))
    return out


def test_groups_equal_those_grown_car_by_car(spark):
    rng = random.Random(3)
    counts = {tuple(sorted(rng.sample(range(25), 2))): rng.randint(21, 40) for _ in range(150)}
    counts |= {(100, c): 50 for c in range(101, 180)} | {(c, c + 1): 30 for c in range(101, 140, 2)}  # a hub with loose couples
    counts |= {p: 60 for p in combinations(range(200, 209), 2)}
    rows = [(a, b, n) for (a, b), n in counts.items()]
    rows += [(b, a, n - 1) for a, b, n in rows[::2]] + [(7, 7, 99)]
    found = mutual_groups(spark.createDataFrame(rows, "car_id1 bigint, car_id2 bigint, repeat_num bigint")).collect()
    assert len(found) == len({tuple(r.cars) for r in found})
    assert {tuple(r.cars): r.min_repeat_num for r in found} == grown(counts)


def test_no_pairs_give_no_groups(spark):
    assert mutual_groups(spark.createDataFrame([], "car_id1 bigint, car_id2 bigint, repeat_num bigint")).collect() == []


def test_groups_cover_the_companion_pairs_of_the_log(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = {(r.car_id1, r.car_id2): r.repeat_num for r in pairs.unordered_pair_counts(spark, folder).collect()}
    found = convoys.mutual_companions(spark, folder).collect()
    assert found and {tuple(r.cars): r.min_repeat_num for r in found} == grown(counts)
