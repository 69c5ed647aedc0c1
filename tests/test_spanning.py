from __future__ import annotations

import os
import random

import pytest

from tandem.operators.spanning import convoys_above, spanning_links
from tandem.plans import convoys


def merged_in_order(pairs: dict) -> tuple[set, dict]:
    """Links found by merging pairs one by one, and each car's group at the end."""
    group, links = {}, set()
    for (a, b), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
        one, two = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not two:
            links.add((a, b, n))
            one |= two
            for car in two:
                group[car] = one
    return links, group


@pytest.mark.parametrize("seed", [1, 2])
def test_links_hold_the_convoys_of_every_threshold(spark, seed):
    rng = random.Random(seed)
    pairs = {}
    for _ in range(400):  # loose groups, many equal counts
        a, b = sorted(rng.sample(range(150), 2))
        pairs[a, b] = max(pairs.get((a, b), 0), rng.randint(21, 30))
    pairs |= {(1000, c): 25 for c in range(1001, 1300)}  # one hub
    pairs |= {(c, c + 1): 21 + c % 7 for c in range(2000, 2060)}  # a chain
    rows = [(a, b, n) if rng.random() < 0.5 else (b, a, n) for (a, b), n in pairs.items()]
    rows += [(b, a, n - 1) for a, b, n in rows[:50]] + [(5, 5, 99)]
    rng.shuffle(rows)
    links = spanning_links(spark.createDataFrame(rows, "car_id1 bigint, car_id2 bigint, repeat_num bigint"))
    found = [tuple(r) for r in links.collect()]
    assert len(found) == len(set(found)) and set(found) == merged_in_order(pairs)[0]
    for more_than in (20, 27):
        groups = merged_in_order({p: n for p, n in pairs.items() if n > more_than})[1]
        assert {tuple(r.cars) for r in convoys_above(links, more_than).collect()} == {tuple(sorted(g)) for g in groups.values()}


def test_no_pairs(spark):
    assert spanning_links(spark.createDataFrame([], "car_id1 bigint, car_id2 bigint, repeat_num bigint")).collect() == []


def test_links_of_written_pair_files(spark, data_root):
    """On real pair files, and the convoys above a count come from the stored table alone."""
    data_dir = os.path.join(data_root, "sf0.001")
    pairs = {}
    for r in convoys.read_pair_files(spark, data_dir).where("car_id1 <> car_id2").collect():
        key = tuple(sorted((r.car_id1, r.car_id2)))
        pairs[key] = max(pairs.get(key, 0), r.repeat_num)
    assert {tuple(r) for r in convoys.convoy_links(spark, data_dir).collect()} == merged_in_order(pairs)[0]
