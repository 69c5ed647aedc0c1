from __future__ import annotations

import collections
import random
import re

import pytest
from sample_rows import sightings_df

from tandem.operators import encounters as enc
from tandem.plans import convoys, pairs
from tandem.sources.tables import read_sightings


def brute_pairs(rows, window=90):
    """Ordered pair counts by comparing every two rows."""
    counts = collections.Counter()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] != b[0] and abs(a[2] - b[2]) < window:
                counts[(a[0], b[0])] += 1
    return counts


def as_counter(df, cols=("car_id1", "car_id2", "repeat_num")):
    return collections.Counter({(r[cols[0]], r[cols[1]]): r[cols[2]] for r in df.collect()})


# Boundaries: 89 s matches and 90 s does not; another road never matches; an exact
# repeat and a later re-sighting both count.
BOUNDARY_ROWS = [
    (1, 10, 1000), (2, 10, 1089), (3, 10, 1090),
    (4, 11, 1000),
    (5, 12, 2000), (5, 12, 2000), (6, 12, 2010), (5, 12, 2020),
]


def test_boundaries(spark):
    s = sightings_df(spark, BOUNDARY_ROWS)
    assert enc.encounters(s).count() == 10
    got = as_counter(enc.pair_counts(s))
    assert got == {(1, 2): 1, (2, 1): 1, (2, 3): 1, (3, 2): 1, (5, 6): 3, (6, 5): 3}
    assert as_counter(enc.pair_counts(s, more_than=2)) == {(5, 6): 3, (6, 5): 3}
    assert enc.frequent_encounters(s, more_than=2).count() == 6
    assert enc.pair_counts(s, more_than=3).count() == 0
    assert as_counter(enc.unordered_pair_counts(s)) == {(1, 2): 1, (2, 3): 1, (5, 6): 3}


def sample_rows():
    """Rows whose 90 s pair counts are those of a known list of 20 lines.

    Each car gets ``n`` sightings one second apart, so two cars on one road give
    ``n1 x n2`` encounters.
    """
    plan = {
        1: {342658: 32, 125427: 40},
        2: {47522: 10, 101836: 53},
        3: {2605: 13, 56798: 39},
        4: {58925: 11, 248739: 41},
        5: {359714: 21, 346080: 21, 362949: 20, 362235: 19},
    }
    rows = []
    for road, cars in plan.items():
        for car, n in cars.items():
            rows += [(car, road, 1000 + i) for i in range(n)]
    return rows


SAMPLE_OUTPUT = {
    (125427, 342658): 1280, (47522, 101836): 530, (2605, 56798): 507, (58925, 248739): 451,
    (346080, 359714): 441, (346080, 362949): 420, (359714, 362949): 420,
    (346080, 362235): 399, (359714, 362235): 399, (362235, 362949): 380,
}


def test_sample_output(spark):
    s = sightings_df(spark, sample_rows())
    got = as_counter(enc.pair_counts(s, more_than=20))
    want = {}
    for (a, b), n in SAMPLE_OUTPUT.items():
        want[(a, b)] = n
        want[(b, a)] = n
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_band_join_equals_plain_join(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 12), rnd.randint(1, 3), rnd.randint(-400, 400)) for _ in range(160)]
    rows += rows[:20]  # repeated rows multiply encounters
    s = sightings_df(spark, rows)
    want = brute_pairs(rows)
    assert as_counter(enc.pair_counts(s)) == want
    assert enc.encounters(s).count() == sum(want.values())
    for window in (1, 7, 250):
        assert as_counter(enc.pair_counts(s, window_s=window)) == brute_pairs(rows, window)


def test_daily_counts_sum_to_pair_counts(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 8), rnd.randint(1, 2), 86400 * 3 + rnd.randint(-300, 300)) for _ in range(120)]
    s = sightings_df(spark, rows)
    daily = enc.daily_pair_counts(s).collect()
    days = {r["day"] for r in daily}
    assert len(days) == 2  # encounters around midnight fall on both days
    total = collections.Counter()
    for r in daily:
        total[(r["car_id1"], r["car_id2"])] += r["repeat_num"]
    assert total == brute_pairs(rows)


def test_one_car_and_listed_cars(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 6), rnd.randint(1, 2), rnd.randint(0, 600)) for _ in range(100)]
    s = sightings_df(spark, rows)
    want = brute_pairs(rows)
    got = {r["companion_id"]: r["repeat_num"] for r in enc.companions_of(s, 3).collect()}
    assert got == {b: n for (a, b), n in want.items() if a == 3}
    meetings = enc.meetings_of(s, 3).collect()
    assert len(meetings) == sum(n for (a, _), n in want.items() if a == 3)
    listed = spark.createDataFrame([(3,), (3,), (5,)], "car_id bigint")
    got_set = {(r["car_id"], r["companion_id"]): r["repeat_num"] for r in enc.companions_of_set(s, listed).collect()}
    assert got_set == {k: n for k, n in want.items() if k[0] in (3, 5)}


def test_top_pairs_ranks_with_ties(spark):
    s = sightings_df(spark, sample_rows())
    top = enc.top_pairs(enc.pair_counts(s), 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert (top[0]["car_id1"], top[0]["car_id2"], top[0]["repeat_num"]) == (125427, 342658, 1280)
    assert (top[1]["car_id1"], top[1]["car_id2"]) == (342658, 125427)


def test_threshold_must_be_whole(spark):
    assert enc.check_threshold("20") == 20
    for bad in ("2.5", "twenty", 2.5, True):
        with pytest.raises(ValueError):
            enc.check_threshold(bad)


def test_no_cartesian_or_python_in_band_join(spark):
    s = sightings_df(spark, BOUNDARY_ROWS)
    plan = enc.pair_counts(s)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "SortMergeJoin" in plan


def test_results_ignore_row_order_and_partitioning(spark):
    rnd = random.Random(21)
    rows = [(rnd.randint(1, 10), rnd.randint(1, 3), rnd.randint(0, 900)) for _ in range(200)]
    base = sorted(tuple(r) for r in enc.pair_counts(sightings_df(spark, rows)).collect())
    shuffled = list(reversed(rows))
    for parts in (1, 7):
        df = sightings_df(spark, shuffled).repartition(parts)
        assert sorted(tuple(r) for r in enc.pair_counts(df).collect()) == base


def test_hot_bucket_is_split_and_counts_stay_exact(spark):
    # one intersection and one 90 s bucket hold most rows: AQE must split it
    rnd = random.Random(5)
    hot = [(rnd.randint(1, 40), 1, 9000 + rnd.randint(0, 89)) for _ in range(1500)]
    rest = [(rnd.randint(1, 40), rnd.randint(2, 30), rnd.randint(0, 100000)) for _ in range(1500)]
    rows = hot + rest
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        df = enc.pair_counts(sightings_df(spark, rows).repartition(8))
        got = collections.Counter({(r[0], r[1]): r[2] for r in df.collect()})
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert got == brute_pairs(rows)


def test_car_lookups_do_not_shuffle_the_log(spark, data_root):
    log = read_sightings(spark, f"{data_root}/sf0.001")
    met = enc.meetings_of(log, 900000001)
    assert met.count()
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_frequent_pairs_are_exact_and_chance_ones_stay_out_of_the_join(spark):
    # most cars pass one busy intersection; some also drive together elsewhere, with repeated rows
    rnd = random.Random(8)
    rows = [(rnd.randint(1, 60), 1, rnd.randint(0, 3000)) for _ in range(600)]
    for group in range(8):
        for _ in range(rnd.randint(2, 12)):
            road, ts = rnd.randint(2, 12), rnd.randint(0, 9000)
            rows += [(group * 4 + k, road, ts + rnd.randint(0, 60)) for k in range(1, 4)]
    rows += rnd.sample(rows, 60)
    s, want = sightings_df(spark, rows), brute_pairs(rows)
    for more_than in (0, 3, 6, 11, 25):
        assert as_counter(enc.pair_counts(s, more_than=more_than)) == {p: n for p, n in want.items() if n > more_than}
    # cars that pass the busy intersection a few times meet many others there, none of them often
    chance = [(100 + k % 400, 1, rnd.randint(0, 3000)) for k in range(1200)]
    weighted = enc.weighted_rows(sightings_df(spark, rows[-60:] + chance))
    joined = enc.frequent_row_pairs(enc.bounded_rows(weighted), more_than=11).count()
    assert joined < enc.unordered_row_pairs(weighted).count() / 10


def test_highest_counts_hold_all_ties_and_leave_rare_pairs_out(spark):
    rnd = random.Random(4)
    rows = [(rnd.randint(1, 80), 1, rnd.randint(0, 9000)) for _ in range(400)]
    rows += [(car, 2, 1000 * k) for car in (91, 92, 93) for k in range(40)]
    want = {p: n for p, n in brute_pairs(rows).items() if p[0] < p[1]}
    got = as_counter(enc.highest_pair_counts(sightings_df(spark, rows), k=2))
    assert {p: n for p, n in got.items() if n == 40} == {(91, 92): 40, (91, 93): 40, (92, 93): 40}
    assert got.items() <= want.items() and len(got) < len(want) / 2
    few = rows[:3]
    assert as_counter(enc.highest_pair_counts(sightings_df(spark, few), k=9)) == {p: n for p, n in brute_pairs(few).items() if p[0] < p[1]}


def test_bounds_take_one_shuffle_of_the_rows_for_traffic_and_weights(spark, monkeypatch):
    monkeypatch.setattr(enc, "stored_table", lambda df, name: df)
    rows = enc.bounded_rows(enc.weighted_rows(sightings_df(spark, BOUNDARY_ROWS)))
    got = {(r["car_id"], r["road_id"], r["ts"]): (r["left"], r["busier"], r["most"]) for r in rows.collect()}
    assert got[5, 12, 2000] == (3, 0, 3)
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_high_bounds_leave_counts_exact(spark):
    # the same pairs meet at busy and quiet intersections, so each threshold cuts at another one
    rnd = random.Random(31)
    rows = [(rnd.randint(1, 25), rnd.choice([1, 1, 1, 1, 2, 2, 3, 4, 5]), rnd.randint(-2000, 2000)) for _ in range(900)]
    rows += rnd.choices(rows, k=90)
    s, want = sightings_df(spark, rows), brute_pairs(rows)
    for more_than in (1, 2, 9, 40, 70, 100):
        assert as_counter(enc.pair_counts(s, more_than=more_than)) == {p: n for p, n in want.items() if n > more_than}


def test_frequent_counts_store_no_row_pairs(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(enc, "stored_table", lambda df, name: stored.setdefault(name, df))
    s = sightings_df(spark, sample_rows())
    assert as_counter(enc.unordered_pair_counts(s, more_than=400)) == {p: n for p, n in SAMPLE_OUTPUT.items() if n > 400}
    # what is stored has a row for each pair of cars that may pass, not for each of their encounters
    assert "row_pairs" not in stored
    assert stored["possible_pairs"].count() <= len(SAMPLE_OUTPUT)


@pytest.mark.parametrize(("job", "n_rows"), [
    (pairs.trip_pair_counts, 2 * len(SAMPLE_OUTPUT)),
    (pairs.frequent_encounters, 2 * sum(SAMPLE_OUTPUT.values())),
    (convoys.mutual_companions, 5),
])
def test_jobs_of_frequent_pairs_store_no_row_pairs(spark, tmp_path, monkeypatch, job, n_rows):
    stored, store = [], enc.stored_table
    monkeypatch.setattr(enc, "stored_table", lambda df, name: stored.append(name) or store(df, name))
    log = sightings_df(spark, sample_rows()).selectExpr("*", "timestamp_seconds(ts) AS recv_at")
    log.write.parquet(f"{tmp_path}/sightings.parquet")
    assert job(spark, str(tmp_path)).count() == n_rows
    assert stored == ["bounded_rows", "possible_pairs"]


def shuffle_keys(df):
    """Keys of the shuffles that ``df`` writes; one that is read twice is written once."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    found = [line.partition("- Exchange hashpartitioning(")[2] for line in plan.splitlines()]
    return sorted(re.sub(r"#\d+L?|, \d+\).*", "", keys) for keys in found if keys)


def test_both_sides_of_the_band_join_read_one_shuffle(spark):
    joined = enc.unordered_row_pairs(enc.weighted_rows(sightings_df(spark, BOUNDARY_ROWS)))
    assert shuffle_keys(joined) == ["road_id, bucket", "road_id, ts, car_id"]


def test_trips_are_made_distinct_in_the_shuffle_that_bounds_them(spark, tmp_path, monkeypatch):
    stored, store = {}, enc.stored_table
    monkeypatch.setattr(enc, "stored_table", lambda df, name: store(stored.setdefault(name, df), name))
    log = sightings_df(spark, sample_rows() * 2).selectExpr("*", "timestamp_seconds(ts) AS recv_at")
    log.write.parquet(f"{tmp_path}/sightings.parquet")
    assert as_counter(pairs.trip_pair_counts(spark, str(tmp_path))) == as_counter(enc.pair_counts(sightings_df(spark, set(sample_rows())), more_than=20))
    assert shuffle_keys(stored["bounded_rows"]) == ["car_id", "road_id"]


def test_chance_companions_of_listed_cars_are_not_counted(spark, monkeypatch):
    # a listed car drives with car 2 and meets all others once or twice
    rnd = random.Random(12)
    rows = [(car, road, 1000 * road) for road in range(30) for car in (1, 2)]
    rows += [(10 + k % 300, 40, rnd.randint(0, 3000)) for k in range(600)] + [(1, 40, 100 * k) for k in range(30)]
    stored = {}
    monkeypatch.setattr(enc, "stored_table", lambda df, name: stored.setdefault(name, df))
    found = enc.companions_of_set(sightings_df(spark, rows), spark.createDataFrame([(1,), (1,), (10,)], "car_id long"), more_than=20)
    assert [tuple(r) for r in found.collect()] == [(1, 2, brute_pairs(rows)[1, 2])]
    assert stored["possible_pairs"].count() == 1


def test_a_repeated_row_does_not_let_chance_pairs_into_the_join(spark):
    # each car passes one busy intersection twelve times, far apart, and one of its rows is there twice
    rnd = random.Random(5)
    rows = [(car, 1, 1000 * k + rnd.randint(0, 300)) for car in range(40) for k in range(12)]
    rows += rows[::12]
    bounded = enc.bounded_rows(enc.weighted_rows(sightings_df(spark, rows)))
    assert {(r["left"], r["most"], r["again"]) for r in bounded.collect()} == {(13, 2, 1)}
    assert enc.frequent_row_pairs(bounded, more_than=20).count() == 0
    want = {p: n for p, n in brute_pairs(rows).items() if n > 10}
    assert want and as_counter(enc.pair_counts(sightings_df(spark, rows), more_than=10)) == want
