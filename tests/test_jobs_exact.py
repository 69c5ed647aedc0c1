"""Jobs whose result SQL does not state, checked on real tables against exact values."""

from __future__ import annotations

import collections
import itertools
import math
import os

import duckdb
import pytest

from tandem.plans import baskets, daily, lines, pairs


def brute_itemsets(basket_lists, min_count):
    """All itemsets in at least ``min_count`` baskets; only frequent cars can be in one."""
    single = collections.Counter(c for b in basket_lists for c in set(b))
    frequent = {c for c, n in single.items() if n >= min_count}
    counts = collections.Counter()
    for b in basket_lists:
        items = sorted(set(b) & frequent)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {s: n for s, n in counts.items() if n >= min_count}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_companion_sets_match_enumeration(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    basket_lists = [r["cars"] for r in baskets.baskets(spark, data_dir).collect()]
    got = {tuple(r["items"]): r["freq"] for r in baskets.companion_sets(spark, data_dir).collect()}
    want = brute_itemsets(basket_lists, math.ceil(len(basket_lists) / 100))
    assert got == want and any(len(k) > 1 for k in got)
    lines_out = {r["line"] for r in baskets.itemset_lines(spark, data_dir).collect()}
    assert lines_out == {"[[" + ", ".join(map(str, k)) + "]]," + str(n) for k, n in want.items()}


def test_text_id_jobs_match_enumeration(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    parsed = lines.parse_sighting_lines_stripped(spark, data_dir).collect()
    rows = sorted({(r["road"], r["ts"], r["car"]) for r in parsed})
    sessions = []
    for road, group in itertools.groupby(rows, key=lambda r: r[0]):
        seq = list(group)
        cur = [seq[0]]
        for prev, row in zip(seq, seq[1:]):
            if row[1] - prev[1] >= 60:
                sessions.append(cur)
                cur = []
            cur.append(row)
        sessions.append(cur)
    basket_lists = [[r[2] for r in s] for s in sessions if len(s) >= 2]
    got = {tuple(r["items"]): r["freq"] for r in baskets.companion_sets_from_files(spark, data_dir).collect()}
    assert got == brute_itemsets(basket_lists, math.ceil(len(basket_lists) / 100))
    support = collections.Counter(c for b in basket_lists for c in set(b))
    got_cars = {r["car"]: r["support"] for r in baskets.frequent_cars_from_files(spark, data_dir).collect()}
    assert got_cars == {c: n for c, n in support.items() if n >= 5}


def _exact(data_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sightings AS SELECT * FROM read_parquet('{data_dir}/sightings.parquet')")
    return con.sql(sql).fetchall()


def test_approx_distinct_cars_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = dict(_exact(data_dir, """
        SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), count(DISTINCT car_id)
        FROM sightings WHERE car_id IS NOT NULL GROUP BY 1"""))
    got = {r["day"]: r["n_cars_est"] for r in daily.approx_daily_distinct_cars(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _rank_ok(sorted_values, estimate, q, tol=0.0):
    n = len(sorted_values)
    slack = max(1, math.floor(0.01 * n))
    positions = [i + 1 for i, v in enumerate(sorted_values) if abs(v - estimate) <= tol]
    return any(abs(p - q * n) <= slack + 1 for p in positions)


def test_approx_quantiles_within_rank_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    gaps = collections.defaultdict(list)
    for r in baskets.headways(spark, data_dir).collect():
        if r["gap"] is not None:
            gaps[r["road_id"]].append(r["gap"])
    got = daily.approx_headway_quantiles(spark, data_dir).collect()
    assert {r["road_id"] for r in got} == set(gaps)
    for r in got:
        values = sorted(gaps[r["road_id"]])
        assert r["n_gaps"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)

    delays = collections.defaultdict(list)
    for day, d in _exact(data_dir, """
            SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), (epoch_us(recv_at) - ts * 1000000) / 1e6
            FROM sightings"""):
        delays[day].append(d)
    for r in daily.approx_arrival_delay(spark, data_dir).collect():
        values = sorted(delays[r["day"]])
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50_s"], 0.5, 1e-6) and _rank_ok(values, r["p99_s"], 0.99, 1e-6)


def test_quarantine_and_parse_split_every_line(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    good = lines.parse_sighting_lines(spark, data_dir).count()
    bad = lines.quarantine_sighting_lines(spark, data_dir).count()
    con = duckdb.connect()
    non_empty = con.sql(f"""
        SELECT count(*) FROM read_parquet('{data_dir}/sighting_lines.parquet')
        WHERE (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END) <> ''
    """).fetchall()[0][0]
    assert good + bad == non_empty


def test_companion_pairs_from_files_counts_each_delivery_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    parsed = lines.parse_sighting_lines(spark, data_dir).dropDuplicates(["source_file", "line_no"]).collect()
    rows = [(r["car_id"], r["road_id"], r["ts"]) for r in parsed]
    by_road = collections.defaultdict(list)
    for car, road, ts in rows:
        by_road[road].append((ts, car))
    want = collections.Counter()
    for seq in by_road.values():
        for a, b in itertools.permutations(range(len(seq)), 2):
            (ta, ca), (tb, cb) = seq[a], seq[b]
            if ca != cb and abs(ta - tb) < 90:
                want[(ca, cb)] += 1
    got = {(r["car_id1"], r["car_id2"]): r["repeat_num"] for r in pairs.companion_pairs_from_files(spark, data_dir).collect()}
    assert got == {k: n for k, n in want.items() if n > 20}
