from __future__ import annotations

import datetime as dt
import random

import pytest

from tandem.operators import moves

S = "car_id long, road_id long, ts long"


@pytest.fixture(scope="module")
def roads(spark):
    # two intersections a degree of latitude apart, and a third beside the first
    return spark.createDataFrame(
        [(10, "North", 30.0, 114.0), (20, "South", 31.0, 114.0), (30, None, 30.0, 114.0)],
        "road_id long, district string, lat double, lon double",
    )


def test_impossible_moves_cross_midnight_and_skip_unknown_roads(spark, roads):
    rows = [(1, 10, 86390), (1, 99, 86395), (1, 20, 86410), (1, 20, 86410), (1, 10, 90000), (2, 10, 5), (2, 30, 5), (None, 10, 7)]
    got = moves.impossible_moves(spark.createDataFrame(rows, S), roads).collect()
    assert [(r["car_id"], r["prev_road_id"], r["prev_ts"], r["road_id"], r["ts"]) for r in got] == [(1, 10, 86390, 20, 86410)]
    assert got[0]["distance_km"] == pytest.approx(111.19, abs=0.01)
    # the way back takes an hour less ten seconds: too fast only for a lower limit
    assert moves.impossible_moves(spark.createDataFrame(rows, S), roads, max_kmh=100).count() == 2


def test_trip_flows(spark, roads):
    rows = [
        (1, 10, 86000), (1, 20, 87799),  # one trip over midnight
        (1, 10, 89599), (1, 99, 89600),  # 1800 s later: a new one, to an unknown road
        (2, 10, 86000), (2, 10, 86000),  # one row, repeated: no trip
        (None, 10, 86000), (None, 20, 86001),
    ]
    got = {tuple(r) for r in moves.trip_flows(spark.createDataFrame(rows, S), roads).collect()}
    assert got == {(dt.date(1970, 1, 1), "North", "South", 1, 1), (dt.date(1970, 1, 2), "North", None, 1, 1)}


def test_empty_log(spark, roads):
    none = spark.createDataFrame([], S)
    assert moves.impossible_moves(none, roads).count() == 0
    assert moves.trip_flows(none, roads).count() == 0


def journeys(rows, window_s, gap_s, min_roads):
    """Every two cars' meetings, walked through in order of time."""
    met = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and abs(a[2] - b[2]) < window_s:
                met.setdefault((a[0], b[0]), set()).add((max(a[2], b[2]), a[1]))
    found = set()
    for pair, meetings in met.items():
        last, groups = None, []
        for ts, road in sorted(meetings):
            if last is None or ts - last >= gap_s:
                groups.append([])
            groups[-1].append((ts, road))
            last = ts
        for group in groups:
            roads = tuple(dict.fromkeys(road for _, road in group))
            if len(roads) >= min_roads:
                found.add((*pair, group[0][0], group[-1][0], roads))
    return found
