from __future__ import annotations

import datetime as dt
import random

from tandem.operators.ordering import day_ordered


def test_day_positions_follow_the_sort(spark):
    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for _ in range(400):
        ts = 1772323200 + rnd.randint(-3000, 3 * 86400)
        car = rnd.choice([None, 1, 2, 3, 4])
        rows.append((car, rnd.randint(1, 3), ts, base + dt.timedelta(seconds=rnd.randint(0, 10))))
    rows += rows[:15]  # identical rows take neighbouring positions
    log = spark.createDataFrame(rows, "car_id bigint, road_id bigint, ts bigint, recv_at timestamp")
    got = day_ordered(log, num_partitions=5).collect()
    assert len(got) == len(rows)
    by_day = {}
    for r in got:
        by_day.setdefault(r["day"], []).append(r)
    for day, day_rows in by_day.items():
        day_rows.sort(key=lambda r: r["seq"])
        assert [r["seq"] for r in day_rows] == list(range(1, len(day_rows) + 1))
        keys = [(r["ts"], r["road_id"], -1 if r["car_id"] is None else r["car_id"], r["recv_at"]) for r in day_rows]
        assert keys == sorted(keys)
        assert all(dt.date(1970, 1, 1) + dt.timedelta(days=r["ts"] // 86400) == day for r in day_rows)
