from __future__ import annotations

import datetime as dt
import os
import random

from tandem.operators.distinct import cars_by_period, daily_sketches
from tandem.plans.daily import distinct_cars_by_period

T0 = 1772323200  # 2026-03-01 00:00:00 UTC
COLUMNS = "car_id bigint, road_id bigint, ts bigint"


def test_estimates_are_close_for_every_period(spark):
    rng = random.Random(5)
    days = [0, 1, 2, 5, -9000]
    cars = {d: set(rng.sample(range(20_000), rng.choice([3, 2000, 9000]))) for d in days}
    rows = [(c, 1, T0 + 86400 * d + rng.randrange(86400)) for d, own in cars.items() for c in own]
    rows += rows[:500] + [(None, 1, T0 + 86400 * 3)]
    found = {(r.first_day, r.last_day): r.n_cars_est for r in cars_by_period(daily_sketches(spark.createDataFrame(rows, COLUMNS))).collect()}
    exact = {
        tuple(dt.date(2026, 3, 1) + dt.timedelta(d) for d in (a, b)): len(set().union(*(own for d, own in cars.items() if a <= d <= b)))
        for a in days for b in days if a <= b
    }
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    assert cars_by_period(daily_sketches(spark.createDataFrame([], COLUMNS))).collect() == []


def test_later_days_are_added_to_stored_summaries(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "cars")
    whole = {tuple(r) for r in distinct_cars_by_period(spark, data_dir, out).collect()}
    assert len(whole) > 400
    stored = spark.read.parquet(f"{out}/summaries").count()
    assert {tuple(r) for r in distinct_cars_by_period(spark, data_dir, out, since_day="2026-03-20").collect()} == whole
    assert spark.read.parquet(f"{out}/summaries").count() == stored
