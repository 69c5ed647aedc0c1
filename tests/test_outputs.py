"""What jobs leave behind: empty results, appended and replaced files, plans that spread hot keys."""

from __future__ import annotations

import pytest
from sample_rows import sightings_df

from tandem.operators import components as cc
from tandem.operators.ordering import day_ordered
from tandem.plans import convoys, daily, pairs


@pytest.fixture()
def small_city(spark, tmp_path):
    """Two cars that meet 25 times at one of three roads; every road is among the day's busiest."""
    rows = [(car, 1, 1_772_400_000 + 200 * k + car) for k in range(25) for car in (1, 2)] + [(3, 2, 1_772_400_000), (3, 3, 1_772_400_500)]
    log = sightings_df(spark, rows).selectExpr("car_id", "road_id", "ts", "timestamp_seconds(ts) AS recv_at")
    log.write.parquet(str(tmp_path / "sightings.parquet"))
    return str(tmp_path)


def test_pruning_everything_leaves_empty_tables(spark, small_city):
    for job in (daily.prune_sightings, pairs.pruned_companion_pairs, convoys.pruned_convoys):
        assert job(spark, small_city).collect() == []


def test_convoy_file_grows_and_pair_file_is_replaced(spark, small_city, tmp_path):
    out = str(tmp_path / "out")
    for times, mode in ((1, "overwrite"), (2, "append"), (1, "overwrite")):
        convoys.convoy_lines(spark, small_city, mode, out=out).collect()
        assert [r.value for r in spark.read.text(f"{out}/tuples").collect()] == ["[1,2]25"] * times
    for _ in range(2):
        pairs.pair_count_lines(spark, small_city, out=f"{out}/pairs-job").collect()
        lines = "".join(r.value for r in spark.read.text(f"{out}/pairs-job/result-all", wholetext=True).collect())
        assert lines == "[1,2,25]\r\n[2,1,25]\r\n"


def test_day_positions_do_not_depend_on_reused_shuffles(spark, data_root):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = day_ordered(spark.read.parquet(f"{data_root}/sf0.001/sightings.parquet")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    by_day: dict = {}
    for r in rows:
        by_day.setdefault(r.day, []).append((r.seq, r.ts, r.road_id))
    for day in by_day.values():
        day.sort()
        assert [d[0] for d in day] == list(range(1, len(day) + 1))
        assert [d[1:] for d in day] == sorted(d[1:] for d in day)


def test_a_hub_is_joined_in_several_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        edges = spark.range(1, 40_001).selectExpr("0L AS src", "id AS dst").repartition(8).checkpoint()
        u = edges.selectExpr("src AS u", "dst AS v")
        low = u.groupBy("u").agg({"v": "min"}).checkpoint()
        joined = u.join(low, "u")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        labels = cc.connected_components(edges)
        assert labels.where("component = 0").count() == labels.count() == 40_001
    finally:
        for key in settings:
            spark.conf.unset(key)
