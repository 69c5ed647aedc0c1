"""The few links that hold the convoys of every threshold.

Merging pairs from the highest count down gives the convoys above any count on the way. Only
pairs that join two groups matter for that: they form a maximum spanning forest, with fewer
links than there are cars. Once it is stored, the convoys above a chosen count are read from
its links alone.

The forest is built in Borůvka's rounds: every group picks its best pair that leads out of
it, and groups so linked merge. At least half of the groups that can still grow disappear in
each round. Pairs are ranked without ties, so the picks never close a circle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.components import connected_components
from tandem.session import stored_table

#: Rounds are written as tables: checkpoints hand on what Spark has inferred about their rows, which grows with every round.
_ROUNDS = "spanning_links"
_PAIR = ["car_id1", "car_id2", "repeat_num"]


def _roots(picks: DataFrame) -> DataFrame:
    """Follow ``picks(group, other)`` to their ends: ``group`` and ``root``, one for all groups that merge.

    Two groups that picked each other end the way of all that lead to them; the smaller is
    the root. Every round doubles the steps taken.
    """
    ways = picks.select("group", F.col("other").alias("root"))
    following = ways.select(F.col("group").alias("root"), F.col("root").alias("further"))
    mutual = F.col("further") == F.col("group")
    ways = ways.join(following, "root").select("group", F.when(mutual, F.least("group", "root")).otherwise(F.col("root")).alias("root"))
    ways = stored_table(ways.withColumn("moved", F.lit(True)), _ROUNDS)
    while not ways.where("moved").isEmpty():
        following = ways.select(F.col("group").alias("root"), F.col("root").alias("further"))
        ways = ways.join(following, "root").select(
            "group", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")
        )
        ways = stored_table(ways, _ROUNDS)
    return ways.drop("moved")


def spanning_links(pairs: DataFrame) -> DataFrame:
    """The pairs of ``pairs(car_id1, car_id2, repeat_num)`` that higher-ranked ones don't already connect.

    Direction is ignored, the highest count of a pair holds, and a car's pair with itself is
    left out. Pairs rank by count, then by the smaller and by the larger car. Returns
    ``car_id1 < car_id2`` and ``repeat_num``.
    """
    edges = stored_table(
        pairs.where("car_id1 <> car_id2")
        .groupBy(F.least("car_id1", "car_id2").alias("car_id1"), F.greatest("car_id1", "car_id2").alias("car_id2"))
        .agg(F.max("repeat_num").alias("repeat_num"))
        .select(*_PAIR, F.col("car_id1").alias("a"), F.col("car_id2").alias("b")),
        _ROUNDS,
    )
    found = [edges.select(*_PAIR).limit(0)]
    rank = F.struct((-F.col("repeat_num")).alias("less"), "car_id1", "car_id2")
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("group"), F.col("b").alias("other"), rank.alias("rank")).unionByName(
            edges.select(F.col("b").alias("group"), F.col("a").alias("other"), rank.alias("rank"))
        )
        best = ends.groupBy("group").agg(F.min(F.struct("rank", "other")).alias("best")).select("group", "best.*")
        best = stored_table(best, _ROUNDS)
        found.append(best.select("rank.car_id1", "rank.car_id2", (-F.col("rank.less")).alias("repeat_num")).distinct())
        merged = _roots(best)
        for end in ("a", "b"):
            edges = edges.join(merged.select(F.col("group").alias(end), F.col("root").alias(f"{end}_group")), end)
        edges = stored_table(
            edges.where("a_group <> b_group")
            .groupBy(F.least("a_group", "b_group").alias("a"), F.greatest("a_group", "b_group").alias("b"))
            .agg(F.min(rank).alias("rank"))
            .select("rank.car_id1", "rank.car_id2", (-F.col("rank.less")).alias("repeat_num"), "a", "b"),
            _ROUNDS,
        )
    return reduce(DataFrame.unionByName, found)


def convoys_above(links: DataFrame, more_than: int) -> DataFrame:
    """The convoys of all pairs that met more than ``more_than`` times, from stored links: ``convoy_id, cars``."""
    labels = connected_components(links.where(F.col("repeat_num") > more_than), src="car_id1", dst="car_id2")
    return labels.groupBy(F.col("component").alias("convoy_id")).agg(F.array_sort(F.collect_list("node")).alias("cars"))
