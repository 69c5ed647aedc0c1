"""Groups of cars in which every two are companions.

Connected groups merge whatever one chance link holds together; these do not. Cars are
ranked by their number of companions, and every group is searched for at its lowest car,
among that car's higher companions. With ``m`` pairs a car has at most ``sqrt(2 * m)`` of
those, even a bus that has met everyone, so no search holds a hub's whole neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.session import stored_table


def complete_groups(near: dict[int, set[int]]) -> Iterator[list[int]]:
    """The largest sets of cars that are all ``near`` each other (Bron-Kerbosch with pivots)."""
    waiting = [([], set(near), set())]
    while waiting:
        chosen, free, used = waiting.pop()
        if not free and not used:
            yield chosen
            continue
        pivot = max(free | used, key=lambda car: len(near[car] & free))
        for car in free - near[pivot]:
            waiting.append(([*chosen, car], free & near[car], used & near[car]))
            free, used = free - {car}, used | {car}


def _groups_from(links: pd.DataFrame) -> pd.DataFrame:
    """Groups whose lowest car is ``low``, from its own links (``a`` is ``low``) and those among its companions."""
    low = int(links["low"].iloc[0])
    count = {}
    near: dict[int, set[int]] = {}
    for a, b, n in zip(links["a"].tolist(), links["b"].tolist(), links["repeat_num"].tolist(), strict=True):
        count[a, b] = count[b, a] = n
        near.setdefault(b, set())
        if a != low:
            near.setdefault(a, set()).add(b)
            near[b].add(a)
    rows = []
    for number, found in enumerate(complete_groups(near)):
        cars = sorted([low, *found])
        least = min(count[a, b] for k, a in enumerate(cars) for b in cars[k + 1 :])
        rows.append((low, number, cars, least))
    return pd.DataFrame(rows, columns=["low", "number", "cars", "min_repeat_num"])


def mutual_groups(pairs: DataFrame) -> DataFrame:
    """Groups of ``pairs(car_id1, car_id2, repeat_num)`` in which every two cars are a pair and that no car can join.

    Direction is ignored, the highest count of a pair holds, and a car's pair with itself is
    left out. Returns ``cars``, ascending, and ``min_repeat_num``, the lowest count among
    them. A car may be in several groups; none contains another.
    """
    edges = stored_table(
        pairs.where("car_id1 <> car_id2")
        .groupBy(F.least("car_id1", "car_id2").alias("a"), F.greatest("car_id1", "car_id2").alias("b"))
        .agg(F.max("repeat_num").alias("repeat_num")),
        "mutual_groups",
    )
    ranks = edges.select(F.explode(F.array("a", "b")).alias("car")).groupBy("car").agg(F.count(F.lit(1)).alias("companions"))
    for end in ("a", "b"):
        edges = edges.join(ranks.select(F.col("car").alias(end), F.struct("companions", "car").alias(f"{end}_rank")), end)
    upward = F.col("a_rank") < F.col("b_rank")
    edges = stored_table(
        edges.select(
            F.when(upward, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(upward, F.col("b")).otherwise(F.col("a")).alias("b"), "repeat_num"
        ),
        "mutual_groups",
    )
    own = edges.select(F.col("a").alias("low"), "a", "b", "repeat_num")
    ends = edges.select(F.col("a").alias("low"), F.col("b").alias("end"))
    among = ends.withColumnRenamed("end", "a").join(edges, "a").join(ends.withColumnRenamed("end", "b"), ["low", "b"])
    found = stored_table(
        own.unionByName(among.select(*own.columns)).groupBy("low").applyInPandas(
            _groups_from, "low long, number long, cars array<long>, min_repeat_num long"
        ),
        "mutual_groups",
    )
    # A group can still grow if some car below its lowest one is a companion of all its members.
    below = edges.select(F.col("a").alias("joins"), F.col("b").alias("low"))
    asked = found.join(below, "low").select("low", "number", "joins", F.size("cars").alias("size"), F.explode("cars").alias("car"))
    met = asked.join(edges.select(F.col("a").alias("joins"), F.col("b").alias("car")), ["joins", "car"])
    grows = met.groupBy("low", "number", "joins", "size").count().where("count = size").select("low", "number").distinct()
    return found.join(grows, ["low", "number"], "left_anti").select("cars", "min_repeat_num")
