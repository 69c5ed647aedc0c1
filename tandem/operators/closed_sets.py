"""Closed sets of cars: those that no larger set matches in frequency.

A group of 30 cars that always travel together has a billion subsets, all equally frequent,
and one closed set. Every frequent set is a subset of a closed one that is as frequent, so
the closed sets lose nothing.

They are found by prefix-preserving closure extension (Uno et al., "LCM ver. 2", FIMI 2004).
A closed set is extended by one further item and closed again, that is, joined by every item
that all its baskets share. The result counts only if no item before the new one was added;
thus each closed set comes up once, from one parent, and no list of sets seen is needed.

A round extends all sets of one generation together. Baskets with the same frequent items
stand as one with a weight, counts and shared items are aggregates that combine before they
are shuffled, and no group of baskets is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.operators.mining import item_support, min_count_for_support
from tandem.session import stored_table

#: Items whose presence one bigint column holds.
_WORD = 63
_ROUNDS = "closed_itemsets"


def _presence(items: Column, word: int) -> Column:
    """The items of one word as bits."""
    own = F.filter(items, lambda i: F.call_function("div", i, F.lit(_WORD)) == word)
    return F.aggregate(own, F.lit(0).cast("long"), lambda bits, i: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i % _WORD)))


def _present(words: list[str]) -> Column:
    """The items whose bits are set, ascending."""

    def of_word(k: int, word: str) -> Column:
        bits = F.filter(F.sequence(F.lit(0), F.lit(_WORD - 1)), lambda b: F.getbit(F.col(word), b) == 1)
        return F.transform(bits, lambda b: b + _WORD * k)

    return F.concat(*(of_word(k, word) for k, word in enumerate(words)))


def closed_itemsets(
    members: DataFrame, basket: list[str], item: str = "car_id", *, min_support: float = 0.01, min_count: int | None = None
) -> DataFrame:
    """Closed sets that are in enough baskets: ``items``, ascending, and ``freq``.

    ``members`` has a row per basket (named by the columns ``basket``) and item, each once. A set
    counts from ``min_support`` times all baskets on, or from ``min_count`` baskets if given. At
    most (mean basket size / ``min_support``) items are frequent; only these reach the driver.
    """
    spark = members.sparkSession
    n_baskets = members.select(*basket).distinct().count()
    least = min_count or min_count_for_support(n_baskets, min_support)
    frequent = item_support(members, item).where(F.col("support") >= least).orderBy("support", item).collect()
    ranks = spark.createDataFrame([(r[item], i) for i, r in enumerate(frequent)], f"item {members.schema[item].dataType.simpleString()}, rank int")
    words = [f"w{k}" for k in range(-(-len(frequent) // _WORD))]
    if not words:
        return members.select(F.array(item).alias("items"), F.lit(0).cast("long").alias("freq")).limit(0)

    everywhere = [i for i, r in enumerate(frequent) if r["support"] == n_baskets]
    common = F.array(*(F.lit(i) for i in everywhere)).cast("array<int>")
    rows = stored_table(
        members.select(*basket, F.col(item).alias("item")).join(F.broadcast(ranks), "item")
        .groupBy(*basket).agg(F.sort_array(F.collect_list("rank")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
        .select("items", "weight", *(_presence(F.col("items"), k).alias(w) for k, w in enumerate(words)), common.alias("own"), F.lit(-1).alias("core")),
        _ROUNDS,
    )
    generations = [rows.select(common.alias("items"), F.lit(n_baskets).cast("long").alias("freq")).limit(1 if everywhere else 0)]
    while True:
        ahead = F.filter(F.array_except("items", "own"), lambda i: i > F.col("core"))
        extended = rows.withColumn("next", F.explode(ahead))
        closed = extended.groupBy("own", "next").agg(F.sum("weight").alias("freq"), *(F.bit_and(w).alias(w) for w in words))
        closed = closed.where(F.col("freq") >= least).select("own", "next", "freq", _present(words).alias("closure"))
        before = [F.filter(c, lambda i: i < F.col("next")) for c in ("closure", "own")]
        closed = stored_table(closed.where(before[0] == before[1]), _ROUNDS)
        if closed.isEmpty():
            break
        generations.append(closed.select(F.col("closure").alias("items"), "freq"))
        rows = extended.join(closed.drop("freq"), ["own", "next"]).select(
            "items", "weight", *words, F.col("closure").alias("own"), F.col("next").alias("core")
        )
        rows = stored_table(rows, _ROUNDS)
    found = reduce(DataFrame.unionByName, generations)
    names = F.array(*(F.lit(r[item]) for r in frequent))
    return found.select(F.array_sort(F.transform("items", lambda i: F.element_at(names, i + 1))).alias("items"), "freq")
