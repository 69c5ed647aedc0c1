"""Frequent cars and frequent sets of cars over baskets.

* :func:`item_support` -- the number of baskets holding each car.
* :func:`frequent_cars` -- cars in at least ``min_count`` baskets, the first pass
  of Apriori.
* :func:`frequent_itemsets` -- every set of cars found together in at least a
  given number of baskets, mined with Spark ML's parallel FP-Growth.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_support(members: DataFrame, item: str = "car_id") -> DataFrame:
    """``(item, support)``: in how many baskets each item is, from one row per basket and item."""
    return members.groupBy(item).agg(F.count(F.lit(1)).alias("support"))


def frequent_cars(members: DataFrame, min_count: int = 5, item: str = "car_id") -> DataFrame:
    """Items with support of at least ``min_count`` (note: ``>=``, unlike the pair threshold)."""
    return item_support(members, item).where(F.col("support") >= min_count)


def min_count_for_support(n_baskets: int, min_support: float) -> int:
    """Smallest whole frequency ``f`` with ``f >= min_support * n_baskets``.

    Computed with exact rational arithmetic so that, say, 1% of 700 baskets is 7,
    not 8 as ``ceil(0.01 * 700)`` gives in floating point.
    """
    need = Fraction(str(min_support)) * n_baskets
    return max(1, math.ceil(need))


def frequent_itemsets(
    baskets_df: DataFrame,
    *,
    min_support: float | None = 0.01,
    min_count: int | None = None,
    items: str = "cars",
    num_partitions: int | None = None,
) -> DataFrame:
    """Every non-empty itemset contained in at least the threshold number of baskets.

    Give either ``min_support`` (a fraction of all baskets, ``freq >= min_support * B``)
    or ``min_count`` (an absolute number of baskets). Output ``(items, freq)`` with
    items sorted ascending.
    """
    data = baskets_df.select(F.array_distinct(items).alias("items"))
    n_baskets = data.count()
    schema_items = data.schema["items"].dataType
    if n_baskets == 0:
        return data.sparkSession.createDataFrame([], f"items {schema_items.simpleString()}, freq bigint")
    if min_count is None:
        if min_support is None:
            raise ValueError("give min_support or min_count")
        min_count = min_count_for_support(n_baskets, min_support)
    # FP-Growth keeps itemsets with freq >= ceil(minSupport * B); half a basket below
    # the wanted count makes that ceiling exact despite floating point.
    support = (min_count - 0.5) / n_baskets
    if support <= 0:
        support = 0.0
    fp = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(data)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
