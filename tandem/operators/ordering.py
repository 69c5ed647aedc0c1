"""Global ordering of the log by day, with a 1-based position per day.

A window partitioned by day would sort a whole day in one task. Instead the log is
range-partitioned on the sort key and sorted within partitions; each row's position
inside its partition comes from ``monotonically_increasing_id`` (deterministic for
a given partition and order), and a small table of per-``(partition, day)`` row
counts gives each partition's offset within the day. That table has at most one
row per partition plus one per day boundary, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import utc_day
from tandem.session import checkpoint_dir


def day_sort_key() -> list:
    """The day files' order: time, intersection, car (nulls first), arrival."""
    return [F.col("day"), F.col("ts"), F.col("road_id"), F.col("car_id").asc_nulls_first(), F.col("recv_at")]


def day_ordered(log: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add ``day`` and ``seq`` (position within the day) to the log; rows come out sorted."""
    df = log.withColumn("day", utc_day("ts"))
    key = day_sort_key()
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *key).sortWithinPartitions(*key)
    # stored once: the offsets must be those of the very partitions that are numbered
    checkpoint_dir(df.sparkSession)
    indexed = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id()).checkpoint()
    counts = indexed.groupBy("_pid", "day").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("day").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    seq = (F.col("_mono") - F.col("_first") + F.col("_before") + 1).cast("long")
    return indexed.join(F.broadcast(offsets.select("_pid", "day", "_first", "_before")), ["_pid", "day"]).select(
        "day", seq.alias("seq"), "car_id", "road_id", "ts", "recv_at"
    )
