"""Numbers of different cars over any span of days, from one stored sketch per day.

A day's cars are summarised by a HyperLogLog sketch of a few kilobytes, however busy the
day. Sketches of several days merge into that of the whole span, in which a car counts
once. With ``2**14`` registers the standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import utc_day

LOG_REGISTERS = 14


def daily_sketches(sightings: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """One row per UTC day with cars: ``day`` and ``cars``, the sketch of its different ``car_id``."""
    rows = sightings.where(F.col("car_id").isNotNull()).select(utc_day("ts").alias("day"), "car_id")
    return rows.groupBy("day").agg(F.hll_sketch_agg("car_id", F.lit(log_registers)).alias("cars"))


def cars_by_period(sketches: DataFrame) -> DataFrame:
    """An estimate for every span between two stored days: ``first_day, last_day, n_cars_est``."""
    days = sketches.select("day")
    # days are few: one window lists those up to each
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    starts = days.withColumn("starts", F.collect_list("day").over(up_to)).select("day", F.explode("starts").alias("first_day"))
    spans = starts.join(sketches, "day")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("cars").over(so_far))
    return spans.select("first_day", F.col("day").alias("last_day"), merged.cast("double").alias("n_cars_est"))
