"""Headways, sessions and baskets of each intersection's traffic.

Per road, distinct rows ``(road_id, ts, car_id)`` are ordered by ``ts`` then
``car_id``. A session is a maximal run in which each row is less than ``gap_s``
after the previous one; a gap of ``gap_s`` or more starts a new session (a gap of
exactly 60 s breaks). A session with at least two rows is a basket of its distinct
cars, even when both rows are one car. Every session counts, each road's last too.

Distributed layout
------------------
Session borders depend only on each road's *distinct timestamps*: a time starts a
session when the previous distinct time of its road is ``gap_s`` or more earlier.
So the ordering work runs on stamps ``(road_id, ts)``, not on rows. Stamps are cut
into blocks ``(road_id, block)`` of ``block_s`` seconds, and the windows run per
block: a block holds at most ``block_s`` stamps, however many cars pass. What
crosses a block edge is carried by a per-block summary (one row per non-empty
block): the previous block's last time gives the predecessor of a block's first
stamp, and the last session start of earlier blocks the session of stamps before a
block's first start. Rows then take their stamp's session with an equi-join on
``(road_id, ts)``, which AQE splits if one second is very busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import floor_div

DEFAULT_GAP_S = 60
DEFAULT_BLOCK_S = 900


def plate_rows(sightings: DataFrame, car: str = "car_id", road: str = "road_id") -> DataFrame:
    """``(road_id, ts, car_id)`` rows with a non-null car, repeats still in.

    The operators below count equal rows once; their deduplication is a
    map-side-combined aggregate, so a large group of copies shrinks before any shuffle.
    """
    return sightings.where(F.col(car).isNotNull()).select(
        F.col(road).alias("road_id"), "ts", F.col(car).alias("car_id")
    )


def distinct_rows(sightings: DataFrame, car: str = "car_id", road: str = "road_id") -> DataFrame:
    """Distinct ``(road_id, ts, car_id)`` rows with a non-null car; equal rows count once."""
    return plate_rows(sightings, car, road).dropDuplicates(["road_id", "ts", "car_id"])


def _distinct(rows: DataFrame) -> DataFrame:
    """Distinct ``(road_id, ts, car_id)``; copies collapse map-side before the shuffle."""
    return rows.select("road_id", "ts", "car_id").distinct()


def _block_edges(per_block: DataFrame, gap_s: int) -> DataFrame:
    """What each block takes from its road's other blocks.

    Columns: the times next to the block (``prev_block_last``, ``next_block_first``), its first
    time if that starts a session (``first_start``), and the last start before the block.
    """
    w_blocks = Window.partitionBy("road_id").orderBy("block")
    per_block = per_block.withColumn("prev_block_last", F.lag("last_ts").over(w_blocks)).withColumn(
        "next_block_first", F.lead("first_ts").over(w_blocks)
    )
    per_block = per_block.withColumn(
        "first_start",
        F.when(
            F.col("prev_block_last").isNull() | (F.col("first_ts") - F.col("prev_block_last") >= gap_s),
            F.col("first_ts"),
        ),
    )
    per_block = per_block.withColumn(
        "carried_start",
        F.last(F.coalesce("last_inner_start", "first_start"), ignorenulls=True).over(
            w_blocks.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    return per_block.select("road_id", "block", "prev_block_last", "next_block_first", "first_start", "carried_start")


def _stamps(rows: DataFrame, gap_s: int, block_s: int) -> DataFrame:
    """Per distinct ``(road_id, ts)``: ``first_car``, ``prev_ts`` and ``session_start``.

    ``prev_ts`` is the road's previous distinct time (null for its first);
    ``session_start`` the first time of the stamp's session.
    """
    if block_s <= 0 or gap_s <= 0:
        raise ValueError("gap_s and block_s must be positive")
    stamps = (
        rows.groupBy("road_id", "ts").agg(F.min("car_id").alias("first_car"))
        .withColumn("block", floor_div("ts", block_s))
    )
    w = Window.partitionBy("road_id", "block").orderBy("ts")
    stamps = stamps.withColumn("prev_in_block", F.lag("ts").over(w))
    # a start inside a block is known from the in-block predecessor alone
    stamps = stamps.withColumn(
        "inner_start",
        F.when(F.col("prev_in_block").isNotNull() & (F.col("ts") - F.col("prev_in_block") >= gap_s), F.col("ts")),
    ).withColumn(
        "running_start",
        F.max("inner_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    per_block = stamps.groupBy("road_id", "block").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("inner_start").alias("last_inner_start"),
    )
    edges = _block_edges(per_block, gap_s)
    return stamps.join(edges, ["road_id", "block"]).select(
        "road_id", "ts", "first_car",
        F.coalesce("prev_in_block", "prev_block_last").alias("prev_ts"),
        F.coalesce("running_start", "first_start", "carried_start").alias("session_start"),
    )


def headways(rows: DataFrame, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """Distinct rows with ``gap``: seconds since the previous row of the road.

    Rows are ordered by ``ts`` then ``car_id``; a row sharing its time with a
    smaller car gets 0, the road's first row null.
    """
    d = _distinct(rows)
    stamps = _stamps(d, DEFAULT_GAP_S, block_s).select("road_id", "ts", "first_car", "prev_ts")
    gap = F.when(F.col("car_id") == F.col("first_car"), F.col("ts") - F.col("prev_ts")).otherwise(F.lit(0))
    return d.join(stamps, ["road_id", "ts"]).select("road_id", "ts", "car_id", gap.cast("long").alias("gap"))


def session_rows(rows: DataFrame, gap_s: int = DEFAULT_GAP_S, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """Distinct rows with ``session_start``, the first ts of the row's session."""
    d = _distinct(rows)
    stamps = _stamps(d, gap_s, block_s).select("road_id", "ts", "session_start")
    return d.join(stamps, ["road_id", "ts"]).select("road_id", "ts", "car_id", "session_start")


def _per_car(rows: DataFrame, gap_s: int, block_s: int) -> DataFrame:
    """Per session and car: first and last ts and row count (map-side combined)."""
    return (
        session_rows(rows, gap_s, block_s)
        .groupBy("road_id", "session_start", "car_id")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    )


def sessions(rows: DataFrame, gap_s: int = DEFAULT_GAP_S, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """One row per session: ``road_id, start_ts, end_ts, n_rows, n_cars`` (lone rows included).

    Rows are first combined per car, so distinct cars are a plain count.
    """
    return (
        _per_car(rows, gap_s, block_s)
        .groupBy("road_id", F.col("session_start").alias("start_ts"))
        .agg(
            F.max("last_ts").alias("end_ts"),
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_cars"),
        )
    )


def baskets(
    rows: DataFrame,
    gap_s: int = DEFAULT_GAP_S,
    block_s: int = DEFAULT_BLOCK_S,
    drop_last_session: bool = False,
) -> DataFrame:
    """One row per basket: ``road_id, start_ts, end_ts, n_rows, n_cars, cars``.

    ``cars`` holds the session's distinct cars in order of first appearance (by
    first ts, then car id). Per car the first ts is pre-aggregated, so a session's
    list is only as long as its distinct cars. ``drop_last_session`` removes each
    road's last session before the two-row rule: it may still have been open
    when the log ended.
    """
    per_car = _per_car(rows, gap_s, block_s)
    out = (
        per_car.groupBy("road_id", F.col("session_start").alias("start_ts"))
        .agg(
            F.max("last_ts").alias("end_ts"),
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_cars"),
            F.sort_array(F.collect_list(F.struct("first_ts", "car_id"))).alias("_firsts"),
        )
    )
    if drop_last_session:
        last = out.groupBy("road_id").agg(F.max("start_ts").alias("start_ts"))
        out = out.join(last, ["road_id", "start_ts"], "left_anti")
    return out.where(F.col("n_rows") >= 2).select(
        "road_id", "start_ts", "end_ts", "n_rows", "n_cars",
        F.transform("_firsts", lambda s: s["car_id"]).alias("cars"),
    )


def basket_members(rows: DataFrame, gap_s: int = DEFAULT_GAP_S, block_s: int = DEFAULT_BLOCK_S) -> DataFrame:
    """One row per basket and car in it, ``road_id, session_start, car_id``; no list of cars is built.

    A block's rows are brought together once. There each row finds the times before and after
    it, which tell its session and whether it is alone, so rows need no join with their stamps.
    """
    # rows and block edges read one shuffle if both leave out what their join would
    placed = rows.select("road_id", floor_div("ts", block_s).alias("block"), "ts", "car_id").where(
        F.col("road_id").isNotNull() & F.col("block").isNotNull()
    )
    block = Window.partitionBy("road_id", "block")
    along, copies = block.orderBy("ts"), block.orderBy("ts", "car_id")
    row = F.struct("ts", "car_id")
    placed = (
        placed.repartition("road_id", "block")
        # copies follow each other, so the sort that the windows need anyway finds them
        .withColumn("copy", F.lag(row).over(copies).eqNullSafe(row)).where(~F.col("copy"))
        .withColumn("prev_ts", F.lag("ts").over(along))
        .withColumn("next_ts", F.lead("ts").over(along))
        .withColumn("inner_start", F.when(F.col("ts") - F.col("prev_ts") >= gap_s, F.col("ts")))
        .withColumn("running_start", F.max("inner_start").over(along))
    )
    per_block = placed.groupBy("road_id", "block").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("inner_start").alias("last_inner_start")
    )
    before = F.col("ts") - F.coalesce("prev_ts", "prev_block_last") < gap_s
    after = F.coalesce("next_ts", "next_block_first") - F.col("ts") < gap_s
    return placed.join(_block_edges(per_block, gap_s), ["road_id", "block"]).where(before | after).select(
        "road_id", F.coalesce("running_start", "first_start", "carried_start").alias("session_start"), "car_id"
    ).distinct()


def basket_sizes(baskets_df: DataFrame) -> DataFrame:
    """Number of baskets per basket size ``(n_cars, n_baskets)``."""
    return baskets_df.groupBy("n_cars").agg(F.count(F.lit(1)).alias("n_baskets"))


def largest_baskets(baskets_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` baskets with most cars (ties by road, then start), ranked 1..k."""
    order = [F.desc("n_cars"), F.asc("road_id"), F.asc("start_ts")]
    top = baskets_df.orderBy(*order).limit(k)
    # the window ranks only the k rows left after the limit
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "road_id", "start_ts", "end_ts", "n_cars",
    )
