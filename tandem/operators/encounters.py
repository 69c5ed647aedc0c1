"""Encounters: two different cars seen at one intersection less than ``window_s`` apart.

An encounter is an ordered pair of sighting rows ``(a, b)`` with equal ``road_id``,
``a.car_id != b.car_id`` and ``|a.ts - b.ts| < window_s``. Repeated rows are not
collapsed: ``m`` and ``n`` close rows of two cars give ``m x n`` encounters.

How the join is laid out
------------------------
A plain self-join on ``road_id`` compares every two sightings of an intersection
over the whole log. Instead time is cut into buckets of a few windows, and a row less
than ``window_s`` before the end of its bucket is copied to the next one. The rows are
equi-joined with themselves on ``(road_id, bucket)``, so both sides read one shuffle.
Keeping pairs with ``a.car < b.car`` in the bucket of the later row finds every
*unordered* pair of rows exactly once. Counts of ordered pairs are symmetric, so they
are counted once per unordered pair and mirrored afterwards.

Before the join, identical ``(road_id, ts, car_id)`` rows are collapsed to one row
with a weight ``w`` (a map-side-combined aggregate), and a pair of rows stands for
``w_a * w_b`` encounters. A hot group of copies thus costs one row, and the join key
``(road_id, bucket)`` spreads even the busiest intersection over time. AQE's skew
join splits any bucket that is still too large.

Frequent pairs
--------------
On busy roads most encounters are chance ones, and their number grows with the square
of the traffic. Where only pairs above a threshold are asked for, pairs that cannot
reach it are left out inside the join, before anything is grouped or shuffled by pair
(see :func:`frequent_row_pairs` and :func:`frequent_pair_counts`). The counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import floor_div, utc_day
from tandem.session import stored_table

DEFAULT_WINDOW_S = 90
#: Windows in a bucket of the band join: more of them copy fewer rows, but compare more.
_BUCKET_WINDOWS = 3
#: Copies of a row made from one array.
_REPEAT_STEP = 10_000


def _check_window(window_s: int) -> int:
    if not isinstance(window_s, int) or isinstance(window_s, bool) or window_s <= 0:
        raise ValueError(f"window_s must be a positive whole number of seconds, got {window_s!r}")
    return window_s


def check_threshold(more_than: object) -> int:
    """Validate a pair-count threshold: a whole number (ints or integral strings)."""
    if isinstance(more_than, bool):
        raise ValueError("threshold must be a whole number")
    if isinstance(more_than, int):
        return more_than
    if isinstance(more_than, str) and more_than.strip().lstrip("-").isdigit():
        return int(more_than.strip())
    raise ValueError(f"threshold must be a whole number, got {more_than!r}")


def weighted_rows(sightings: DataFrame) -> DataFrame:
    """Collapse identical ``(road_id, ts, car_id)`` rows into one row with weight ``w``."""
    return sightings.groupBy("road_id", "ts", "car_id").agg(F.count(F.lit(1)).alias("w"))


def car_rows(sightings: DataFrame) -> DataFrame:
    """:func:`weighted_rows` with each car's rows in one partition, as :func:`bounded_rows` needs them."""
    return weighted_rows(sightings.repartition("car_id"))


def unordered_row_pairs(weighted: DataFrame, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Every unordered pair of weighted rows of different cars within the window, once.

    Columns: ``road_id, ts_a, car_a, w_a, ts_b, car_b, w_b``; the pair stands for
    ``w_a * w_b`` encounters in each direction.
    """
    window_s = _check_window(window_s)
    length = _BUCKET_WINDOWS * window_s
    bucket = floor_div("ts", length)
    near_end = F.pmod(F.col("ts"), F.lit(length)) > length - window_s
    # both sides differ in nothing but names, so the rows are computed and shuffled once
    rows = weighted.where(bucket.isNotNull()).select(
        "road_id", F.explode(F.when(near_end, F.array(bucket, bucket + 1)).otherwise(F.array(bucket))).alias("bucket"), "ts", "car_id", "w"
    )
    a, b = (
        rows.select("road_id", "bucket", F.col("ts").alias(f"ts_{side}"), F.col("car_id").alias(f"car_{side}"), F.col("w").alias(f"w_{side}"))
        for side in "ab"
    )
    # two copies from the bucket before have met there
    cond = (
        (F.abs(F.col("ts_a") - F.col("ts_b")) < window_s)
        & (F.col("car_a") < F.col("car_b"))
        & (F.greatest("ts_a", "ts_b") >= F.col("bucket") * length)
    )
    # Both sides are the whole log: a broadcast would copy it to every executor, so
    # the join is pinned to a sort-merge join (which spills, and which AQE splits
    # when one bucket is skewed) even when its compressed shuffle output looks small.
    return a.join(b.hint("merge"), ["road_id", "bucket"]).where(cond).select(
        "road_id", "ts_a", "car_a", "w_a", "ts_b", "car_b", "w_b"
    )


def bounded_rows(weighted: DataFrame, window_s: int = DEFAULT_WINDOW_S, weight: str = "w") -> DataFrame:
    """Weighted rows with what limits the encounters of their cars, stored once.

    Intersections are ordered by traffic. ``left`` counts the car's rows at the row's
    intersection and at all busier ones, ``busier`` those at busier ones alone, and ``most``
    is the highest number of the car's rows that one other row can meet. From an
    intersection on, cars ``a`` and ``b`` thus have ``left_a * most_b`` encounters at most.
    ``again`` counts those rows of ``left`` that soon follow another one of the car. No row can
    meet two of the others, so ``left_a + again_b * most_a`` is a limit too, and the lower one
    for cars that were hardly ever seen twice in a row.
    ``weight`` names the number of copies that a row stands for.
    """
    window_s = _check_window(window_s)
    weighted = weighted.where(F.col("ts").isNotNull())
    # summed from the weights, because a count would need no weights and shuffle the rows a second time
    traffic = weighted.groupBy("road_id").agg(F.sum(weight).alias("traffic"))
    n, car, at_road = F.col(weight), Window.partitionBy("car_id"), Window.partitionBy("car_id", "road_id")
    rows = (
        weighted.join(F.broadcast(traffic), "road_id")
        .withColumn("near", F.sum(n).over(at_road.orderBy("ts").rangeBetween(2 - 2 * window_s, 0)))
        .withColumn("first", F.coalesce(F.col("ts") - F.lag("ts").over(at_road.orderBy("ts")) > 2 * window_s - 2, F.lit(True)))
        .withColumn("here", F.sum(n).over(at_road))
        .withColumn("left", F.sum(n).over(car.orderBy(F.desc("traffic"), "road_id")))
        .withColumn("again", F.sum(n - F.col("first").cast("int")).over(car.orderBy(F.desc("traffic"), "road_id")))
        .withColumn("most", F.max("near").over(car))
    )
    return stored_table(
        rows.select("road_id", "ts", "car_id", "w", "left", (F.col("left") - F.col("here")).alias("busier"), "most", "again"), "bounded_rows"
    )


def _few_left(left: Column, most: Column, other_most: Column, other_again: Column, few: int) -> Column:
    """Whether a car's rows from an intersection on leave ``few`` encounters with another car at most."""
    return (left * other_most <= few) | (left + other_again * most <= few)


def _pairs_at_quiet_roads(rows: DataFrame, window_s: int, few: int, cars: DataFrame | None = None) -> DataFrame:
    """Row pairs without the busy intersections from which on their cars have ``few`` encounters at most.

    ``w_a`` and ``w_b`` hold the bounds of :func:`bounded_rows` beside the weight. With ``cars``
    one of the two cars is among them.
    """
    # no pair passes with a row whose bound is too low even beside the highest ones of its intersection
    highest = rows.groupBy("road_id").agg(F.max("most").alias("road_most"), F.max("again").alias("road_again"))
    rows = rows.join(F.broadcast(highest), "road_id").where(
        ~_few_left(F.col("left"), F.col("most"), F.col("road_most"), F.col("road_again"), few)
    )
    if cars is None:
        rows = rows.withColumn("asked", F.lit(True))
    else:
        rows = rows.join(cars.select("car_id", F.lit(True).alias("asked")).distinct(), "car_id", "left")
    # higher bounds decide nothing, and small numbers take less room in the shuffle
    bounded = F.struct(
        "w", F.least("left", F.lit(few + 1)).alias("left"), F.least("busier", F.lit(few)).alias("busier"),
        F.least("most", F.lit(few + 1)).alias("most"), F.least("again", F.lit(few + 1)).alias("again"), F.col("asked").isNotNull().alias("asked"),
    ).alias("w")
    near = unordered_row_pairs(rows.select("road_id", "ts", "car_id", bounded), window_s)
    low_a, low_b = (
        _few_left(F.col(f"{one}.left"), F.col(f"{one}.most"), F.col(f"{other}.most"), F.col(f"{other}.again"), few)
        for one, other in (("w_a", "w_b"), ("w_b", "w_a"))
    )
    return near.where(F.col("w_a.asked") | F.col("w_b.asked")).where(~low_a & ~low_b)


def _possible_pairs(quiet: DataFrame, few: int, more_than: int, weight: str) -> DataFrame:
    """Cars that may have more than ``more_than`` encounters: those found so far (``n``), and how many can follow (``still``)."""
    still = F.least(F.col("w_a.busier") * F.col("w_b.most"), F.col("w_b.busier") * F.col("w_a.most"))
    return (
        quiet.groupBy(F.least("car_a", "car_b").alias("car_id1"), F.greatest("car_a", "car_b").alias("car_id2"))
        .agg(F.sum(F.col(f"w_a.{weight}") * F.col(f"w_b.{weight}")).alias("n"), F.min(still).alias("still"))
        .where(F.col("n") + F.least("still", F.lit(few)) > more_than)
    )


def _pairs_at_busy_roads(rows: DataFrame, possible: DataFrame, window_s: int, few: int) -> DataFrame:
    """The row pairs of ``possible`` cars that :func:`_pairs_at_quiet_roads` leaves out."""
    both = possible.where(F.col("still") > 0).select(F.inline(F.array(
        F.struct(F.col("car_id1").alias("car_a"), F.col("car_id2").alias("car_b")),
        F.struct(F.col("car_id2").alias("car_a"), F.col("car_id1").alias("car_b")),
    )))
    # most cars are in no such pair, so their rows stay out of the shuffles below
    rows = rows.join(both.select(F.col("car_a").alias("car_id")).distinct(), "car_id", "left_semi")
    # a car has few such rows, however often it was seen
    a = rows.where(F.col("left") <= few).select(
        F.col("car_id").alias("car_a"), "road_id", F.col("ts").alias("ts_a"), F.col("w").alias("w_a"),
        F.col("left").alias("left_a"), F.col("most").alias("most_a"), F.col("again").alias("again_a"),
    )
    b = rows.select(
        F.col("car_id").alias("car_b"), "road_id", F.col("ts").alias("ts_b"), F.col("w").alias("w_b"),
        F.col("left").alias("left_b"), F.col("most").alias("most_b"), F.col("again").alias("again_b"), floor_div("ts", window_s).alias("bucket"),
    )
    low_a, low_b = (
        _few_left(F.col(f"left_{one}"), F.col(f"most_{one}"), F.col(f"most_{other}"), F.col(f"again_{other}"), few) for one, other in ("ab", "ba")
    )
    bucket = floor_div("ts_a", window_s)
    near_a = both.join(a, "car_a").withColumn("bucket", F.explode(F.sequence(bucket - 1, bucket + 1)))
    return near_a.join(b, ["car_b", "road_id", "bucket"]).where(
        (F.abs(F.col("ts_a") - F.col("ts_b")) < window_s) & low_a & ((F.col("car_a") < F.col("car_b")) | ~low_b)
    ).select("road_id", "ts_a", "car_a", "w_a", "ts_b", "car_b", "w_b")


def frequent_row_pairs(
    rows: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20, weight: str = "w"
) -> DataFrame:
    """The row pairs of :func:`unordered_row_pairs` that can matter to cars with more than ``more_than`` encounters.

    ``rows`` come from :func:`bounded_rows`. Every row pair of such cars is there. Other cars
    may lack some of theirs, so callers still apply the threshold to their sums.

    The join first leaves out the busy intersections from which on two cars can have
    four fifths of ``more_than`` encounters at most. A frequent pair has the others elsewhere,
    which few pairs have by chance. Only those get their encounters at the busy intersections
    too, where one of the two has few rows.
    """
    more_than = max(check_threshold(more_than), 0)
    few = more_than * 4 // 5
    quiet = stored_table(_pairs_at_quiet_roads(rows, window_s, few), "row_pairs")
    busy = _pairs_at_busy_roads(rows, _possible_pairs(quiet, few, more_than, weight), window_s, few)
    return quiet.withColumn("w_a", F.col("w_a.w")).withColumn("w_b", F.col("w_b.w")).select(*busy.columns).unionByName(busy)


def frequent_pair_counts(
    rows: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20, cars: DataFrame | None = None
) -> DataFrame:
    """Counts of unordered pairs with more than ``more_than`` encounters, from :func:`bounded_rows`.

    They equal the sums over :func:`frequent_row_pairs`, but row pairs are neither stored nor
    shuffled a second time: only cars that may pass the threshold are kept after the first sum.
    With ``cars``, a table of ``car_id``, only pairs with at least one of them are counted.
    """
    more_than = max(check_threshold(more_than), 0)
    few = more_than * 4 // 5
    possible = stored_table(_possible_pairs(_pairs_at_quiet_roads(rows, window_s, few, cars), few, more_than, "w"), "possible_pairs")
    busy = _pairs_at_busy_roads(rows, possible, window_s, few).select(*_canonical(rows))
    counts = possible.select("car_id1", "car_id2", "n").unionByName(busy).groupBy("car_id1", "car_id2")
    return counts.agg(F.sum("n").alias("repeat_num")).where(F.col("repeat_num") > more_than)


def _row_pairs(weighted: DataFrame, window_s: int, more_than: int | None, weight: str = "w") -> DataFrame:
    if more_than is None:
        return unordered_row_pairs(weighted, window_s)
    return frequent_row_pairs(bounded_rows(weighted, window_s, weight), window_s, more_than, weight)


def _canonical(pairs: DataFrame) -> tuple[Column, Column, Column]:
    lo = F.least("car_a", "car_b").alias("car_id1")
    hi = F.greatest("car_a", "car_b").alias("car_id2")
    n = (F.col("w_a") * F.col("w_b")).alias("n")
    return lo, hi, n


def unordered_pair_counts(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int | None = None) -> DataFrame:
    """Encounter counts per unordered pair, ``car_id1 < car_id2``, optionally ``> more_than``.

    The count equals that of either ordered direction.
    """
    if more_than is not None:
        return frequent_pair_counts(bounded_rows(car_rows(sightings), window_s), window_s, more_than)
    pairs = unordered_row_pairs(weighted_rows(sightings), window_s)
    return pairs.select(*_canonical(pairs)).groupBy("car_id1", "car_id2").agg(F.sum("n").alias("repeat_num"))


def counts_before_and_after(flagged: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20) -> DataFrame:
    """Counts of frequent unordered pairs over all rows, and over those with ``kept`` alone (``kept_num``), in one join.

    Rows that are equal in car, road and time have the same flag.
    """
    weighted = flagged.repartition("car_id").groupBy("road_id", "ts", "car_id").agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.bool_or("kept").alias("kept")).alias("w")
    )
    n = F.col("w_a.n") * F.col("w_b.n")
    counts = _row_pairs(weighted, window_s, more_than, "w.n").groupBy(
        F.least("car_a", "car_b").alias("car_id1"), F.greatest("car_a", "car_b").alias("car_id2")
    ).agg(F.sum(n).alias("repeat_num"), F.sum(F.when(F.col("w_a.kept") & F.col("w_b.kept"), n).otherwise(0)).alias("kept_num"))
    return counts.where(F.col("repeat_num") > check_threshold(more_than))


def mirror(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Emit each unordered pair in both directions (one pass, no self-union)."""
    k = [F.col(c) for c in keys]
    both = F.array(
        F.struct(*k, F.col("car_id1").alias("car_id1"), F.col("car_id2").alias("car_id2"), F.col("repeat_num")),
        F.struct(*k, F.col("car_id2").alias("car_id1"), F.col("car_id1").alias("car_id2"), F.col("repeat_num")),
    )
    return counts.select(F.inline(both))


def pair_counts(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int | None = None) -> DataFrame:
    """Encounter counts per ordered pair ``(car_id1, car_id2, repeat_num)``, both directions.

    With ``more_than`` only pairs whose count is strictly greater are kept (the
    filter runs before mirroring, on half the rows).
    """
    return mirror(unordered_pair_counts(sightings, window_s, more_than))


def daily_pair_counts(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Encounter counts per ordered pair per day; an encounter's day is that of its earlier row."""
    pairs = unordered_row_pairs(weighted_rows(sightings), window_s)
    lo, hi, n = _canonical(pairs)
    counts = (
        pairs.select(utc_day(F.least("ts_a", "ts_b")).alias("day"), lo, hi, n)
        .groupBy("day", "car_id1", "car_id2")
        .agg(F.sum("n").alias("repeat_num"))
    )
    return mirror(counts, keys=("day",))


def pair_meetings(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20) -> DataFrame:
    """Per frequent ordered pair: how widely its encounters spread.

    Columns ``car_id1, car_id2, repeat_num, n_days, n_roads, first_met_ts,
    last_met_ts``: distinct UTC days (of an encounter's earlier row) and
    intersections, the earliest and latest time of an encounter's rows. Pairs with
    more than ``more_than`` encounters, both directions.
    """
    pairs = _row_pairs(car_rows(sightings), window_s, more_than)
    lo, hi, n = _canonical(pairs)
    # combine per pair, road and day first, so the distinct counts see few rows
    per_pair = (
        pairs.select(
            lo, hi, n, "road_id",
            utc_day(F.least("ts_a", "ts_b")).alias("day"),
            F.least("ts_a", "ts_b").alias("t0"), F.greatest("ts_a", "ts_b").alias("t1"),
        )
        .groupBy("car_id1", "car_id2", "road_id", "day")
        .agg(F.sum("n").alias("n"), F.min("t0").alias("t0"), F.max("t1").alias("t1"))
        .groupBy("car_id1", "car_id2")
        .agg(
            F.sum("n").alias("repeat_num"),
            F.countDistinct("day").alias("n_days"),
            F.countDistinct("road_id").alias("n_roads"),
            F.min("t0").alias("first_met_ts"),
            F.max("t1").alias("last_met_ts"),
        )
        .where(F.col("repeat_num") > check_threshold(more_than))
    )
    extra = ["n_days", "n_roads", "first_met_ts", "last_met_ts"]
    both = F.array(
        F.struct(F.col("car_id1"), F.col("car_id2"), "repeat_num", *extra),
        F.struct(F.col("car_id2").alias("car_id1"), F.col("car_id1").alias("car_id2"), "repeat_num", *extra),
    )
    return per_pair.select(F.inline(both))


def road_hotspots(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20) -> DataFrame:
    """Per intersection: encounters of frequent pairs there and how many such pairs meet there.

    ``n_encounters`` counts ordered encounters (both directions) of pairs with more
    than ``more_than`` encounters overall; ``n_pairs`` counts those pairs once each.
    """
    pairs = _row_pairs(car_rows(sightings), window_s, more_than)
    lo, hi, n = _canonical(pairs)
    # a pair's list holds one entry per intersection where it met
    per_pair = (
        pairs.select("road_id", lo, hi, n)
        .groupBy("road_id", "car_id1", "car_id2").agg(F.sum("n").alias("n"))
        .groupBy("car_id1", "car_id2")
        .agg(F.sum("n").alias("repeat_num"), F.collect_list(F.struct("road_id", "n")).alias("places"))
        .where(F.col("repeat_num") > check_threshold(more_than))
    )
    return per_pair.select(F.inline("places")).groupBy("road_id").agg(
        (F.sum("n") * 2).alias("n_encounters"), F.count(F.lit(1)).alias("n_pairs")
    )


def steady_companions(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20) -> DataFrame:
    """Per frequent ordered pair, the share of the first car's sightings at which the second was there too.

    Columns ``car_id1, car_id2, repeat_num, n_together, n_sightings, share``.
    ``repeat_num`` counts every row; for the others, repeated rows count once.
    """
    weighted = car_rows(sightings)
    n = F.col("w_a") * F.col("w_b")
    both = _row_pairs(weighted, window_s, more_than).select("road_id", F.inline(F.array(
        F.struct(F.col("car_a").alias("car_id1"), F.col("car_b").alias("car_id2"), F.col("ts_a").alias("ts"), n.alias("n")),
        F.struct(F.col("car_b").alias("car_id1"), F.col("car_a").alias("car_id2"), F.col("ts_b").alias("ts"), n.alias("n")),
    )))
    pairs = (
        both.groupBy("car_id1", "car_id2", "road_id", "ts").agg(F.sum("n").alias("n"))
        .groupBy("car_id1", "car_id2").agg(F.sum("n").alias("repeat_num"), F.count(F.lit(1)).alias("n_together"))
        .where(F.col("repeat_num") > check_threshold(more_than))
    )
    seen = weighted.groupBy(F.col("car_id").alias("car_id1")).agg(F.count(F.lit(1)).alias("n_sightings"))
    return pairs.join(seen, "car_id1").select(
        "car_id1", "car_id2", "repeat_num", "n_together", "n_sightings",
        (F.col("n_together") / F.col("n_sightings")).alias("share"),
    )


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times (bag semantics for weighted rows), in steps that bound the arrays."""
    done = F.explode(F.sequence(F.lit(0).cast("long"), times - 1, F.lit(_REPEAT_STEP).cast("long")))
    step = F.least(F.lit(_REPEAT_STEP), F.col("_times") - F.col("_done")).cast("int")
    steps = df.withColumn("_times", times).withColumn("_done", done)
    return steps.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), step))).drop("_times", "_done", "_rep")


def encounters(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """The bag of encounters as ``(car_id1, car_id2)``: one row per ordered pair of rows."""
    pairs = unordered_row_pairs(weighted_rows(sightings), window_s)
    both = pairs.select(
        (F.col("w_a") * F.col("w_b")).alias("m"),
        F.inline(F.array(
            F.struct(F.col("car_a").alias("car_id1"), F.col("car_b").alias("car_id2")),
            F.struct(F.col("car_b").alias("car_id1"), F.col("car_a").alias("car_id2")),
        )),
    )
    return _repeat(both, F.col("m")).select("car_id1", "car_id2")


def frequent_encounters(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int = 20) -> DataFrame:
    """Encounter rows of pairs with more than ``more_than`` encounters; duplicates kept.

    The rows hold nothing but the two cars, so the counted pairs are repeated and the
    band join runs once.
    """
    counts = pair_counts(sightings, window_s, more_than)
    return _repeat(counts, F.col("repeat_num")).select("car_id1", "car_id2")


def _near_rows(sightings: DataFrame, mine: DataFrame, window_s: int) -> DataFrame:
    """Join ``mine`` (rows of some cars) with every row within the window.

    Repeated rows of ``mine`` are collapsed and stored first. Spark then knows how large
    they are, and broadcasts them when they are small, so that the log is neither
    aggregated nor shuffled. They are copied to their bucket and both neighbours.
    Columns: ``road_id, car_id, ts, w, companion_id, companion_ts``.
    """
    window_s = _check_window(window_s)
    bucket = floor_div("ts", window_s)
    near = stored_table(weighted_rows(mine), "car_rows").select(
        "road_id", "car_id", "ts", "w", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("bucket")
    )
    others = sightings.where(F.col("car_id").isNotNull()).select(
        "road_id", bucket.alias("bucket"), F.col("car_id").alias("companion_id"), F.col("ts").alias("companion_ts")
    )
    return near.join(others, ["road_id", "bucket"]).where(
        (F.abs(F.col("ts") - F.col("companion_ts")) < window_s)
        & (F.col("car_id") != F.col("companion_id"))
    )


def meetings_of(sightings: DataFrame, car_id: int, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Every encounter of one car: ``road_id, ts, companion_id, companion_ts`` (a bag)."""
    met = _near_rows(sightings, sightings.where(F.col("car_id") == F.lit(car_id)), window_s)
    return _repeat(met, F.col("w")).select("road_id", "ts", "companion_id", "companion_ts")


def companions_of(sightings: DataFrame, car_id: int, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Every car that met ``car_id``, with the number of encounters ``(companion_id, repeat_num)``."""
    met = _near_rows(sightings, sightings.where(F.col("car_id") == F.lit(car_id)), window_s)
    return met.groupBy("companion_id").agg(F.sum("w").alias("repeat_num"))


def companions_of_set(sightings: DataFrame, cars: DataFrame, window_s: int = DEFAULT_WINDOW_S, more_than: int | None = None) -> DataFrame:
    """Encounter counts ``(car_id, companion_id, repeat_num)`` for every car in ``cars``.

    Without a threshold only rows of the listed cars are joined against the log, so the work
    grows with all they met. With ``more_than``, chance meetings are left out of the join. A
    companion that is itself listed appears in both directions.
    """
    cars = cars.select("car_id").distinct()
    if more_than is None:
        mine = sightings.join(cars, "car_id", "left_semi")
        return _near_rows(sightings, mine, window_s).groupBy("car_id", "companion_id").agg(F.sum("w").alias("repeat_num"))
    counts = frequent_pair_counts(bounded_rows(car_rows(sightings), window_s), window_s, more_than, cars)
    return mirror(counts).select(F.col("car_id1").alias("car_id"), F.col("car_id2").alias("companion_id"), "repeat_num").join(
        cars, "car_id", "left_semi"
    )


def highest_pair_counts(sightings: DataFrame, window_s: int = DEFAULT_WINDOW_S, k: int = 1) -> DataFrame:
    """Counts of unordered pairs, among them the ``k`` highest and all that equal them.

    The threshold falls until ``k`` pairs pass it, so rare pairs are counted only when there
    are no others.
    """
    rows = bounded_rows(car_rows(sightings), window_s)
    more_than = rows.agg(F.max("left")).first()[0] or 0
    while True:
        more_than //= 4
        counts = stored_table(frequent_pair_counts(rows, window_s, more_than), "highest_pair_counts")
        if not more_than or counts.count() >= k:
            return counts


def top_pairs(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ordered pairs with most encounters, ranked 1..k (count desc, then ids)."""
    ranked = counts.orderBy(F.desc("repeat_num"), "car_id1", "car_id2").limit(k)
    # the window runs over the k rows left after the limit, not over the counts
    w = Window.orderBy(F.desc("repeat_num"), "car_id1", "car_id2")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "car_id1", "car_id2", "repeat_num")
