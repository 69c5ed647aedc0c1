"""Companion-pair jobs: who passes the same intersection within 90 s, and how often.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. Jobs that must leave files behind write them under the
session's shared folder (see :func:`tandem.session.output_dir`) and return the
written table read back, so the result is not computed a second time.

The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their names (an unbucketed band join); the tests compare the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.text import pair_line
from tandem.functions.time import floor_div
from tandem.operators import encounters as enc
from tandem.operators import routes
from tandem.operators.prune import flagged, prune
from tandem.plans.daily import PRUNED_ROWS_CTE
from tandem.plans.lines import LINE_FIELDS_CTE
from tandem.session import output_dir
from tandem.sources.lines import parse_sighting_lines, parse_sighting_lines_trimmed, quarantine_sighting_lines
from tandem.sources.sinks import CRLF, write_pair_file, write_partitioned
from tandem.sources.tables import (
    distinct_deliveries,
    read_lines,
    read_sightings,
    read_table,
)

log = logging.getLogger(__name__)

WINDOW_S = 90
MORE_THAN = 20
JOURNEY_GAP_S = 1800
JOURNEY_ROADS = 3
CHECK_CAR = 900000001

# Sightings with a read plate, and every encounter as an ordered pair of rows.
_ENCOUNTERS_CTE = """
WITH s AS (SELECT car_id, road_id, ts FROM sightings WHERE car_id IS NOT NULL),
enc AS (
  SELECT a.car_id AS car_id1, b.car_id AS car_id2, a.road_id, a.ts AS ts1, b.ts AS ts2
  FROM s a JOIN s b
    ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
)
"""

SHARED_JOURNEYS_SQL = _ENCOUNTERS_CTE + """,
m AS (SELECT DISTINCT car_id1, car_id2, greatest(ts1, ts2) AS ts, road_id FROM enc WHERE car_id1 < car_id2),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w < 1800 THEN 0 ELSE 1 END AS starts
      FROM m WINDOW w AS (PARTITION BY car_id1, car_id2 ORDER BY ts, road_id)),
j AS (SELECT *, sum(starts) OVER (PARTITION BY car_id1, car_id2 ORDER BY ts, road_id) AS journey FROM g),
r AS (SELECT car_id1, car_id2, journey, road_id, min(ts) AS first_ts, max(ts) AS last_ts FROM j GROUP BY 1, 2, 3, 4)
SELECT car_id1, car_id2, min(first_ts) AS start_ts, max(last_ts) AS end_ts, list(road_id ORDER BY first_ts, road_id) AS road_ids
FROM r GROUP BY car_id1, car_id2, journey HAVING count(*) >= 3
"""

ENCOUNTERS_SQL = _ENCOUNTERS_CTE + "SELECT car_id1, car_id2 FROM enc"

PAIR_COUNTS_SQL = _ENCOUNTERS_CTE + """
SELECT car_id1, car_id2, count(*) AS repeat_num FROM enc GROUP BY car_id1, car_id2
"""

COMPANION_PAIRS_SQL = PAIR_COUNTS_SQL + " HAVING count(*) > 20"

FREQUENT_ENCOUNTERS_SQL = _ENCOUNTERS_CTE + """
SELECT car_id1, car_id2 FROM enc
WHERE (car_id1, car_id2) IN (
  SELECT car_id1, car_id2 FROM enc GROUP BY car_id1, car_id2 HAVING count(*) > 20)
"""

UNORDERED_PAIR_COUNTS_SQL = _ENCOUNTERS_CTE + """
SELECT car_id1, car_id2, count(*) AS repeat_num FROM enc
WHERE car_id1 < car_id2 GROUP BY car_id1, car_id2 HAVING count(*) > 20
"""

TRIP_PAIR_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT car_id, road_id, ts FROM sightings WHERE car_id IS NOT NULL)
SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS repeat_num
FROM s a JOIN s b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
GROUP BY 1, 2 HAVING count(*) > 20
"""

DAILY_PAIR_COUNTS_SQL = _ENCOUNTERS_CTE + """
SELECT DATE '1970-01-01' + CAST(floor(least(ts1, ts2) / 86400) AS INTEGER) AS day,
       car_id1, car_id2, count(*) AS repeat_num
FROM enc GROUP BY 1, 2, 3
"""

TOP_PAIRS_SQL = PAIR_COUNTS_SQL.replace(
    "SELECT car_id1, car_id2, count(*) AS repeat_num FROM enc GROUP BY car_id1, car_id2",
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, car_id1, car_id2) AS INTEGER) AS rank,
       car_id1, car_id2, count(*) AS repeat_num
FROM enc GROUP BY car_id1, car_id2
ORDER BY rank LIMIT 20""",
)

CAR_COMPANIONS_SQL = _ENCOUNTERS_CTE + """
SELECT car_id2 AS companion_id, count(*) AS repeat_num FROM enc
WHERE car_id1 = 900000001 GROUP BY car_id2
"""

CAR_MEETINGS_SQL = _ENCOUNTERS_CTE + """
SELECT road_id, ts1 AS ts, car_id2 AS companion_id, ts2 AS companion_ts FROM enc
WHERE car_id1 = 900000001
"""

WATCHLIST_COMPANIONS_SQL = _ENCOUNTERS_CTE + """
SELECT car_id1 AS car_id, car_id2 AS companion_id, count(*) AS repeat_num FROM enc
WHERE car_id1 IN (SELECT car_id FROM watchlist)
GROUP BY car_id1, car_id2 HAVING count(*) > 20
"""

SIGHTINGS_SUMMARY_SQL = _ENCOUNTERS_CTE + """
SELECT (SELECT count(*) FROM sightings) AS n_rows,
       (SELECT count(DISTINCT car_id) FROM sightings) AS n_cars,
       (SELECT count(DISTINCT road_id) FROM sightings) AS n_roads,
       (SELECT count(DISTINCT floor(ts / 86400)) FROM sightings) AS n_days,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM enc GROUP BY car_id1, car_id2)) AS max_repeat_num
"""

PAIR_COUNT_LINES_SQL = _ENCOUNTERS_CTE + """
SELECT '[' || car_id1 || ',' || car_id2 || ',' || count(*) || ']' AS line, count(*) AS repeat_num
FROM enc GROUP BY car_id1, car_id2 HAVING count(*) > 20
"""


PAIR_MEETING_DAYS_SQL = _ENCOUNTERS_CTE + """
SELECT car_id1, car_id2, count(*) AS repeat_num,
       count(DISTINCT floor(least(ts1, ts2) / 86400)) AS n_days,
       count(DISTINCT road_id) AS n_roads,
       min(least(ts1, ts2)) AS first_met_ts, max(greatest(ts1, ts2)) AS last_met_ts
FROM enc GROUP BY car_id1, car_id2 HAVING count(*) > 20
"""

ROAD_PAIR_HOTSPOTS_SQL = _ENCOUNTERS_CTE + """,
freq AS (SELECT car_id1, car_id2 FROM enc GROUP BY 1, 2 HAVING count(*) > 20)
SELECT road_id, count(*) AS n_encounters, count(DISTINCT least(car_id1, car_id2) || '-' || greatest(car_id1, car_id2)) AS n_pairs
FROM enc WHERE (car_id1, car_id2) IN (SELECT car_id1, car_id2 FROM freq)
GROUP BY road_id
"""


COMPANION_PAIRS_FROM_FILES_SQL = LINE_FIELDS_CTE + """,
u AS (SELECT DISTINCT ON (source_file, line_no) * FROM v),
s AS (SELECT CAST(c AS BIGINT) AS car_id, CAST(r AS BIGINT) AS road_id, CAST(x AS BIGINT) AS ts FROM u WHERE ok)
SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS repeat_num
FROM s a JOIN s b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
GROUP BY 1, 2 HAVING count(*) > 20
"""

PRUNED_COMPANION_PAIRS_SQL = PRUNED_ROWS_CTE + """
SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS repeat_num
FROM o a JOIN o b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
GROUP BY 1, 2 HAVING count(*) > 20
"""


STEADY_COMPANIONS_SQL = _ENCOUNTERS_CTE + """,
t AS (SELECT car_id, count(DISTINCT (road_id, ts)) AS n_sightings FROM s GROUP BY 1)
SELECT car_id1, car_id2, count(*) AS repeat_num, count(DISTINCT (road_id, ts1)) AS n_together, any_value(n_sightings) AS n_sightings,
       count(DISTINCT (road_id, ts1)) / any_value(n_sightings) AS share
FROM enc JOIN t ON t.car_id = car_id1 GROUP BY car_id1, car_id2 HAVING count(*) > 20
"""

PRUNING_LOSSES_SQL = PRUNED_ROWS_CTE + """,
before AS (
  SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS repeat_num
  FROM s a JOIN s b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
  GROUP BY 1, 2 HAVING count(*) > 20),
after AS (
  SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS n
  FROM o a JOIN o b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
  GROUP BY 1, 2)
SELECT car_id1, car_id2, repeat_num, coalesce(n, 0) AS pruned_repeat_num, coalesce(n, 0) > 20 AS kept
FROM before LEFT JOIN after USING (car_id1, car_id2)
"""


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sightings(spark, data_dir)


def _save_pairs(spark: SparkSession, pairs: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Store pair counts, write the CRLF pair file from the stored copy, return the copy."""
    out = output_dir(spark, name, out)
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    stored = spark.read.parquet(f"{out}/pairs")
    write_pair_file(stored, f"{out}/result-all")
    log.info("%s: pair file written to %s/result-all", name, out)
    return stored


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encounter within 90 s as ``(car_id1, car_id2)``, one row per pair of sightings."""
    return enc.encounters(_sightings(spark, data_dir), WINDOW_S)


def frequent_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encounter rows of pairs that met more than 20 times, duplicates kept."""
    return enc.frequent_encounters(_sightings(spark, data_dir), WINDOW_S, MORE_THAN)


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-second encounter counts for every ordered pair, no threshold."""
    return enc.pair_counts(_sightings(spark, data_dir), WINDOW_S)


def unordered_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent pairs once each, smaller id first, with counts above 20."""
    return enc.unordered_pair_counts(_sightings(spark, data_dir), WINDOW_S, MORE_THAN)


def companion_pairs(
    spark: SparkSession, data_dir: str, more_than: int | str = MORE_THAN, out: str | None = None
) -> DataFrame:
    """The pair job: ordered pairs with more than ``more_than`` 90-second encounters.

    Writes the pair file (``[car1,car2,n]`` lines, CRLF, sorted by n descending).
    """
    more_than = enc.check_threshold(more_than)
    pairs = enc.pair_counts(_sightings(spark, data_dir), WINDOW_S, more_than)
    return _save_pairs(spark, pairs, "companion_pairs", out)


def companion_pairs_from_files(
    spark: SparkSession, data_dir: str, more_than: int | str = MORE_THAN, lines_table: str = "sighting_lines",
    out: str | None = None, text_path: str | None = None, drop_last_character: bool = False,
) -> DataFrame:
    """The pair job end to end from raw export lines, of text files if ``text_path`` names some.

    ``drop_last_character`` is for exports that end each time with one more character, such
    as ``;``: it is removed before the time is read.

    Lines delivered twice (same file and line number) count once; invalid lines are
    quarantined with their file and line number; valid ones are counted like
    :func:`companion_pairs` and the pair file is written.
    """
    more_than = enc.check_threshold(more_than)
    lines = distinct_deliveries(read_lines(spark, data_dir, lines_table, text_path))
    out = output_dir(spark, "companion_pairs_from_files", out)
    parsed = (parse_sighting_lines_trimmed if drop_last_character else parse_sighting_lines)(lines)
    if drop_last_character:
        bad = lines.join(parsed.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    else:
        bad = quarantine_sighting_lines(lines)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = parsed.select("car_id", "road_id", "ts")
    pairs = enc.pair_counts(rows, WINDOW_S, more_than)
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    stored = spark.read.parquet(f"{out}/pairs")
    write_pair_file(stored, f"{out}/result-all")
    return stored


def trip_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs above 20 counted over distinct sightings, so repeats do not inflate counts."""
    once = enc.car_rows(_sightings(spark, data_dir)).withColumn("w", F.lit(1).cast("long"))
    return enc.mirror(enc.frequent_pair_counts(enc.bounded_rows(once, WINDOW_S), WINDOW_S, MORE_THAN))


def daily_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter counts per ordered pair per UTC day (of the earlier sighting)."""
    return enc.daily_pair_counts(_sightings(spark, data_dir), WINDOW_S)


def top_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ordered pairs with most 90-second encounters, ranked."""
    return enc.top_pairs(enc.mirror(enc.highest_pair_counts(_sightings(spark, data_dir), WINDOW_S, k)), k)


def car_companions(spark: SparkSession, data_dir: str, car_id: int = CHECK_CAR) -> DataFrame:
    """Every car that met ``car_id`` within 90 s, with how often."""
    return enc.companions_of(_sightings(spark, data_dir), car_id, WINDOW_S)


def car_meetings(spark: SparkSession, data_dir: str, car_id: int = CHECK_CAR) -> DataFrame:
    """Where and when ``car_id`` met each other car: every encounter, as a bag."""
    return enc.meetings_of(_sightings(spark, data_dir), car_id, WINDOW_S)


def watchlist_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent companions (more than 20 encounters) of each flagged car."""
    listed = read_table(spark, data_dir, "watchlist").select("car_id").where(F.col("car_id").isNotNull())
    counts = enc.companions_of_set(_sightings(spark, data_dir), listed, WINDOW_S, MORE_THAN)
    return counts.select("car_id", "companion_id", "repeat_num")


def pair_meeting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent pair: days and intersections where they met, first and last meeting.

    Tells daily commuters (many days, few roads) from one-off convoys (one day,
    many roads).
    """
    return enc.pair_meetings(_sightings(spark, data_dir), WINDOW_S, MORE_THAN)


def road_pair_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intersection: encounters of frequent pairs there and the number of such pairs."""
    return enc.road_hotspots(_sightings(spark, data_dir), WINDOW_S, MORE_THAN)


def steady_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frequent pair, how much of the first car's traffic the second one shares.

    Tells cars that always travel together from busy cars that meet by chance.
    """
    return enc.steady_companions(_sightings(spark, data_dir), WINDOW_S, MORE_THAN)


def pruning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frequent pair's encounters before and after pruning, and whether it stays frequent."""
    counts = enc.counts_before_and_after(flagged(_sightings(spark, data_dir)), WINDOW_S, MORE_THAN)
    return enc.mirror(counts, keys=("kept_num",)).select(
        "car_id1", "car_id2", "repeat_num", F.col("kept_num").alias("pruned_repeat_num"), (F.col("kept_num") > MORE_THAN).alias("kept")
    )


def shared_journeys(
    spark: SparkSession, data_dir: str, gap_s: int = JOURNEY_GAP_S, min_roads: int = JOURNEY_ROADS
) -> DataFrame:
    """Drives in which two cars passed at least ``min_roads`` intersections side by side.

    Tells cars that travel together from those that often meet at one spot.
    """
    return routes.shared_journeys(_sightings(spark, data_dir), WINDOW_S, gap_s, min_roads)


def sightings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, cars, roads, UTC days and the highest 90-second pair count.

    The profile and the pair maximum are two single-row aggregates; they are
    unioned and folded into one row rather than cross-joined.
    """
    log_df = read_table(spark, data_dir, "sightings").select("car_id", "road_id", "ts")
    profile = log_df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("car_id").alias("n_cars"),
        F.countDistinct("road_id").alias("n_roads"),
        F.countDistinct(floor_div("ts", 86400)).alias("n_days"),
    ).withColumn("max_repeat_num", F.lit(None).cast("long"))
    top = enc.highest_pair_counts(log_df.where(F.col("car_id").isNotNull()), WINDOW_S).agg(
        F.max("repeat_num").alias("max_repeat_num")
    )
    for c in ("n_rows", "n_cars", "n_roads", "n_days"):
        top = top.withColumn(c, F.lit(None).cast("long"))
    both = profile.unionByName(top)
    return both.agg(*[F.max(c).alias(c) for c in ("n_rows", "n_cars", "n_roads", "n_days", "max_repeat_num")])


def pair_count_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The frequent pairs as pair-file lines ``[car1,car2,n]`` with ``repeat_num``.

    Also writes them as CRLF text sorted by count; the part files in name order hold the
    lines in order.
    """
    pairs = enc.pair_counts(_sightings(spark, data_dir), WINDOW_S, MORE_THAN)
    stored = _save_pairs(spark, pairs, "pair_count_lines", out)
    return stored.select(pair_line("car_id1", "car_id2", "repeat_num").alias("line"), "repeat_num")


def pruned_companion_pairs(
    spark: SparkSession, data_dir: str, more_than: int | str = MORE_THAN, out: str | None = None
) -> DataFrame:
    """Prune each day's 6 busiest roads and rare cars, then count pairs above ``more_than``.

    Writes the pruned sightings partitioned by day and the pair file.
    """
    out = output_dir(spark, "pruned_companion_pairs", out)
    pruned = write_partitioned(prune(_sightings(spark, data_dir)), f"{out}/pruned", replace_all=True)
    pruned = pruned.select("car_id", "road_id", "ts")
    pairs = enc.pair_counts(pruned, WINDOW_S, more_than)
    return _save_pairs(spark, pairs, "pruned_companion_pairs", f"{out}/pair-file")


__all__ = [
    "CRLF",
    "car_companions",
    "car_meetings",
    "companion_pairs",
    "companion_pairs_from_files",
    "daily_pair_counts",
    "encounters",
    "frequent_encounters",
    "pair_count_lines",
    "pair_counts",
    "pair_meeting_days",
    "pruned_companion_pairs",
    "pruning_losses",
    "road_pair_hotspots",
    "shared_journeys",
    "sightings_summary",
    "steady_companions",
    "top_pairs",
    "trip_pair_counts",
    "unordered_pair_counts",
    "watchlist_companions",
]
