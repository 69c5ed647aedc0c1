"""Session and basket jobs: cut each intersection's traffic at 60 s gaps and mine it.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over tables registered under their names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.text import itemset_line, support_line
from tandem.operators import mining
from tandem.operators import sessions as ss
from tandem.operators.closed_sets import closed_itemsets
from tandem.session import output_dir
from tandem.sources.lines import parse_sighting_lines_stripped
from tandem.sources.sinks import write_lines
from tandem.sources.tables import read_lines, read_sightings

log = logging.getLogger(__name__)

GAP_S = 60
MIN_SUPPORT = 0.01
MIN_COUNT = 5

# Distinct rows with their session start: a row starts a session when the previous
# row of its road (by ts, then car) is 60 s or more earlier, or when it is the first.
_SESSIONS_CTE = """
WITH d AS (SELECT DISTINCT road_id, ts, car_id FROM sightings WHERE car_id IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY road_id ORDER BY ts, car_id) AS prev FROM d),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= 60 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY road_id ORDER BY ts, car_id ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sess AS (SELECT road_id, sid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
                count(DISTINCT car_id) AS n_cars FROM f GROUP BY road_id, sid),
bask AS (SELECT * FROM sess WHERE n_rows >= 2)
"""

SESSIONS_SQL = _SESSIONS_CTE + "SELECT road_id, start_ts, end_ts, n_rows, n_cars FROM sess"

BASKETS_SQL = _SESSIONS_CTE + """,
firsts AS (SELECT road_id, sid, car_id, min(ts) AS first_ts FROM f GROUP BY 1, 2, 3)
SELECT b.road_id, b.start_ts,
       list(x.car_id ORDER BY x.first_ts, x.car_id) AS cars
FROM bask b JOIN firsts x ON b.road_id = x.road_id AND b.sid = x.sid
GROUP BY b.road_id, b.start_ts
"""

BASKET_SIZES_SQL = _SESSIONS_CTE + "SELECT n_cars, count(*) AS n_baskets FROM bask GROUP BY n_cars"

LARGEST_BASKETS_SQL = _SESSIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_cars DESC, road_id, start_ts) AS INTEGER) AS rank,
       road_id, start_ts, end_ts, n_cars
FROM bask ORDER BY rank LIMIT 10
"""

_MEMBERS = _SESSIONS_CTE + """,
members AS (SELECT DISTINCT f.road_id, f.sid, f.car_id FROM f
            JOIN bask b ON f.road_id = b.road_id AND f.sid = b.sid)
"""

ITEM_SUPPORT_SQL = _MEMBERS + "SELECT car_id, count(*) AS support FROM members GROUP BY car_id"

FREQUENT_CARS_SQL = ITEM_SUPPORT_SQL + " HAVING count(*) >= 5"

FREQUENT_CAR_COUNT_SQL = _MEMBERS + """
SELECT count(*) AS n FROM (SELECT car_id FROM members GROUP BY car_id HAVING count(*) >= 5)
"""

# Itemsets: each basket's frequent cars, grown into ascending subsets, counted; the
# threshold is 1% of baskets rounded up, in integers.
_ITEMSETS = _MEMBERS.replace("WITH ", "WITH RECURSIVE ", 1) + """,
minc AS (SELECT (count(*) + 99) // 100 AS k FROM bask),
fc AS (SELECT car_id FROM members GROUP BY car_id HAVING count(*) >= (SELECT k FROM minc)),
mf AS (SELECT m.road_id, m.sid, m.car_id FROM members m JOIN fc ON m.car_id = fc.car_id),
sets(road_id, sid, items, last) AS (
  SELECT road_id, sid, [car_id], car_id FROM mf
  UNION ALL
  SELECT s.road_id, s.sid, list_append(s.items, mf.car_id), mf.car_id
  FROM sets s JOIN mf ON s.road_id = mf.road_id AND s.sid = mf.sid AND mf.car_id > s.last),
found AS (SELECT items, count(*) AS freq FROM sets GROUP BY items HAVING count(*) >= (SELECT k FROM minc))
"""

COMPANION_SETS_SQL = _ITEMSETS + "SELECT items, freq FROM found"

CLOSED_COMPANION_SETS_SQL = _ITEMSETS + """
SELECT items, freq FROM found s WHERE NOT EXISTS (
  SELECT 1 FROM found t WHERE t.freq = s.freq AND len(t.items) > len(s.items) AND list_has_all(t.items, s.items))
"""

ITEMSET_LINES_SQL = _ITEMSETS + """
SELECT '[[' || array_to_string(items, ', ') || ']],' || freq AS line FROM found
"""

SUPPORT_LINES_SQL = _MEMBERS + """
SELECT '(' || car_id || ',' || count(*) || ')' AS line FROM members GROUP BY car_id HAVING count(*) >= 5
"""


FREQUENT_CARS_FROM_FILES_SQL = r"""
WITH b AS (SELECT replace(line, ' ', '') AS nospace FROM sighting_lines),
c AS (SELECT CASE WHEN suffix(nospace, chr(13)) THEN left(nospace, length(nospace) - 1) ELSE nospace END AS body FROM b),
f AS (SELECT string_split(body, ',') AS parts FROM c),
d AS (SELECT DISTINCT parts[2] AS road, CAST(parts[3] AS BIGINT) AS ts, parts[1] AS car FROM f
      WHERE len(parts) >= 3 AND parts[1] <> '' AND parts[2] <> '' AND regexp_matches(parts[3], '^[0-9]{1,18}$')),
g AS (SELECT *, lag(ts) OVER (PARTITION BY road ORDER BY ts, car) AS prev FROM d),
h AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= 60 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY road ORDER BY ts, car ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sess AS (SELECT road, sid FROM h GROUP BY 1, 2 HAVING count(*) >= 2),
m AS (SELECT DISTINCT h.road, h.sid, h.car FROM h JOIN sess ON h.road = sess.road AND h.sid = sess.sid)
SELECT car, count(*) AS support FROM m GROUP BY car HAVING count(*) >= 5
"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.plate_rows(read_sightings(spark, data_dir))


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.baskets(_rows(spark, data_dir), GAP_S)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.basket_members(_rows(spark, data_dir), GAP_S)


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between each distinct sighting and the previous one at its intersection."""
    return ss.headways(_rows(spark, data_dir))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 60-second session of each intersection, lone rows included."""
    return ss.sessions(_rows(spark, data_dir), GAP_S)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars of each session with at least two rows, in first-seen order."""
    return _baskets(spark, data_dir).select("road_id", "start_ts", "cars")


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many baskets hold each number of distinct cars."""
    return ss.basket_sizes(_baskets(spark, data_dir))


def largest_baskets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` baskets with most distinct cars."""
    return ss.largest_baskets(_baskets(spark, data_dir), k)


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every car in a basket, the number of baskets holding it."""
    return mining.item_support(_members(spark, data_dir))


def _write_supports(
    spark: SparkSession, supports: DataFrame, name: str, item: str, out: str | None = None
) -> DataFrame:
    """Store supports, write ``(car,n)`` lines and a one-line count report; return the stored copy."""
    out = output_dir(spark, name, out)
    supports.write.mode("overwrite").parquet(f"{out}/supports")
    stored = spark.read.parquet(f"{out}/supports")
    write_lines(stored.select(support_line(item, "support").alias("line")), "line", f"{out}/support-lines")
    count = stored.agg(F.count(F.lit(1)).alias("n"))
    write_lines(count.select(F.col("n").cast("string").alias("line")), "line", f"{out}/frequent-count")
    log.info("%s: supports written to %s", name, out)
    return stored


def frequent_cars(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, out: str | None = None
) -> DataFrame:
    """Cars found in at least ``min_count`` baskets, with support; writes lines and the count."""
    supports = mining.frequent_cars(_members(spark, data_dir), min_count)
    return _write_supports(spark, supports, "frequent_cars", "car_id", out)


def frequent_car_count(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Exactly one row: the number of cars in at least ``min_count`` baskets."""
    supports = mining.frequent_cars(_members(spark, data_dir), min_count)
    return supports.agg(F.count(F.lit(1)).alias("n"))


def support_lines(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, out: str | None = None
) -> DataFrame:
    """Frequent cars as ``(car,n)`` text lines; also written as a text file."""
    supports = mining.frequent_cars(_members(spark, data_dir), min_count)
    lines = supports.select(support_line("car_id", "support").alias("line"))
    out = output_dir(spark, "support_lines", out)
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    stored = spark.read.parquet(f"{out}/lines")
    write_lines(stored, "line", f"{out}/support-lines")
    return stored


def _save_sets(spark: SparkSession, sets: DataFrame, out: str) -> DataFrame:
    """Store sets, write their ``[[a, b]],freq`` lines from the stored copy, return the copy."""
    sets.write.mode("overwrite").parquet(f"{out}/itemsets")
    stored = spark.read.parquet(f"{out}/itemsets")
    write_lines(stored.select(itemset_line("items", "freq").alias("line")), "line", f"{out}/itemset-lines")
    return stored


def _mine(
    spark: SparkSession, baskets_df: DataFrame, name: str, out: str | None = None,
    min_support: float = MIN_SUPPORT, partitions: int | None = None,
) -> DataFrame:
    out = output_dir(spark, name, out)
    baskets_df.select("cars").write.mode("overwrite").parquet(f"{out}/baskets")
    stored_baskets = spark.read.parquet(f"{out}/baskets")
    return _save_sets(spark, mining.frequent_itemsets(stored_baskets, min_support=min_support, num_partitions=partitions), out)


def companion_sets(
    spark: SparkSession, data_dir: str, out: str | None = None,
    min_support: float = MIN_SUPPORT, partitions: int | None = None, drop_last_session: bool = False,
) -> DataFrame:
    """Sets of cars found together in at least ``min_support`` of baskets; writes ``[[a, b]],freq`` lines.

    Baskets are stored first (a written table cuts the lineage), then FP-Growth mines them
    in ``partitions`` parts. ``drop_last_session`` leaves out each road's last session, which
    may still have been open when the log ended. Cars that always travel together in large groups have very many sets:
    :func:`closed_companion_sets` lists each group once.
    """
    found = ss.baskets(_rows(spark, data_dir), GAP_S, drop_last_session=drop_last_session)
    return _mine(spark, found, "companion_sets", out, min_support, partitions)


def closed_companion_sets(
    spark: SparkSession, data_dir: str, out: str | None = None, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Sets of cars in at least ``min_support`` of baskets that no larger set matches; writes ``[[a, b]],freq`` lines.

    Their subsets are the sets of :func:`companion_sets`, but a group of cars is one row, not
    one for every selection from it.
    """
    sets = closed_itemsets(_members(spark, data_dir), ["road_id", "session_start"], min_support=min_support)
    return _save_sets(spark, sets, output_dir(spark, "closed_companion_sets", out))


def itemset_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Frequent car sets as ``[[a, b]],freq`` text lines."""
    sets = companion_sets(spark, data_dir, out)
    return sets.select(itemset_line("items", "freq").alias("line"))


def _text_rows(spark: SparkSession, data_dir: str, text_path: str | None) -> DataFrame:
    """Rows parsed as the basket jobs did: ids kept as text, distinct (car, road, ts)."""
    parsed = parse_sighting_lines_stripped(read_lines(spark, data_dir, text_path=text_path))
    return ss.plate_rows(parsed.select("car", "road", "ts"), car="car", road="road")


def companion_sets_from_files(
    spark: SparkSession, data_dir: str, out: str | None = None, text_path: str | None = None
) -> DataFrame:
    """The basket job end to end from raw export lines, ids as text; writes itemset lines.

    Reads the text files in ``text_path`` if given.
    """
    return _mine(spark, ss.baskets(_text_rows(spark, data_dir, text_path), GAP_S), "companion_sets_from_files", out)


def frequent_cars_from_files(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT, out: str | None = None, text_path: str | None = None
) -> DataFrame:
    """The frequent-car job end to end from raw export lines, ids as text.

    Reads the text files in ``text_path`` if given.
    """
    members = ss.basket_members(_text_rows(spark, data_dir, text_path), GAP_S).withColumnRenamed("car_id", "car")
    supports = mining.frequent_cars(members, min_count, "car")
    return _write_supports(spark, supports, "frequent_cars_from_files", "car", out)
