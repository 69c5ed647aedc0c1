"""Convoy jobs: merge frequent companion pairs into connected groups of cars.

Each distinct encounter count is a *level*; within a level cars are nodes and pairs
with that count are edges. Every level is solved at once by the distributed
connected-components operator, the lowest level included, whatever the size or
depth of a group.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.text import convoy_line
from tandem.operators import components as cc
from tandem.operators import encounters as enc
from tandem.operators.mutual import mutual_groups
from tandem.operators.prune import prune
from tandem.operators.routes import shared_stops
from tandem.operators.spanning import spanning_links
from tandem.plans.daily import PRUNED_ROWS_CTE
from tandem.session import output_dir
from tandem.sources.files import read_pair_text, read_sightings_csv
from tandem.sources.lines import parse_pair_lines, unparsed_pair_lines
from tandem.sources.sinks import write_lines, write_pair_file, write_partitioned
from tandem.sources.tables import read_lines, read_sightings

log = logging.getLogger(__name__)

WINDOW_S = 90
MORE_THAN = 20

READ_PAIR_FILES_SQL = r"""
SELECT source_file, line_no,
       CAST(regexp_extract(l, '^\[([0-9]{1,18}),([0-9]{1,18}),([0-9]{1,18})\]$', 1) AS BIGINT) AS car_id1,
       CAST(regexp_extract(l, '^\[([0-9]{1,18}),([0-9]{1,18}),([0-9]{1,18})\]$', 2) AS BIGINT) AS car_id2,
       CAST(regexp_extract(l, '^\[([0-9]{1,18}),([0-9]{1,18}),([0-9]{1,18})\]$', 3) AS BIGINT) AS repeat_num
FROM (SELECT source_file, line_no,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
      FROM pair_lines)
WHERE regexp_matches(l, '^\[([0-9]{1,18}),([0-9]{1,18}),([0-9]{1,18})\]$')
"""

_PAIRS_CTE = """
WITH s AS (SELECT car_id, road_id, ts FROM sightings WHERE car_id IS NOT NULL),
p AS (
  SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS repeat_num
  FROM s a JOIN s b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
  GROUP BY 1, 2 HAVING count(*) > 20)
"""

COUNT_LEVELS_SQL = _PAIRS_CTE + """
SELECT repeat_num, count(*) // 2 AS n_pairs, count(DISTINCT car_id1) AS n_cars FROM p GROUP BY repeat_num
"""

# Components per level by label propagation over a recursive CTE: every car starts
# with its own id as label and takes the smallest label it can reach.
_LEVEL_COMPONENTS = _PAIRS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
e AS (SELECT repeat_num, car_id1 AS a, car_id2 AS b FROM p),
reach(repeat_num, car, label) AS (
  SELECT repeat_num, a, a FROM e
  UNION
  SELECT r.repeat_num, e.b, r.label FROM reach r JOIN e ON r.repeat_num = e.repeat_num AND r.car = e.a
),
lab AS (SELECT repeat_num, car, min(label) AS convoy_id FROM reach GROUP BY 1, 2)
"""

CONVOYS_SQL = _LEVEL_COMPONENTS + """
SELECT repeat_num, convoy_id, list(car ORDER BY car) AS cars FROM lab GROUP BY 1, 2
"""

CONVOY_ROUTES_SQL = _LEVEL_COMPONENTS + """,
m AS (
  SELECT DISTINCT l.repeat_num, l.convoy_id, s.road_id, s.ts, s.car_id
  FROM lab l JOIN s ON s.car_id = l.car),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < 90 THEN 0 ELSE 1 END AS starts
  FROM m WINDOW w AS (PARTITION BY repeat_num, convoy_id, road_id ORDER BY ts, car_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY repeat_num, convoy_id, road_id ORDER BY ts, car_id) AS grp FROM g),
stops AS (
  SELECT repeat_num, convoy_id, road_id, min(ts) AS start_ts, max(ts) AS end_ts, list_sort(list(DISTINCT car_id)) AS cars
  FROM n GROUP BY repeat_num, convoy_id, road_id, grp HAVING count(DISTINCT car_id) >= 2)
SELECT repeat_num, convoy_id, row_number() OVER (PARTITION BY repeat_num, convoy_id ORDER BY start_ts, road_id) AS stop_no,
       road_id, start_ts, end_ts, cars
FROM stops
"""

CONVOY_MEMBERSHIP_SQL = _LEVEL_COMPONENTS + """
SELECT car AS car_id, count(*) AS n_convoys, max(repeat_num) AS max_repeat_num FROM lab GROUP BY car
"""

CONVOY_LINES_SQL = _LEVEL_COMPONENTS + """
SELECT '[' || string_agg(CAST(car AS VARCHAR), ',' ORDER BY car) || ']' || repeat_num AS line, repeat_num
FROM lab GROUP BY repeat_num, convoy_id
"""

CONVOYS_ALL_LEVELS_SQL = _PAIRS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
reach(car, label) AS (
  SELECT car_id1, car_id1 FROM p
  UNION
  SELECT p.car_id2, r.label FROM reach r JOIN p ON r.car = p.car_id1
),
lab AS (SELECT car, min(label) AS convoy_id FROM reach GROUP BY car),
top AS (SELECT l.convoy_id, max(p.repeat_num) AS max_repeat_num FROM p JOIN lab l ON p.car_id1 = l.car GROUP BY 1)
SELECT l.convoy_id, list(l.car ORDER BY l.car) AS cars, t.max_repeat_num
FROM lab l JOIN top t USING (convoy_id) GROUP BY l.convoy_id, t.max_repeat_num
"""


# Components per level over an edge CTE ``e(repeat_num, a, b)`` holding both directions.
_COMPONENTS_OF_E = """,
reach(repeat_num, car, label) AS (
  SELECT repeat_num, a, a FROM e
  UNION
  SELECT r.repeat_num, e.b, r.label FROM reach r JOIN e ON r.repeat_num = e.repeat_num AND r.car = e.a
),
lab AS (SELECT repeat_num, car, min(label) AS convoy_id FROM reach GROUP BY 1, 2)
SELECT repeat_num, convoy_id, list(car ORDER BY car) AS cars FROM lab GROUP BY 1, 2
"""

PRUNED_CONVOYS_SQL = PRUNED_ROWS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
p AS (
  SELECT a.car_id AS car_id1, b.car_id AS car_id2, count(*) AS repeat_num
  FROM o a JOIN o b ON a.road_id = b.road_id AND abs(a.ts - b.ts) < 90 AND a.car_id <> b.car_id
  GROUP BY 1, 2 HAVING count(*) > 20),
e AS (SELECT repeat_num, car_id1 AS a, car_id2 AS b FROM p)
""" + _COMPONENTS_OF_E

CONVOYS_FROM_PAIR_FILES_SQL = "WITH RECURSIVE pl AS (" + READ_PAIR_FILES_SQL + """),
e AS (
  SELECT repeat_num, car_id1 AS a, car_id2 AS b FROM pl WHERE car_id1 <> car_id2
  UNION
  SELECT repeat_num, car_id2, car_id1 FROM pl WHERE car_id1 <> car_id2)
""" + _COMPONENTS_OF_E


def _companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.pair_counts(read_sightings(spark, data_dir), WINDOW_S, MORE_THAN)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _level_labels(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    edges = pairs.select("repeat_num", F.col("car_id1").alias("src"), F.col("car_id2").alias("dst"))
    return cc.connected_components(edges, ["repeat_num"])


def _convoys_from_pairs(
    spark: SparkSession, pairs: DataFrame, name: str, mode: str = "overwrite", out: str | None = None,
    drop_last_level: bool = False,
) -> DataFrame:
    """Solve all levels, store the convoys and write ``[car,...]n`` lines sorted by count."""
    out = output_dir(spark, name, out)
    stored_pairs = _stored(spark, pairs, f"{out}/pairs")
    convoys = cc.convoys(stored_pairs, by_level=True, drop_last_level=drop_last_level)
    stored = _stored(spark, convoys, f"{out}/convoys")
    lines = stored.select(convoy_line("cars", "repeat_num").alias("line"), "repeat_num", "convoy_id")
    write_lines(lines, "line", f"{out}/tuples", order_by=[F.desc("repeat_num"), F.asc("convoy_id")], mode=mode)
    return stored.select("repeat_num", "convoy_id", "cars")


def convoys(
    spark: SparkSession, data_dir: str, more_than: int | str = MORE_THAN, out: str | None = None, drop_last_level: bool = False
) -> DataFrame:
    """Convoys of pairs with more than ``more_than`` encounters, one set of groups per count level; writes convoy lines.

    ``drop_last_level`` leaves out the lowest level.
    """
    pairs = enc.pair_counts(read_sightings(spark, data_dir), WINDOW_S, more_than)
    return _convoys_from_pairs(spark, pairs, "convoys", out=out, drop_last_level=drop_last_level)


def convoy_links(
    spark: SparkSession, data_dir: str, table: str = "pair_lines", out: str | None = None, text_path: str | None = None
) -> DataFrame:
    """The few pairs of written pair files that hold the convoys above any meeting count.

    Stores them as the table ``links`` in ``out``; :func:`tandem.operators.spanning.convoys_above`
    lists the convoys above a chosen count from that table alone. Lines that do not parse are
    reported. ``text_path`` names the folder of pair files; without it ``table`` is read.
    """
    out = output_dir(spark, "convoy_links", out)
    pairs = read_pair_files(spark, data_dir, table, f"{out}/lines", text_path)
    return _stored(spark, spanning_links(pairs), f"{out}/links")


def convoys_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convoys of all frequent pairs whatever their counts, with the highest count in each."""
    out = output_dir(spark, "convoys_all_levels")
    pairs = _stored(spark, _companion_pairs(spark, data_dir), f"{out}/pairs")
    return cc.convoys(pairs, by_level=False)


def mutual_companions(spark: SparkSession, data_dir: str, more_than: int | str = MORE_THAN) -> DataFrame:
    """Groups in which every two cars met more than ``more_than`` times, so that no chance link merges two convoys."""
    return mutual_groups(enc.unordered_pair_counts(read_sightings(spark, data_dir), WINDOW_S, more_than))


def convoy_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car in some convoy: how many level convoys hold it and the highest level."""
    out = output_dir(spark, "convoy_membership")
    pairs = _stored(spark, _companion_pairs(spark, data_dir), f"{out}/pairs")
    return cc.convoy_membership(_level_labels(spark, pairs))


def convoy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intersections that members of each convoy passed together, numbered in time order."""
    out = output_dir(spark, "convoy_routes")
    sightings = read_sightings(spark, data_dir)
    pairs = _stored(spark, enc.pair_counts(sightings, WINDOW_S, MORE_THAN), f"{out}/pairs")
    return shared_stops(sightings, _level_labels(spark, pairs), WINDOW_S)


def count_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct count of frequent pairs: unordered pairs and distinct cars at that level."""
    return cc.count_levels(_companion_pairs(spark, data_dir))


def convoy_lines(spark: SparkSession, data_dir: str, mode: str = "overwrite", out: str | None = None) -> DataFrame:
    """Convoys as ``[car,car,...]n`` lines with ``repeat_num``; written sorted by count.

    ``mode`` chooses between replacing (``overwrite``) and extending (``append``) the file.
    """
    stored = _convoys_from_pairs(spark, _companion_pairs(spark, data_dir), "convoy_lines", mode, out)
    return stored.select(convoy_line("cars", "repeat_num").alias("line"), "repeat_num")


def read_pair_files(
    spark: SparkSession, data_dir: str, table: str = "pair_lines", out: str | None = None, text_path: str | None = None
) -> DataFrame:
    """Parse ``[car1,car2,n]`` lines (LF or CRLF) into typed pair counts; reports bad lines.

    The lines are those of the pair files in ``text_path`` if given, else of ``table``.
    """
    lines = read_lines(spark, data_dir, table, text_path)
    out = output_dir(spark, "read_pair_files", out)
    unparsed_pair_lines(lines).write.mode("overwrite").parquet(f"{out}/unparsed")
    log.info("read_pair_files: lines that do not parse are in %s/unparsed", out)
    return parse_pair_lines(lines)


def convoys_from_pair_files(
    spark: SparkSession, data_dir: str, table: str = "pair_lines", out: str | None = None, text_path: str | None = None
) -> DataFrame:
    """The separate merge step: read written pair files and merge equal-count pairs into convoys.

    A pair written in both directions or twice is one edge. Lines that do not parse
    are reported; convoy lines are written. ``text_path`` names the folder of pair files
    that :func:`tandem.plans.pairs.companion_pairs` wrote; without it ``table`` is read.
    """
    lines = read_lines(spark, data_dir, table, text_path)
    out = output_dir(spark, "convoys_from_pair_files", out)
    unparsed_pair_lines(lines).write.mode("overwrite").parquet(f"{out}/unparsed")
    pairs = parse_pair_lines(lines).select("car_id1", "car_id2", "repeat_num")
    return _convoys_from_pairs(spark, pairs, "convoys_from_pair_files", out=f"{out}/merge")


def convoys_from_exports(
    spark: SparkSession, export_path: str, more_than: int | str = MORE_THAN, out: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """The whole chain on text files: read ``car,road,time`` exports, write the pair file, merge what it holds.

    ``out`` gets the pair file (``result-all``, replaced) and the convoy lines
    (``merge/tuples``, replaced or extended as ``mode`` says). Lines without a car are
    left out.
    """
    more_than = enc.check_threshold(more_than)
    out = output_dir(spark, "convoys_from_exports", out)
    pairs = enc.pair_counts(read_sightings_csv(spark, export_path), WINDOW_S, more_than)
    write_pair_file(_stored(spark, pairs, f"{out}/pairs"), f"{out}/result-all")
    written = read_pair_text(spark, f"{out}/result-all")
    return _convoys_from_pairs(spark, written, "convoys_from_exports", mode, f"{out}/merge")


def pruned_convoys(spark: SparkSession, data_dir: str, more_than: int | str = MORE_THAN, out: str | None = None) -> DataFrame:
    """The full flow: prune, count pairs above ``more_than``, merge equal counts into convoys.

    Writes the pruned sightings by day, the pair file and the convoy lines.
    """
    out = output_dir(spark, "pruned_convoys", out)
    pruned = write_partitioned(prune(read_sightings(spark, data_dir)), f"{out}/pruned", replace_all=True)
    pruned = pruned.select("car_id", "road_id", "ts")
    pairs = _stored(spark, enc.pair_counts(pruned, WINDOW_S, more_than), f"{out}/pairs")
    write_pair_file(pairs, f"{out}/result-all")
    return _convoys_from_pairs(spark, pairs, "pruned_convoys", out=f"{out}/merge")
