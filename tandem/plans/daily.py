"""Jobs over the log itself: days, volumes, pruning, lookups, registry and watchlist checks.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.text import normalize_text
from tandem.functions.time import SECONDS_PER_DAY, day_start, utc_day
from tandem.operators import moves
from tandem.operators import prune as pr
from tandem.operators.distinct import cars_by_period, daily_sketches
from tandem.operators.ordering import day_ordered
from tandem.operators.sessions import headways, plate_rows
from tandem.session import output_dir
from tandem.sources.sinks import write_partitioned
from tandem.sources.tables import read_sighting_log, read_sightings, read_table, with_day

CHECK_CAR = 900000001
CHECK_DAY = "2026-03-15"

#: The UTC date of ``ts`` in SQL.
_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"

_ROWS = f"WITH s AS (SELECT car_id, road_id, ts, {_DAY} AS day FROM sightings WHERE car_id IS NOT NULL)\n"

ROAD_VOLUME_SQL = f"SELECT {_DAY} AS day, road_id, count(*) AS n FROM sightings GROUP BY 1, 2"

CAR_ACTIVITY_SQL = _ROWS + "SELECT day, car_id, count(*) AS n FROM s GROUP BY 1, 2"

BUSIEST_ROADS_SQL = _ROWS + """
SELECT day, rank, road_id, n FROM (
  SELECT day, road_id, n,
         CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, road_id) AS INTEGER) AS rank
  FROM (SELECT day, road_id, count(*) AS n FROM s GROUP BY 1, 2))
WHERE rank <= 6
"""

AFTER_ROADS_CTE = _ROWS + """, ranked AS (
  SELECT day, road_id, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, road_id) AS rk
  FROM s GROUP BY 1, 2),
r AS (SELECT s.* FROM s JOIN ranked USING (day, road_id) WHERE rk > 6)
"""

#: The pruned rows as CTE ``o``: busiest roads removed, then rare cars.
PRUNED_ROWS_CTE = AFTER_ROADS_CTE + """,
o AS (SELECT * FROM r WHERE (day, car_id) IN (SELECT day, car_id FROM r GROUP BY 1, 2 HAVING count(*) >= 10))
"""

DROP_BUSIEST_ROADS_SQL = AFTER_ROADS_CTE + "SELECT car_id, road_id, ts, day FROM r"

DROP_RARE_CARS_SQL = _ROWS + """
SELECT car_id, road_id, ts, day FROM s
WHERE (day, car_id) IN (SELECT day, car_id FROM s GROUP BY 1, 2 HAVING count(*) >= 10)
"""

PRUNE_SIGHTINGS_SQL = AFTER_ROADS_CTE + """
SELECT car_id, road_id, ts, day FROM r
WHERE (day, car_id) IN (SELECT day, car_id FROM r GROUP BY 1, 2 HAVING count(*) >= 10)
"""

PRUNING_REPORT_SQL = AFTER_ROADS_CTE + """,
o AS (SELECT * FROM r WHERE (day, car_id) IN (SELECT day, car_id FROM r GROUP BY 1, 2 HAVING count(*) >= 10)),
i AS (SELECT day, count(*) AS rows_in, count(DISTINCT car_id) AS cars_in FROM s GROUP BY 1),
a AS (SELECT day, count(*) AS rows_after_roads FROM r GROUP BY 1),
z AS (SELECT day, count(*) AS rows_out, count(DISTINCT car_id) AS cars_out FROM o GROUP BY 1)
SELECT i.day, rows_in, coalesce(rows_after_roads, 0) AS rows_after_roads, coalesce(rows_out, 0) AS rows_out,
       cars_in, coalesce(cars_out, 0) AS cars_out
FROM i LEFT JOIN a USING (day) LEFT JOIN z USING (day)
"""

DAY_SLICE_SQL = """
SELECT car_id, road_id, ts, recv_at FROM sightings
WHERE ts >= 1773532800 AND ts < 1773532800 + 86400
"""

WRITE_SIGHTINGS_BY_DAY_SQL = f"SELECT car_id, road_id, ts, recv_at, {_DAY} AS day FROM sightings"

DEDUPE_SIGHTINGS_SQL = """
SELECT car_id, road_id, ts, min(recv_at) AS first_recv_at FROM sightings GROUP BY 1, 2, 3
"""

VEHICLE_LOOKUP_SQL = "SELECT car_id, road_id, ts, recv_at FROM sightings WHERE car_id = 900000001"

UNKNOWN_ROAD_SIGHTINGS_SQL = """
SELECT road_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM sightings
WHERE road_id NOT IN (SELECT road_id FROM roads) GROUP BY road_id
"""

DAY_ORDERED_SIGHTINGS_SQL = f"""
SELECT {_DAY} AS day,
       row_number() OVER (PARTITION BY {_DAY} ORDER BY ts, road_id, car_id NULLS FIRST, recv_at) AS seq,
       car_id, road_id, ts, recv_at
FROM sightings
"""

WATCHLIST_SIGHTINGS_SQL = r"""
WITH r AS (
  SELECT car_id,
         list_sort(list(DISTINCT trim(regexp_replace(lower(reason), '\s+', ' ', 'g')))) AS reasons
  FROM watchlist WHERE car_id IS NOT NULL GROUP BY car_id)
SELECT s.car_id, s.road_id, s.ts, s.recv_at, r.reasons FROM sightings s JOIN r ON s.car_id = r.car_id
"""

DISTRICT_VOLUME_SQL = f"""
SELECT {_DAY} AS day, r.district, count(*) AS n, count(DISTINCT s.car_id) AS n_cars
FROM sightings s JOIN roads r ON s.road_id = r.road_id
GROUP BY 1, 2
"""

HEADWAYS_SQL = """
WITH d AS (SELECT DISTINCT road_id, ts, car_id FROM sightings WHERE car_id IS NOT NULL)
SELECT road_id, ts, car_id, ts - lag(ts) OVER (PARTITION BY road_id ORDER BY ts, car_id) AS gap FROM d
"""


CLONED_PLATES_SQL = """
WITH d AS (
  SELECT DISTINCT s.car_id, s.road_id, s.ts, r.lat, r.lon
  FROM sightings s JOIN roads r ON s.road_id = r.road_id WHERE s.car_id IS NOT NULL),
m AS (
  SELECT car_id, lag(road_id) OVER w AS prev_road_id, lag(ts) OVER w AS prev_ts, road_id, ts,
         lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1, lat, lon
  FROM d WINDOW w AS (PARTITION BY car_id ORDER BY ts, road_id)),
k AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat1) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat)) * pow(sin(radians(lon - lon1) / 2), 2)))) AS distance_km
  FROM m WHERE prev_ts IS NOT NULL)
SELECT car_id, prev_road_id, prev_ts, road_id, ts, distance_km FROM k WHERE distance_km > 200 * (ts - prev_ts) / 3600
"""

TRAVEL_TIMES_SQL = """
WITH d AS (SELECT DISTINCT car_id, road_id, ts FROM sightings WHERE car_id IS NOT NULL),
g AS (
  SELECT road_id, ts, lag(ts) OVER w AS prev_ts, lag(road_id) OVER w AS prev_road
  FROM d WINDOW w AS (PARTITION BY car_id ORDER BY ts, road_id))
SELECT prev_road AS from_road_id, road_id AS to_road_id, CAST(floor(prev_ts / 3600) % 24 AS INTEGER) AS hour,
       count(*) AS n_moves, CAST(median(ts - prev_ts) AS DOUBLE) AS median_s
FROM g WHERE prev_road <> road_id AND ts - prev_ts < 1800 GROUP BY 1, 2, 3
"""

TRIP_FLOWS_SQL = """
WITH d AS (SELECT DISTINCT car_id, road_id, ts FROM sightings WHERE car_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < 1800 THEN 0 ELSE 1 END AS starts
  FROM d WINDOW w AS (PARTITION BY car_id ORDER BY ts, road_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY car_id ORDER BY ts, road_id) AS trip FROM g),
t AS (
  SELECT car_id, min(ts) AS start_ts, first(road_id ORDER BY ts, road_id) AS a, last(road_id ORDER BY ts, road_id) AS b
  FROM n GROUP BY car_id, trip HAVING count(*) >= 2)
SELECT DATE '1970-01-01' + CAST(floor(start_ts / 86400) AS INTEGER) AS day, ra.district AS from_district, rb.district AS to_district,
       count(*) AS n_trips, count(DISTINCT car_id) AS n_cars
FROM t LEFT JOIN roads ra ON ra.road_id = a LEFT JOIN roads rb ON rb.road_id = b GROUP BY 1, 2, 3
"""


def road_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per intersection per UTC day (null cars and repeats included)."""
    return pr.road_volume(read_sighting_log(spark, data_dir).select("road_id", "ts"))


def car_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per car per UTC day (repeats included)."""
    return pr.car_activity(read_sightings(spark, data_dir))


def busiest_roads(spark: SparkSession, data_dir: str, top_n: int = pr.DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` intersections with most rows on each day."""
    return pr.busiest_roads(read_sightings(spark, data_dir), top_n)


def drop_busiest_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after removing each day's six busiest intersections."""
    return pr.drop_busiest_roads(read_sightings(spark, data_dir)).select("car_id", "road_id", "ts", "day")


def drop_rare_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after removing each day's cars seen fewer than ten times."""
    return pr.drop_rare_cars(read_sightings(spark, data_dir)).select("car_id", "road_id", "ts", "day")


def prune_sightings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Drop each day's busiest roads, then rare cars; writes the result partitioned by day."""
    out = output_dir(spark, "prune_sightings", out)
    pruned = write_partitioned(pr.prune(read_sightings(spark, data_dir)), f"{out}/pruned", replace_all=True)
    return pruned.select("car_id", "road_id", "ts", "day")


def pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many rows and cars each pruning step keeps."""
    return pr.pruning_report(read_sightings(spark, data_dir))


def day_slice(spark: SparkSession, data_dir: str, day: str = CHECK_DAY) -> DataFrame:
    """All rows whose ``ts`` falls in one UTC day (a range filter pushed into the scan)."""
    start = day_start(day)
    return read_sighting_log(spark, data_dir).where(
        (F.col("ts") >= start) & (F.col("ts") < start + SECONDS_PER_DAY)
    )


def write_sightings_by_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the log partitioned by UTC day; only the days written are replaced.

    Returns the stored table; reading ``day = d`` from it prunes to that folder.
    """
    path = out or f"{output_dir(spark, 'write_sightings_by_day')}/sightings"
    stored = write_partitioned(with_day(read_sighting_log(spark, data_dir)), path)
    return stored.select("car_id", "road_id", "ts", "recv_at", "day")


def day_ordered_sightings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each day's rows sorted by time, road, car (nulls first), arrival, numbered from 1.

    Writes one sorted output per day: a folder per day whose part files, in name
    order, hold the day's rows in order.
    """
    ordered = day_ordered(read_sighting_log(spark, data_dir))
    out = output_dir(spark, "day_ordered_sightings", out)
    ordered.write.mode("overwrite").partitionBy("day").parquet(f"{out}/by_day")
    return spark.read.parquet(f"{out}/by_day").select("day", "seq", "car_id", "road_id", "ts", "recv_at")


def dedupe_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``(car_id, road_id, ts)`` with its earliest arrival; null cars group together."""
    return (
        read_sighting_log(spark, data_dir)
        .groupBy("car_id", "road_id", "ts")
        .agg(F.min("recv_at").alias("first_recv_at"))
    )


def vehicle_lookup(spark: SparkSession, data_dir: str, car_id: int = CHECK_CAR) -> DataFrame:
    """Every sighting of one car (the filter reaches the Parquet scan)."""
    return read_sighting_log(spark, data_dir).where(F.col("car_id") == F.lit(car_id))


def unknown_road_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intersection missing from the registry: rows, first and last ts.

    The rows of unknown intersections are also written to a quarantine folder.
    """
    roads = read_table(spark, data_dir, "roads").select("road_id")
    unknown = read_sighting_log(spark, data_dir).join(roads, "road_id", "left_anti")
    out = output_dir(spark, "unknown_road_sightings")
    unknown.write.mode("overwrite").parquet(f"{out}/quarantine")
    return (
        spark.read.parquet(f"{out}/quarantine")
        .groupBy("road_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def district_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and district: sightings and distinct vehicles at registered intersections.

    Rows of intersections missing from the registry are left out (see
    :func:`unknown_road_sightings`); a registered intersection without a district
    counts under a null district. The registry is a fixed list of intersections, so
    Spark broadcasts it when it is small.
    """
    roads = read_table(spark, data_dir, "roads").select("road_id", "district")
    log = read_sighting_log(spark, data_dir).select("car_id", "road_id", "ts")
    return (
        log.join(roads, "road_id")
        .groupBy(utc_day("ts").alias("day"), "district")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("car_id").alias("n_cars"))
    )


def cloned_plates(spark: SparkSession, data_dir: str, max_kmh: float = moves.DEFAULT_MAX_KMH) -> DataFrame:
    """Moves of a plate that no car can make, a sign of a copied or misread plate."""
    return moves.impossible_moves(read_sightings(spark, data_dir), read_table(spark, data_dir, "roads"), max_kmh)


def trip_flows(spark: SparkSession, data_dir: str, gap_s: int = moves.DEFAULT_TRIP_GAP_S) -> DataFrame:
    """Trips and cars per day between districts, to see where traffic comes from and goes to."""
    return moves.trip_flows(read_sightings(spark, data_dir), read_table(spark, data_dir, "roads"), gap_s)


def travel_times(spark: SparkSession, data_dir: str, longest_s: int = moves.DEFAULT_TRIP_GAP_S) -> DataFrame:
    """Median seconds from each intersection to the next per hour of day, to see where and when traffic slows."""
    return moves.travel_times(read_sightings(spark, data_dir), longest_s)


def watchlist_reasons(watchlist: DataFrame) -> DataFrame:
    """Per listed car, its distinct normalized reasons in code-point order."""
    return (
        watchlist.where(F.col("car_id").isNotNull())
        .select("car_id", normalize_text("reason").alias("reason"))
        .groupBy("car_id")
        .agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    )


def watchlist_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting of a flagged car, with the car's normalized reasons."""
    reasons = watchlist_reasons(read_table(spark, data_dir, "watchlist"))
    return read_sighting_log(spark, data_dir).join(reasons, "car_id").select(
        "car_id", "road_id", "ts", "recv_at", "reasons"
    )


def approx_daily_distinct_cars(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cars per UTC day (relative std. dev. ``rsd``)."""
    return (
        with_day(read_sightings(spark, data_dir))
        .groupBy("day")
        .agg(F.approx_count_distinct("car_id", rsd).cast("double").alias("n_cars_est"))
    )


def approx_headway_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per intersection: number of headways and estimated median and 90th percentile.

    Headways come from the block-distributed ordering; the quantile sketch merges
    partial aggregates, so no road is ever gathered in one place.
    """
    gaps = headways(plate_rows(read_sightings(spark, data_dir))).where(F.col("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return gaps.groupBy("road_id").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")).select(
        "road_id", "n_gaps", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of ``ts``: rows and estimated median and 99th percentile of arrival delay (s)."""
    # integer microseconds first, one division last: exact to the microsecond
    delay = (F.unix_micros("recv_at") - F.col("ts") * 1_000_000) / F.lit(1_000_000.0)
    rows = read_sighting_log(spark, data_dir).select(utc_day("ts").alias("day"), delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.99], accuracy)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s")
    )



def distinct_cars_by_period(
    spark: SparkSession, data_dir: str, out: str | None = None, since_day: str | None = None
) -> DataFrame:
    """Different cars in every span of days, estimated from one stored summary per day.

    The summaries lie in ``out``, partitioned by day. With ``since_day`` (``YYYY-MM-DD``) only
    sightings from that day on are read and summarised; earlier summaries stay as they are.
    """
    rows = read_sightings(spark, data_dir)
    if since_day:
        rows = rows.where(F.col("ts") >= day_start(since_day))
    return cars_by_period(write_partitioned(daily_sketches(rows), f"{output_dir(spark, 'daily_cars', out)}/summaries"))
