"""How single cars move: trips between districts, and moves too fast to be real.

Rows equal in car, road and time count once. A car's rows are ordered within blocks of
one day, and a summary of one row per car and day carries what crosses midnight, so a
plate that is read all the time is never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import SECONDS_PER_DAY, floor_div, utc_day
from tandem.operators.sessions import plate_rows, session_rows

EARTH_RADIUS_KM = 6371.0
DEFAULT_MAX_KMH = 200.0
DEFAULT_TRIP_GAP_S = 1800


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two points in degrees on a sphere of the earth's mean radius."""
    north = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2.0))
    east = F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2.0))
    half = north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), half)))


def _steps(rows: DataFrame) -> DataFrame:
    """``car_id, prev, here`` for each of ``rows(car_id, block, here)`` that follows another of its car, by ``here``."""
    last = rows.groupBy("car_id", "block").agg(F.max("here").alias("last"))
    carried = last.select(
        "car_id", "block", F.lag("last").over(Window.partitionBy("car_id").orderBy("block")).alias("carried")
    )
    before = F.lag("here").over(Window.partitionBy("car_id", "block").orderBy("here"))
    return (
        rows.withColumn("before", before).join(carried, ["car_id", "block"])
        .select("car_id", F.coalesce("before", "carried").alias("prev"), "here").where(F.col("prev").isNotNull())
    )


def travel_times(sightings: DataFrame, longest_s: int = DEFAULT_TRIP_GAP_S) -> DataFrame:
    """Times from one intersection to the next: ``from_road_id, to_road_id, hour, n_moves, median_s``.

    A move is two consecutive sightings of a car at different intersections, less than
    ``longest_s`` apart. It counts in the UTC hour of day in which it starts. The median is
    exact: durations are counted before they are ordered.
    """
    rows = sightings.where(F.col("car_id").isNotNull()).select("car_id", "road_id", "ts").distinct()
    rows = rows.select("car_id", floor_div("ts", SECONDS_PER_DAY).alias("block"), F.struct("ts", "road_id").alias("here"))
    taken = F.col("here.ts") - F.col("prev.ts")
    found = _steps(rows).where((F.col("prev.road_id") != F.col("here.road_id")) & (taken < longest_s))
    start = F.col("prev.ts")
    return found.select(
        F.col("prev.road_id").alias("from_road_id"), F.col("here.road_id").alias("to_road_id"),
        floor_div(F.pmod(start, F.lit(SECONDS_PER_DAY)), 3600).cast("int").alias("hour"), taken.alias("taken"),
    ).groupBy("from_road_id", "to_road_id", "hour").agg(
        F.count(F.lit(1)).alias("n_moves"), F.percentile("taken", F.lit(0.5)).alias("median_s")
    )


def impossible_moves(sightings: DataFrame, roads: DataFrame, max_kmh: float = DEFAULT_MAX_KMH) -> DataFrame:
    """Moves between consecutive sightings of a car that need more than ``max_kmh``.

    Takes ``sightings(car_id, road_id, ts)`` and ``roads(road_id, lat, lon)``; rows
    without a car or of unknown roads are left out. Returns ``car_id, prev_road_id,
    prev_ts, road_id, ts, distance_km``. Two places at the same second are impossible
    at any speed.
    """
    rows = (
        sightings.where(F.col("car_id").isNotNull())
        .select("car_id", "road_id", "ts").distinct()
        .join(roads.select("road_id", "lat", "lon"), "road_id")
        .select("car_id", floor_div("ts", SECONDS_PER_DAY).alias("block"), F.struct("ts", "road_id", "lat", "lon").alias("here"))
    )
    here, prev = F.col("here"), F.col("prev")
    return _steps(rows).select(
        "car_id", prev["road_id"].alias("prev_road_id"), prev["ts"].alias("prev_ts"),
        here["road_id"].alias("road_id"), here["ts"].alias("ts"),
        great_circle_km(prev["lat"], prev["lon"], here["lat"], here["lon"]).alias("distance_km"),
    ).where(F.col("distance_km") * 3600 > F.lit(float(max_kmh)) * (F.col("ts") - F.col("prev_ts")))


def trips(sightings: DataFrame, gap_s: int = DEFAULT_TRIP_GAP_S) -> DataFrame:
    """Trips of two rows or more: ``car_id, start_ts, from_road, to_road``.

    A gap of ``gap_s`` or more between a car's sightings starts a new trip. These are
    the sessions of an intersection's traffic with cars and roads in exchanged places.
    """
    rows = plate_rows(sightings.where(F.col("car_id").isNotNull()), car="road_id", road="car_id")
    visits = session_rows(rows, gap_s, SECONDS_PER_DAY).select(
        F.col("road_id").alias("car_id"), F.col("session_start").alias("start_ts"), F.struct("ts", F.col("car_id").alias("road_id")).alias("visit")
    )
    return (
        visits.groupBy("car_id", "start_ts")
        .agg(F.min("visit").alias("first"), F.max("visit").alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("car_id", "start_ts", F.col("first.road_id").alias("from_road"), F.col("last.road_id").alias("to_road"))
    )


def trip_flows(sightings: DataFrame, roads: DataFrame, gap_s: int = DEFAULT_TRIP_GAP_S) -> DataFrame:
    """Trips per day and pair of districts: ``day, from_district, to_district, n_trips, n_cars``.

    A road without a district, or one missing from ``roads(road_id, district)``, counts
    under a null district. A trip belongs to the UTC day on which it starts.
    """
    start = roads.select(F.col("road_id").alias("from_road"), F.col("district").alias("from_district"))
    end = roads.select(F.col("road_id").alias("to_road"), F.col("district").alias("to_district"))
    flow = ["day", "from_district", "to_district"]
    return (
        trips(sightings, gap_s)
        .join(start, "from_road", "left").join(end, "to_road", "left")
        .withColumn("day", utc_day("start_ts"))
        .groupBy(*flow, "car_id").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*flow).agg(F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("n_cars"))
    )
