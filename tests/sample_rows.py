"""Small tables that tests build from Python rows."""

from __future__ import annotations


def sightings_df(spark, rows):
    """A sightings DataFrame ``(car_id, road_id, ts)`` from Python tuples."""
    return spark.createDataFrame(rows, "car_id bigint, road_id bigint, ts bigint")
