"""tandem: find vehicles that travel together in traffic-camera sightings, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators over sightings
``(car_id, road_id, ts)`` plus jobs that read tables, run the operators and write
their outputs:

* ``tandem.functions`` -- column expressions (UTC day, strict field parsing, text lines).
* ``tandem.sources``   -- table readers, raw line parsers and text/partitioned sinks.
* ``tandem.operators`` -- the band join for encounters, pair counting, pruning,
  distributed sessionization and baskets, set mining and connected components.
* ``tandem.plans``     -- end-to-end jobs, each taking ``(spark, data_dir)``.
* ``tandem.streaming`` -- Structured Streaming jobs that keep results current as rows arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
