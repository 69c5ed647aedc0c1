"""Readers for the sightings log and its companion tables.

Every reader declares the columns it needs, so Parquet scans read only those
columns and Catalyst pushes later filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandem.functions.time import utc_day
from tandem.session import stored_table, table_path

#: A typed sighting: vehicle, intersection, epoch seconds.
SIGHTING_SCHEMA = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("road_id", T.LongType()),
    T.StructField("ts", T.LongType()),
])

#: The stored sightings log, with the time the central system received the row.
SIGHTING_LOG_SCHEMA = T.StructType(SIGHTING_SCHEMA.fields + [
    T.StructField("recv_at", T.TimestampType()),
])

#: A raw camera export line with its file and 1-based line number.
LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_sighting_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the sightings log: ``car_id, road_id, ts, recv_at`` (null cars and repeats kept)."""
    return read_table(spark, data_dir, "sightings").select("car_id", "road_id", "ts", "recv_at")


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings with a read plate as ``car_id, road_id, ts``; every row kept, repeats included."""
    return as_sightings(read_sighting_log(spark, data_dir))


def as_sightings(log: DataFrame) -> DataFrame:
    """Project a log to ``(car_id, road_id, ts)`` and drop rows whose plate was not read."""
    return log.where(F.col("car_id").isNotNull()).select("car_id", "road_id", "ts")


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``day``, the UTC date of ``ts``."""
    return df.withColumn("day", utc_day(ts))


def read_lines(
    spark: SparkSession, data_dir: str, table: str = "sighting_lines", text_path: str | None = None
) -> DataFrame:
    """Raw lines as ``source_file, line_no, line``: of the text files in ``text_path`` if given, else of ``table``."""
    if text_path:
        return read_text_files(spark, text_path)
    return read_table(spark, data_dir, table).select("source_file", "line_no", "line")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``source_file, line_no, line`` (line numbers are 1-based per file).

    A line keeps its carriage return. Several tasks read a large file, a block each, so
    a line's number is its place in the block after the lines of earlier blocks. The
    lines are stored once, because places hold only for the blocks they were read in.
    """
    lines = stored_table(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        ),
        "text_lines",
    )
    blocks = lines.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "source_file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset")
    )
    return lines.join(offsets, ["source_file", "block"]).select(
        "source_file", (F.col("place") + F.col("offset")).alias("line_no"), "line"
    )


def distinct_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``: a file delivered twice counts once."""
    return lines.dropDuplicates(["source_file", "line_no"])
