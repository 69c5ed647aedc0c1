"""Jobs over raw camera export lines: parsing, quarantine, profiling and ingestion.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over tables registered under their names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.time import utc_day
from tandem.session import output_dir, stored_table, table_path
from tandem.sources import lines as ln
from tandem.sources.tables import LINE_SCHEMA, distinct_deliveries, read_lines, read_text_files
from tandem.streaming.common import on_days, read_or_empty, touched_days

log = logging.getLogger(__name__)

# A line's body (one trailing CR removed), its comma fields and the first three
# fields trimmed of spaces at both ends.
LINE_FIELDS_CTE = r"""
WITH b AS (
  SELECT source_file, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM sighting_lines),
f AS (SELECT *, string_split(body, ',') AS parts FROM b),
t AS (SELECT *, len(parts) AS nf, trim(parts[1], ' ') AS c, trim(parts[2], ' ') AS r, trim(parts[3], ' ') AS x FROM f),
v AS (SELECT *, nf >= 3 AND regexp_matches(c, '^[0-9]{1,18}$') AND regexp_matches(r, '^[0-9]{1,18}$')
                 AND regexp_matches(x, '^[0-9]{1,18}$') AS ok FROM t)
"""

PARSE_SIGHTING_LINES_SQL = LINE_FIELDS_CTE + """
SELECT source_file, line_no, CAST(c AS BIGINT) AS car_id, CAST(r AS BIGINT) AS road_id, CAST(x AS BIGINT) AS ts
FROM v WHERE ok
"""

QUARANTINE_KEYS_SQL = LINE_FIELDS_CTE + "SELECT source_file, line_no, line FROM v WHERE NOT ok AND body <> ''"

PARSE_SIGHTING_LINES_TRIMMED_SQL = LINE_FIELDS_CTE.replace(
    "trim(parts[3], ' ') AS x", "left(trim(parts[3], ' '), greatest(length(trim(parts[3], ' ')) - 1, 0)) AS x"
) + """
SELECT source_file, line_no, CAST(c AS BIGINT) AS car_id, CAST(r AS BIGINT) AS road_id, CAST(x AS BIGINT) AS ts
FROM v WHERE ok
"""

PARSE_SIGHTING_LINES_STRIPPED_SQL = r"""
WITH b AS (
  SELECT source_file, line_no, replace(line, ' ', '') AS nospace FROM sighting_lines),
c AS (SELECT *, CASE WHEN suffix(nospace, chr(13)) THEN left(nospace, length(nospace) - 1) ELSE nospace END AS body FROM b),
f AS (SELECT *, string_split(body, ',') AS parts FROM c)
SELECT source_file, line_no, parts[1] AS car, parts[2] AS road, CAST(parts[3] AS BIGINT) AS ts
FROM f
WHERE len(parts) >= 3 AND parts[1] <> '' AND parts[2] <> '' AND regexp_matches(parts[3], '^[0-9]{1,18}$')
"""

TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n FROM (SELECT unnest(string_split(line, ',')) AS token FROM sighting_lines)
GROUP BY token
"""

INGEST_SIGHTING_FILES_SQL = LINE_FIELDS_CTE + """
SELECT DISTINCT CAST(c AS BIGINT) AS car_id, CAST(r AS BIGINT) AS road_id, CAST(x AS BIGINT) AS ts,
       DATE '1970-01-01' + CAST(floor(CAST(x AS BIGINT) / 86400) AS INTEGER) AS day
FROM v WHERE ok
"""


def parse_sighting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines as typed ``car_id, road_id, ts`` with their file and line number."""
    return ln.parse_sighting_lines(read_lines(spark, data_dir))


def parse_sighting_lines_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read as the pair job did, the time field's last character dropped."""
    return ln.parse_sighting_lines_trimmed(read_lines(spark, data_dir))


def parse_sighting_lines_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read as the basket jobs did: spaces removed, car and road kept as text."""
    return ln.parse_sighting_lines_stripped(read_lines(spark, data_dir))


def quarantine_sighting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines that are not valid sightings, with file, line number and reason."""
    return ln.quarantine_sighting_lines(read_lines(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every comma-separated value across the export lines."""
    return ln.token_counts(read_lines(spark, data_dir))


#: From this time on, in epoch seconds, Spark has no date.
DATELESS_TS = 86400 << 31

_TABLE_SCHEMA = "car_id bigint, road_id bigint, ts bigint, day date"
_QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string"
_MANIFEST_SCHEMA = "source_file string"


def ingest_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Merge export lines into a deduplicated sightings table partitioned by day.

    ``target`` holds three tables: ``sightings`` (keyed by ``car_id, road_id, ts``,
    partitioned by ``day``), ``quarantine`` (lines that are invalid or whose time has no date, with file and line number)
    and ``loaded_files`` (files already merged). Files listed in ``loaded_files`` are
    skipped; new rows and quarantine rows are appended only when their key is not
    already stored (only the days that the new rows fall on are read), so a rerun after a stop at any point adds nothing twice. The
    file list is written last.
    """
    table, quarantine, manifest = f"{target}/sightings", f"{target}/quarantine", f"{target}/loaded_files"
    loaded = read_or_empty(spark, manifest, _MANIFEST_SCHEMA)
    fresh = distinct_deliveries(lines.join(loaded, "source_file", "left_anti"))
    classified = stored_table(ln.classify_sighting_lines(fresh), "classified_lines")

    rows = (
        classified.where(F.col("ts") < DATELESS_TS)
        .select("car_id", "road_id", "ts")
        .dropDuplicates(["car_id", "road_id", "ts"])
        .withColumn("day", utc_day("ts"))
    )
    stored = on_days(read_or_empty(spark, table, _TABLE_SCHEMA), touched_days(rows))
    new_rows = rows.join(stored, ["day", "car_id", "road_id", "ts"], "left_anti")
    new_rows.write.mode("append").partitionBy("day").parquet(table)

    reason = F.when(F.col("ts") >= DATELESS_TS, F.lit("time has no date")).otherwise(F.col("reason"))
    bad = classified.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    kept_bad = read_or_empty(spark, quarantine, _QUARANTINE_SCHEMA)
    bad.join(kept_bad, ["source_file", "line_no"], "left_anti").write.mode("append").parquet(quarantine)

    classified.select("source_file").distinct().write.mode("append").parquet(manifest)
    return spark.read.schema(_TABLE_SCHEMA).parquet(table)


def ingest_sighting_files(
    spark: SparkSession, data_dir: str, out: str | None = None, text_path: str | None = None
) -> DataFrame:
    """Load export lines into the clean sightings table in ``out``; reruns only add unseen files.

    Lines come from the text files in ``text_path`` if given, else from ``sighting_lines``,
    read with an explicit schema; see :func:`ingest_lines` for the merge.
    """
    out = output_dir(spark, "ingest_sighting_files", out)
    if text_path:
        lines = read_text_files(spark, text_path)
    else:
        lines = spark.read.schema(LINE_SCHEMA).parquet(table_path(data_dir, "sighting_lines"))
    log.info("ingest_sighting_files: merging into %s", out)
    return ingest_lines(spark, lines, out)
