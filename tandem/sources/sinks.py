"""Writers for the jobs' outputs: partitioned tables and the classic text files.

Text files are written by Spark tasks (``DataFrame.write.text``), never through
the driver. A sorted text file is produced with a range-partitioned global sort,
so its part files, read in name order, are in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.functions.text import pair_line

#: Line endings of the pair file: CRLF, as the pair job wrote it.
CRLF = "\r\n"


def write_partitioned(df: DataFrame, path: str, partition_by: str = "day", *, replace_all: bool = False) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``partition_by`` and return the stored table.

    Only the partitions present in ``df`` are replaced, unless ``replace_all``. Rows are
    gathered by partition first, large ones in several tasks, so that not every task
    writes a file for every partition. An empty ``df`` gives an empty table.
    """
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(
    df: DataFrame,
    line_col: str,
    path: str,
    *,
    order_by: list[Column | str] | None = None,
    mode: str = "overwrite",
    line_sep: str = "\n",
) -> None:
    """Write column ``line_col`` as one text line per row.

    With ``order_by`` the rows are globally sorted first (a range shuffle), so the
    part files read in name order give the lines in order. ``mode`` is
    ``overwrite`` (replace an earlier output) or ``append``.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.select(F.col(line_col).alias("value")).write.mode(mode).option("lineSep", line_sep).text(path)


def write_pair_file(pairs: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write pair counts as ``[car1,car2,n]`` lines with CRLF endings, sorted by n descending.

    The lines are sorted in parallel, and the part files in name order hold them in
    order.
    """
    lines = pairs.select(
        pair_line("car_id1", "car_id2", "repeat_num").alias("value"),
        F.col("repeat_num"), F.col("car_id1"), F.col("car_id2"),
    )
    ordered = lines.orderBy(F.desc("repeat_num"), "car_id1", "car_id2")
    ordered.select("value").write.mode(mode).option("lineSep", CRLF).text(path)
