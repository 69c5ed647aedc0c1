"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tandem.session import checkpoint_dir, table_path

#: Characters of text that one vectorised step handles at a time.
BLOCK_CHARS = 2_000_000
#: Rows that it handles at most, however short their texts.
BLOCK_ROWS = 2_000
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where a lost executor can't take it.

    The shuffle files behind it are removed at once instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def in_frames(df: DataFrame, step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``df.mapInPandas(step, schema)`` in which whole numbers stay exact beside nulls.

    A column of whole numbers that holds a null arrives as Python numbers and None, not as
    floating point. Frames that ``step`` builds from such rows need the type ``object``.
    """
    told = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in step(batch.to_pandas(integer_object_nulls=True) for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, told, preserve_index=False)

    return df.mapInArrow(run, schema)


def in_blocks(frames: Iterator[pd.DataFrame], text: str = "text", chars: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows with about ``chars`` characters of text; a longer text gets a run of its own."""
    for frame in frames:
        total = frame[text].str.len().fillna(0).cumsum().to_numpy(float)
        begin = 0
        while begin < len(frame):
            before = total[begin - 1] if begin else 0
            end = min(begin + BLOCK_ROWS, max(begin + 1, int(total.searchsorted(before + chars, "right"))))
            yield frame.iloc[begin:end].reset_index(drop=True)
            begin = end
