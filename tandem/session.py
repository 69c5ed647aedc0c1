"""Session helpers: a recommended session and the shared folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are designed around. AQE re-plans joins at runtime
#: (broadcast when a side turns out small, splitting skewed partitions), which the
#: band join and the component rounds rely on for hot intersections and hub cars.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # the streams keep all they have seen in keyed state, which outgrows an executor's memory
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tandem", **conf: str) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    Only a local-mode session without one gets a fresh temporary folder; on a cluster
    a machine-local folder would not be visible to executors, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3) "
                "before running tandem jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tandem-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """``out`` when the caller names one, else a fresh folder for one run of job ``name``."""
    if out:
        return out.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tandem-out/{name}/{uuid.uuid4().hex[:12]}"


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that Spark knows its size."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Path of a Parquet table named ``table`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")
