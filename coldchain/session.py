"""Spark session settings and the shared storage locations jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment of these jobs should run with. Adaptive query
# execution re-plans joins from runtime sizes, coalesces small shuffle
# partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "coldchain",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and stored tables.

    It is the one the cluster names in ``spark.checkpoint.dir`` or that was given to
    ``SparkContext.setCheckpointDir``; where neither is set, a folder in the
    warehouse, which all executors can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def default_store(spark: SparkSession, source_dir: str) -> str:
    """Table store used for the outputs of jobs over ``source_dir``.

    One store per source folder, below the checkpoint root, so runs over
    different inputs never overwrite each other's tables.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/coldchain-store/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def store_rows(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it from Parquet files in a new folder below the
    checkpoint root. Like a reliable checkpoint, but compressed, and later steps read only
    the columns they need."""
    path = f"{checkpoint_root(df.sparkSession)}/rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
