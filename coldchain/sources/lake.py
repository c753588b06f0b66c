"""Writing stored tables: overwrite, append, replace and key-based merges.

Every writer runs on the executors (``DataFrameWriter``); nothing is collected.
Replaced and merged tables keep their versions (see ``versions``): the last one stays
readable until the new one is complete, and ``read_table`` finds the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.session import ensure_checkpoint_dir
from coldchain.sources.tables import ROWS, read_table
from coldchain.sources.versions import VersionedStore


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by=None) -> None:
    """Replace the table at ``path``. An empty frame leaves an empty, readable table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Append rows; reruns append again, so use it only for logs and sinks."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Clear the table, then insert the new rows (the alerts table). A write that stops
    half-way leaves the old rows."""
    VersionedStore(df.sparkSession, path).replace({ROWS: df})


def overwrite_counting(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> int:
    """Overwrite ``path`` and return the number of rows written: as the footers of Parquet
    files say, or the lines of JSON files, whose records are not parsed again."""
    overwrite_table(df, path, fmt, partition_by)
    if fmt == "json":
        return df.sparkSession.read.text(path).count()
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).count()


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by=None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    overwrite_table(df, path, fmt, partition_by)
    return read_table(spark, path, fmt)


def merge_latest_by_key(spark: SparkSession, updates: DataFrame, path: str, keys,
                        version_col: str) -> DataFrame:
    """Snapshot merge: insert new keys; replace a key's row only when the update
    has a strictly newer ``version_col``. Older readings never overwrite newer.

    ``updates`` must hold at most one row per key, and no null key. Only parts of the table
    that hold changed keys are rewritten. Returns the stored table.
    """
    ensure_checkpoint_dir(spark)
    store, keys = VersionedStore(spark, path), list(keys)
    if store.tables():
        held = store.read(ROWS).select(*keys, F.col(version_col).alias("_held"))
        updates = updates.join(held, keys, "left").where(
            F.col("_held").isNull() | (F.col(version_col) > F.col("_held"))).drop("_held")
    updates = updates.checkpoint()
    if not store.tables() or not updates.isEmpty():
        store.merge(updates.select(*keys), {ROWS: updates})
    return store.read(ROWS)


def publish_tables(spark: SparkSession, tables: dict, root: str, fmt: str = "parquet") -> DataFrame:
    """Copy each table unchanged to ``root/<name>``, overwriting earlier copies.

    ``tables`` maps a name to a DataFrame or to None for a missing feed, which
    is reported and skipped. Returns one row per name: ``table_name``,
    ``published`` and ``row_count`` (rows written, null when skipped).
    """
    rows = []
    for name, df in tables.items():
        if df is None:
            rows.append((name, False, None))
            continue
        rows.append((name, True, overwrite_counting(df, table_path(root, name), fmt)))
    return spark.createDataFrame(rows, "table_name string, published boolean, row_count bigint")
