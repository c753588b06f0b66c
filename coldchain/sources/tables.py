"""Reading feed tables and stored tables.

Feeds are Parquet tables named after the feed (``grocery_sales.parquet`` and so
on) in one source folder. Column selection and filters written after a read
reach the Parquet scan (``ReadSchema``/``PushedFilters``), so readers here never
project or filter themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from coldchain.sources.versions import VersionedStore

ROWS = "rows"  # the only table in the store of a table that keeps versions


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A whole feed table."""
    return spark.read.parquet(feed_path(source_dir, name))


def read_feed_if_present(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """A feed table, or None when it does not exist."""
    return read_table_if_present(spark, feed_path(source_dir, name))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of a stored table, in its current version if it keeps versions."""
    versions = VersionedStore(spark, path).tables() if fmt == "parquet" else {}
    if ROWS in versions:
        return VersionedStore(spark, path).rows(versions[ROWS])
    return spark.read.format(fmt).load(path)


def read_table_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return read_table(spark, path, fmt)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
