"""Taking in the raw feeds, which arrive as headered CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain import config
from coldchain.operators.clean import normalize_columns
from coldchain.operators.profile import profile_columns
from coldchain.plans.context import context
from coldchain.sources.files import read_csv
from coldchain.sources.versions import VersionedStore

OPTIONAL_FEEDS = (config.INVENTORY,)


def intake_csv_feeds(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the feeds in ``folder/<feed>/`` as typed tables and profile their columns.

    All feeds replace those of the run before in one new version of the store ``feeds``, with
    misspelt headers put right. Without any file of the sales, weather or promotion feed
    the run stops and the tables stay as they were; without inventory that table is empty.
    Returns per ``feed`` and ``column_name`` the rows, missing values and distinct values.
    """
    feeds = VersionedStore(spark, context(spark, folder, store).path("feeds"))
    tables = {}
    for feed, columns in config.FEED_COLUMNS.items():
        try:
            table = read_csv(spark, f"{folder}/{feed}", columns)
        except FileNotFoundError:
            if feed not in OPTIONAL_FEEDS:
                raise
            table = spark.createDataFrame([], columns)
        tables[feed] = normalize_columns(table)
    feeds.replace(tables)
    return reduce(DataFrame.unionByName, [
        profile_columns(feeds.read(feed)).select(F.lit(feed).alias("feed"), "*") for feed in tables])
