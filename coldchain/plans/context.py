"""Where a job reads its feeds and writes its tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldchain import config
from coldchain.session import default_store
from coldchain.sources.tables import read_feed, read_feed_if_present


@dataclass
class JobContext:
    """Feeds come from ``source_dir`` (one Parquet table per feed); outputs go
    to ``store`` (one folder per table). ``store`` defaults to a folder below the
    session's checkpoint root, keyed by the source folder."""

    spark: SparkSession
    source_dir: str
    store: str | None = None

    def __post_init__(self):
        if self.store is None:
            self.store = default_store(self.spark, self.source_dir)
        self.store = self.store.rstrip("/")

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, name)

    def feed_if_present(self, name: str) -> DataFrame | None:
        return read_feed_if_present(self.spark, self.source_dir, name)

    def sales(self) -> DataFrame:
        return self.feed(config.SALES)

    def inventory(self) -> DataFrame:
        return self.feed(config.INVENTORY)

    def weather(self) -> DataFrame:
        return self.feed(config.WEATHER)

    def promotions(self) -> DataFrame:
        return self.feed(config.PROMOTIONS)

    def drops(self) -> DataFrame:
        return self.feed(config.DROPS)

    def bundles(self) -> DataFrame:
        return self.feed(config.BUNDLES)

    def path(self, name: str) -> str:
        return f"{self.store}/{name}"


def context(spark: SparkSession, source_dir: str, store: str | None = None) -> JobContext:
    return JobContext(spark, source_dir, store)
