"""Stored tables with versions: a write that stops half-way leaves the last one readable.

Every write goes to a new folder. Only when all of it is there does one line in the
store's log name the folders that make up the new version, for all its tables at once. That
line is a file of its own, which appears whole or not at all. Earlier versions stay
readable and can be made current again. One writer at a time.

    root/log/          one JSON line per version: its tables, and the folder of each part
    root/data/<write>/ Parquet files, never changed once written

A table that is merged by key is split into parts by a hash of the key. A merge rewrites
only the parts that hold the given keys; the new version shares all other folders.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

LOG_SCHEMA = ("version long, label string, "
              "tables array<struct<name: string, columns: string, folders: array<string>>>")
PART_COLUMN = StructField("_part", IntegerType())


@dataclass(frozen=True)
class StoredTable:
    """Where the parts of one version of a table lie; None for a part without rows."""

    columns: StructType
    folders: tuple[str | None, ...]


class VersionedStore:
    """The tables below ``root``. ``parts`` is the number of parts that merged tables get
    when they are first written; more of them make merges into large tables cheaper."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts

    def log(self) -> DataFrame:
        """One row per version."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def version(self) -> int:
        """The number of the current version, 0 if there is none."""
        return self.log().agg(F.max("version")).first()[0] or 0

    def tables(self, version: int | None = None) -> dict[str, StoredTable]:
        """The tables of a version, by default the current one."""
        log = self.log()
        row = (log.orderBy(F.desc("version")) if version is None else log.where(F.col("version") == version)).first()
        if row is None and version is not None:
            raise ValueError(f"no version {version} in {self.root}")
        return {} if row is None else {
            t["name"]: StoredTable(StructType.fromJson(json.loads(t["columns"])), tuple(t["folders"])) for t in row["tables"]}

    def rows(self, table: StoredTable, folders=None) -> DataFrame:
        """The rows of a stored table, or of some of its folders only."""
        found = [f"{self.root}/{folder}" for folder in (table.folders if folders is None else folders) if folder]
        if not found:
            return self.spark.createDataFrame([], table.columns)
        return self.spark.read.schema(table.columns).parquet(*found)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """All rows of a table; KeyError if that version has no such table."""
        return self.rows(self.tables(version)[name])

    def replace(self, tables: dict[str, DataFrame], label: str | None = None) -> int:
        """Store whole tables in place of the current ones; returns the new version."""
        current, write = self.tables(), f"data/{uuid.uuid4().hex}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/{write}/{name}")
            current[name] = StoredTable(rows.schema, (f"{write}/{name}",))
        return self._commit(current, label)

    def merge(self, keys: DataFrame, tables: dict[str, DataFrame], label: str | None = None,
              append: dict[str, DataFrame] | None = None) -> int:
        """In each table, replace all rows of the given ``keys`` by the new rows, if any.

        ``keys`` holds non-null key columns only, which every table has; tables that are merged
        together have equally many parts. Rows of other keys
        stay, and so do the folders of parts without any of the keys. Tables in ``append`` are not
        merged by key but get these rows added, in the same version. Returns that version.
        """
        current, write = self.tables(), f"data/{uuid.uuid4().hex}"
        parts = next((len(current[name].folders) for name in tables if name in current), self.parts)
        part = F.pmod(F.xxhash64(*keys.columns), F.lit(parts)).cast("int")
        touched = [r[0] for r in keys.select(part).distinct().collect()]
        written = []
        for name, rows in tables.items():
            old = current.get(name, StoredTable(rows.schema, (None,) * parts))
            if any(old.folders[k] for k in touched):
                before = self.rows(old, [old.folders[k] for k in touched])
                rows = before.join(keys, keys.columns, "left_anti").unionByName(rows.select(*before.columns))
            path = f"{self.root}/{write}/{name}"
            rows.withColumn("_part", part).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
            found = self.spark.read.schema(StructType([*old.columns, PART_COLUMN])).parquet(path)
            written.append(found.select(F.lit(name).alias("name"), "_part").distinct())
            current[name] = old
        filled = {tuple(r) for r in reduce(DataFrame.unionAll, written).collect()}
        for name in tables:
            folders = list(current[name].folders)
            for k in touched:
                folders[k] = f"{write}/{name}/_part={k}" if (name, k) in filled else None
            current[name] = StoredTable(current[name].columns, tuple(folders))
        for name, rows in (append or {}).items():
            rows.write.parquet(f"{self.root}/{write}/{name}")
            old = current.get(name, StoredTable(rows.schema, ()))
            current[name] = StoredTable(old.columns, (*old.folders, f"{write}/{name}"))
        return self._commit(current, label)

    def restore(self, version: int) -> int:
        """Make an earlier version the current one, as a new version with the same folders."""
        return self._commit(self.tables(version), f"restored {version}")

    def _commit(self, tables: dict[str, StoredTable], label: str | None) -> int:
        version = self.version() + 1
        line = (version, label, [(name, t.columns.json(), list(t.folders)) for name, t in tables.items()])
        self.spark.createDataFrame([line], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/log")
        return version
