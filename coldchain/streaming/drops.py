"""Incremental ingestion of landed inventory chunk files.

A landing folder receives drop records as Parquet files: one row per delivery
of a chunk file (``file_name``, ``landed_at``, ``body`` = the whole CSV text).
The jobs here read that folder as a stream, so each run (``availableNow``)
processes only drop files not yet recorded in its checkpoint, and a restart on
the same checkpoint adds nothing twice.

* A chunk file may be delivered more than once; ``dropDuplicates('file_name')``
  keeps its first delivery. The state holds one small entry per file name, on disk.
* Lines are split and typed with built-in functions only; invalid lines go to a
  quarantine table with their file, line number, text and the reason.
* Sinks are exactly-once: Spark's file sink, or ``foreachBatch`` writing each
  micro-batch into a folder named by its batch id (a replayed batch overwrites
  its own folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain import config
from coldchain.functions.dates import ISO_PATTERN, file_day, parse_iso_date

DROP_SCHEMA = "file_name string, landed_at timestamp_ntz, body string"
CHUNK_PREFIX = "inventory_chunk_"

LINE_COLUMNS = ("file_name", "line_number") + config.CHUNK_COLUMNS
QUARANTINE_SCHEMA = "file_name string, line_number int, line string, reason string"


def read_drop_stream(spark: SparkSession, landing_dir: str,
                     pattern: str = "inventory_drops*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of drop records from the entries of ``landing_dir`` whose names match
    ``pattern``: Parquet files, or table folders with all their part files."""
    reader = spark.readStream.schema(DROP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def first_deliveries(drops: DataFrame) -> DataFrame:
    """Each landed file once, whatever its name."""
    return drops.dropDuplicates(["file_name"])


def chunk_events(drops: DataFrame) -> DataFrame:
    """One event per chunk file (name starts with ``inventory_chunk_``): ``file`` and
    ``data`` (the body as delivered)."""
    chunks = drops.where(F.col("file_name").startswith(CHUNK_PREFIX))
    return first_deliveries(chunks).select(F.col("file_name").alias("file"), F.col("body").alias("data"))


def split_lines(drops: DataFrame) -> DataFrame:
    """One row per non-empty line after the header: ``file_name``,
    ``line_number`` (the header is line 1), ``line`` (trailing CR dropped) and
    ``fields``."""
    exploded = drops.select(
        "file_name", F.posexplode(F.split(F.col("body"), "\n")).alias("_pos", "_raw"))
    lines = exploded.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        F.regexp_replace("_raw", "\r$", "").alias("line"))
    return (lines.where((F.col("line_number") > 1) & (F.col("line") != ""))
            .withColumn("fields", F.split("line", ",", -1)))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Validate and type split lines. Adds ``reason`` (null when valid) and the
    typed chunk columns, which are the fields in header order.

    A line is valid with the right number of fields, an ISO day, and numeric fields
    that are empty or parse; a number too large for its type does not parse."""
    raw = {col: F.try_element_at(F.col("fields"), F.lit(i)) for i, col in enumerate(config.CHUNK_COLUMNS, 1)}
    checks = [
        (F.size("fields") != len(config.CHUNK_COLUMNS), "field_count"),
        (~F.coalesce(raw["date"].rlike(ISO_PATTERN), F.lit(False))
         | parse_iso_date(raw["date"]).isNull(), "date"),
    ]
    for columns, kind, label in ((config.CHUNK_INTEGER_COLUMNS, "bigint", "not_integer"),
                                 (config.CHUNK_DECIMAL_COLUMNS, "double", "not_decimal")):
        checks += [((raw[col] != "") & raw[col].try_cast(kind).isNull(), f"{label}:{col}") for col in columns]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(label)).otherwise(reason)

    def typed(col: str) -> Column:
        v = raw[col]
        if col == "date":
            return parse_iso_date(v)
        if col in config.CHUNK_INTEGER_COLUMNS:
            return F.when(v != "", v.try_cast("bigint"))
        if col in config.CHUNK_DECIMAL_COLUMNS:
            return F.when(v != "", v.try_cast("double"))
        return v

    return lines.select("file_name", "line_number", "line", reason.alias("reason"),
                        *[typed(c).alias(c) for c in config.CHUNK_COLUMNS])


def valid_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).select(*LINE_COLUMNS)


def quarantined_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def parse_drops(drops: DataFrame) -> DataFrame:
    """Typed lines (valid and invalid, see ``reason``) of each chunk file's first
    delivery. Works on a stream or a static frame."""
    return typed_lines(split_lines(first_deliveries(drops)))


def late_lines(drops: DataFrame) -> DataFrame:
    """Per landed file its ``lines`` and how many of them are dated before the file's day.

    ``drops`` holds each file once. Files without a valid line have 0 lines; without a day in the
    name none is late. ``max_days_late`` is null without a late line.
    """
    day = F.when(F.col("file_name").endswith(".csv"), file_day("file_name"))
    late = F.datediff("file_day", "date")
    counts = valid_rows(typed_lines(split_lines(drops))).select("file_name", "date", day.alias("file_day")).groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(late > 0).alias("late_lines"), F.max(F.when(late > 0, late)).alias("max_days_late"))
    return drops.select("file_name", day.alias("file_day")).join(counts, "file_name", "left").select(
        "file_name", "file_day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "late_lines")], "max_days_late")
