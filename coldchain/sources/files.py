"""Headered CSV files: the raw form in which the feeds arrive and are exported."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from coldchain.session import ensure_checkpoint_dir

# Values are written as they are: white space is kept, and quotes are doubled.
EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
BROADCAST_FILES = 100_000  # headers that are sent to all executors; those of more files are joined by a shuffle


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All headered CSV files in and below ``folder`` as one table with the columns of ``schema``.

    Columns are matched by header name, so each file may have them in an order of its own.
    Text stays as it is, white space, quotes and line ends included; only empty text becomes
    null. No file at all is an error, and so are a file without all columns in its header, a
    row with more or fewer values, and a value that is not of its type. A file is
    read by one task, because quoted values may hold line ends.
    """
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cells = [f"_c{k}" for k in range(len(columns))]
    ensure_checkpoint_dir(spark)
    reader = spark.read.options(**EXACT | {"header": False}, multiLine=True, mode="FAILFAST", recursiveFileLookup=True)
    try:
        found = reader.schema(", ".join(f"{c} string" for c in cells)).csv(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no folder {folder}") from error
    if not found.inputFiles():
        raise FileNotFoundError(f"no file in {folder}")
    rows = found.select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file"))
    is_header = F.array_sort("cells") == F.array(*[F.lit(name) for name in sorted(columns.names)])
    # One small row per file: where each column stands in it. Plain lines are read much faster than
    # quoted values; only if a file has several such lines do its values decide.
    lines = spark.read.option("recursiveFileLookup", True).text(folder).where(
        reduce(and_, [F.col("value").contains(name) for name in columns.names]))
    line = F.from_csv(F.ltrim("value", F.lit("\ufeff")), ", ".join(f"{c} string" for c in cells), {"escape": '"'})
    headers = lines.select(F.col("_metadata.file_path").alias("file"), line.alias("line")).select(
        "file", F.array(*[f"line.{c}" for c in cells]).alias("cells")).where(is_header).groupBy("file").agg(
        F.first("cells").alias("names"), F.count("*").alias("n")).checkpoint()
    if not headers.where("n > 1").isEmpty():
        headers = rows.where(is_header).groupBy("file").agg(F.first("cells").alias("names")).checkpoint()
    places = headers.select("file", F.struct(*[
        (F.array_position("names", name) - 1).cast("int").alias(name) for name in columns.names]).alias("place"))
    if places.count() <= BROADCAST_FILES:
        places = F.broadcast(places)

    unknown = F.raise_error(F.concat(F.lit("no header with all columns in "), "file")).cast("array<string>")
    known = rows.where(~is_header).join(places, "file", "left").select(
        F.when(F.col("place").isNull(), unknown).otherwise(F.col("cells")).alias("cells"), "place")
    texts = known.select(*[F.nullif(F.get("cells", f"place.{name}"), F.lit("")).alias(name) for name in columns.names])

    def typed(field):
        if field.dataType == StringType():
            return F.col(field.name)
        value, kind = F.col(field.name).try_cast(field.dataType), field.dataType.simpleString()
        wrong = F.raise_error(F.concat(F.lit(f"not a {kind} in {field.name}: "), field.name)).cast(field.dataType)
        return F.when(F.col(field.name).isNull() | value.isNotNull(), value).otherwise(wrong).alias(field.name)

    return texts.select(*[typed(field) for field in columns])


def read_chunks(spark: SparkSession, folder: str, pattern: str,
                schema: StructType | str | None = None, required: bool = True) -> DataFrame | None:
    """All files of a dataset in ``folder`` whose names match ``pattern``, stacked.

    Headers are checked against the schema (``enforceSchema=False``) so files
    whose columns differ fail instead of being read by position. When nothing
    matches: FileNotFoundError if ``required``, else an empty frame of ``schema``
    (None without one). Any other failure is raised. Quoted values may hold line
    ends, so a file is read by one task.
    """
    reader = spark.read.options(**EXACT, enforceSchema=False, multiLine=True, pathGlobFilter=pattern)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        found = reader.csv(folder)
        if found.inputFiles():
            return found
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    if required:
        raise FileNotFoundError(f"no file in {folder} matches {pattern}")
    return None if schema is None else spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headered CSV dataset (one file per partition)."""
    df.write.mode("overwrite").options(**EXACT).csv(path)


def write_daily_chunks(df: DataFrame, path: str, by: str = "date", fmt: str = "parquet") -> None:
    """Write one chunk per distinct day: ``path/date=yyyy-MM-dd/``.

    Rows are clustered by day with a ``rebalance`` hint rather than a strict
    repartition: adaptive execution keeps few files per day and splits a day
    that holds a large share of the rows over several tasks. A null day is its
    own chunk.
    """
    (df.hint("rebalance", by).write.mode("overwrite").format(fmt).options(**(EXACT if fmt == "csv" else {}))
     .partitionBy(by).save(path))
