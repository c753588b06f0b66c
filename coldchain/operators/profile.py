"""A profile of a table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column (``column_name``): ``rows``, ``missing_rows`` and exactly counted ``distinct_values``.

    Null, NaN and empty text are missing. All columns are turned into (column, value) pairs and
    counted per pair first, then per column, so a value that fills a column is one row after
    the first count. Tables without rows are profiled as well.
    """
    def value(field):
        column = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            column = F.nullif(column + F.lit(0.0), F.lit(float("nan")))  # -0.0 equals 0.0
        return F.nullif(column.cast("string"), F.lit(""))

    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), value(field).alias("value")) for field in df.schema])), F.lit(1).alias("n"))
    every = df.sparkSession.createDataFrame([(name, None, 0) for name in df.columns], "column_name string, value string, n int")
    counted = pairs.unionByName(every).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing_rows"),
        F.count("value").alias("distinct_values"))
