"""Numbers far outside the usual range of their column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldchain.operators.ordering import with_row_id

ROUNDING = 0.000001  # a value this near to a limit is within it


def numeric_values(table: DataFrame, columns: list[str], *more: Column) -> DataFrame:
    """One row per row and column: ``column_name``, ``value`` and ``more``; NaN becomes null."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
                       for c in columns])
    return table.select(*more, F.inline(values))


def usual_ranges(values: DataFrame, keys: list[str], width: float = 3.0) -> DataFrame:
    """Per ``keys``: ``value_count``, exact ``lower_quartile`` and ``upper_quartile``, and the
    limits ``lowest`` and ``highest``, ``width`` times the quartiles' distance beyond them.

    A quartile is the smallest value that at least one or three quarters of the values do
    not exceed. All values are numbered in one distributed sort, so no task holds a column.
    Keys without any value have no row.
    """
    numbered = with_row_id(values.where("value is not null"), [*keys, "value"])
    # Numbers of the first value and of both quartiles in each column.
    counted = numbered.groupBy(*keys).agg(F.min("row_id").alias("start"), F.count("*").alias("value_count"))
    places = F.broadcast(counted.selectExpr(*keys, "value_count", "start + (value_count + 3) div 4 - 1 as low",
                                            "start + (3 * value_count + 3) div 4 - 1 as high"))
    found = (numbered.join(places, keys).where("row_id in (low, high)").groupBy(*keys)
             .agg(F.max("value_count").alias("value_count"), F.min("value").alias("lower_quartile"),
                  F.max("value").alias("upper_quartile")))
    reach = width * (F.col("upper_quartile") - F.col("lower_quartile")) + ROUNDING
    return found.withColumns({"lowest": F.col("lower_quartile") - reach, "highest": F.col("upper_quartile") + reach})
