"""Data-quality gate on a fact table.

Two expectations, evaluated in one aggregate pass over the table:

* ``column_exists`` on ``product_id``.
* ``not_null`` on ``stock_quantity`` (NaN counts as missing).

A table with no rows passes both. The report has one row per expectation; the
verdict is true only when every row succeeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, DoubleType

REPORT_SCHEMA = ("expectation string, column_name string, row_count bigint, "
                 "unexpected_count bigint, success boolean")


class QualityCheckFailed(RuntimeError):
    """Raised when a gate fails and the caller asked for failure."""


def _missing(df: DataFrame, col: str):
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (FloatType, DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def report_from_counts(counts: DataFrame, has_id: bool = True,
                       id_col: str = "product_id", not_null_col: str = "stock_quantity") -> DataFrame:
    """The two-row report from a one-row frame of ``n`` (rows) and ``bad``
    (rows with the checked column missing)."""
    id_bad = F.lit(0 if has_id else 1).cast("bigint")
    return counts.select(F.inline(F.array(
        F.struct(F.lit("column_exists").alias("expectation"), F.lit(id_col).alias("column_name"),
                 F.col("n").cast("bigint").alias("row_count"), id_bad.alias("unexpected_count"),
                 F.lit(has_id).alias("success")),
        F.struct(F.lit("not_null").alias("expectation"), F.lit(not_null_col).alias("column_name"),
                 F.col("n").cast("bigint").alias("row_count"),
                 F.col("bad").cast("bigint").alias("unexpected_count"),
                 (F.col("bad") == 0).alias("success")),
    )))


def validate_fact(fact: DataFrame, id_col: str = "product_id",
                  not_null_col: str = "stock_quantity") -> DataFrame:
    """The quality report of ``fact`` (one aggregate pass, no collect)."""
    has_id = id_col in fact.columns
    has_stock = not_null_col in fact.columns
    rows = F.count(F.lit(1))
    unexpected = (F.count_if(_missing(fact, not_null_col)) if has_stock else rows)
    counts = fact.agg(rows.alias("n"), unexpected.alias("bad"))
    return report_from_counts(counts, has_id, id_col, not_null_col)


def verdict(report: DataFrame) -> bool:
    """True when every expectation of a (two-row) report succeeded."""
    row = report.agg(F.bool_and("success").alias("ok")).first()
    return bool(row["ok"]) if row["ok"] is not None else True


def enforce(report: DataFrame, raise_on_failure: bool = False) -> bool:
    ok = verdict(report)
    if raise_on_failure and not ok:
        raise QualityCheckFailed("data quality check failed")
    return ok
