"""Reorder recommendations.

Per product, with mean stock S, mean units sold D and mean temperature T, the
daily run minimises ``T * q`` over whole ``q >= 0`` subject to ``q + S >= D``.
Products are independent, so for ``T >= 0`` the optimum is the least feasible
``q = max(0, ceil(D - S))``; no solver is needed and the whole job is one
aggregate. The status column says which case applied:

* ``no_data``   - S or D undefined; no constraint, reorder null.
* ``no_cost``   - T undefined (no weather); the least feasible q.
* ``unbounded`` - T < 0, the objective has no minimum; the least feasible q.
* ``optimal``   - otherwise (at T = 0 one of many optima).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.functions.numeric import exact_reorder_quantity
from coldchain.operators.star import fact_reorder_inputs

REORDER_COLUMNS = ("product_id", "mean_stock", "mean_units_sold", "mean_temp",
                   "recommended_reorder", "reorder_status")


def recommend_reorders_from_sums(sums: DataFrame) -> DataFrame:
    """Reorders from per-product sums and non-null counts (``sum_stock``,
    ``n_stock``, ``sum_units``, ``n_units``, ``sum_temp``, ``n_temp``)."""
    mean_stock = F.when(F.col("n_stock") > 0, F.col("sum_stock") / F.col("n_stock"))
    mean_units = F.when(F.col("n_units") > 0, F.col("sum_units") / F.col("n_units"))
    mean_temp = F.when(F.col("n_temp") > 0, F.col("sum_temp") / F.col("n_temp"))
    qty = exact_reorder_quantity("sum_stock", "n_stock", "sum_units", "n_units")
    df = sums.select(
        "product_id",
        mean_stock.cast("double").alias("mean_stock"),
        mean_units.cast("double").alias("mean_units_sold"),
        mean_temp.cast("double").alias("mean_temp"),
        qty.alias("recommended_reorder"),
    )
    status = (F.when(F.col("mean_stock").isNull() | F.col("mean_units_sold").isNull(), "no_data")
              .when(F.col("mean_temp").isNull(), "no_cost")
              .when(F.col("mean_temp") < 0, "unbounded")
              .otherwise("optimal"))
    return df.withColumn("reorder_status", status)


def recommend_reorders(fact: DataFrame) -> DataFrame:
    """Reorders over materialised fact rows (a stored or loaded fact)."""
    return recommend_reorders_from_sums(fact_reorder_inputs(fact))


def reorder_summary(reorders: DataFrame) -> DataFrame:
    """Rows, rows with a positive reorder, and total units to reorder."""
    return reorders.agg(
        F.count(F.lit(1)).alias("reorder_rows"),
        F.count_if(F.col("recommended_reorder") > 0).alias("reorders_positive"),
        F.coalesce(F.sum("recommended_reorder"), F.lit(0)).cast("bigint").alias("reorder_units"),
    )
