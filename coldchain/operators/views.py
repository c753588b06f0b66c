"""Dashboard tables: named fact rows, KPIs, reorders, alerts and chart series.

Each view names products with a left lookup into ``dim_products``; the
dimension is not unique by product, so a product with two names or prices
gives two rows, as the dashboard shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain import config


def with_product_names(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Left lookup of product attributes (one row per match, or one row with
    null name). The dimension is small next to the fact; Spark broadcasts it when
    its measured size allows and shuffles otherwise."""
    names = dim.select("product_id", "product_name")
    return df.join(names, "product_id", "left")


def inventory_view(fact: DataFrame, dim: DataFrame, levels=config.RISK_LEVELS) -> DataFrame:
    """Fact rows named by product, kept when their risk is in ``levels`` (an
    empty selection gives no rows)."""
    levels = list(levels)
    kept = fact.where(F.col("predicted_waste_risk").isin(levels)) if levels else fact.limit(0)
    return with_product_names(kept, dim).select(
        "product_name", "stock_quantity", "units_sold", "predicted_waste_risk")


def inventory_kpis(view: DataFrame) -> DataFrame:
    """Total stock (0 when none), mean units sold rounded half-to-even to 2
    places (null when none) and the number of High-risk rows."""
    return view.agg(
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.bround(F.avg("units_sold"), 2).alias("avg_units_sold"),
        F.count_if(F.col("predicted_waste_risk") == "High").alias("high_risk_rows"),
    )


def weighted_inventory_kpis(weighted: DataFrame, dim: DataFrame) -> DataFrame:
    """``inventory_kpis`` of the default view (all levels) without building it.

    A sales-weather row stands for ``inv_rows`` fact rows, and each fact row
    appears once per dimension row of its product (at least once), so every sum
    is weighted by ``inv_rows * names``.
    """
    names = dim.groupBy("product_id").agg(F.count(F.lit(1)).alias("_names"))
    w = weighted.join(names, "product_id", "left").withColumn(
        "_m", F.coalesce(F.col("_names"), F.lit(1)))
    rows = F.col("inv_rows") * F.col("_m")
    return w.agg(
        F.coalesce(F.sum(F.col("stock_quantity") * rows), F.lit(0)).cast("bigint").alias("total_stock"),
        F.bround(F.sum(F.col("inv_units_sum") * F.col("_m"))
                 / F.sum(F.col("inv_units_n") * F.col("_m")), 2).alias("avg_units_sold"),
        F.coalesce(F.sum(F.when(F.col("predicted_waste_risk") == "High", rows)), F.lit(0))
        .cast("bigint").alias("high_risk_rows"),
    )


def reorder_view(reorders: DataFrame, dim: DataFrame) -> DataFrame:
    return with_product_names(reorders, dim).select(
        "product_id", "product_name", "mean_stock", "recommended_reorder")


def alerts_view(alerts: DataFrame, dim: DataFrame) -> DataFrame:
    return with_product_names(alerts, dim).select(
        "product_name", "stock_quantity", "predicted_waste_risk")


def reorder_chart_data(reorder_rows: DataFrame, n: int = 10) -> DataFrame:
    """Two chart series for the first ``n`` reorder-view rows ordered by product id
    then name (nulls first): mean stock and recommended reorder.

    Not a top-k by value. ``orderBy().limit(n)`` runs as a per-partition top-n
    followed by a merge of at most ``n`` rows per partition.
    """
    first = reorder_rows.orderBy(F.col("product_id").asc_nulls_first(),
                                 F.col("product_name").asc_nulls_first()).limit(n)
    numbered = first.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("product_id").asc_nulls_first(),
                       F.col("product_name").asc_nulls_first())).cast("int"))
    return numbered.select(
        "position", "product_id", "product_name",
        F.inline(F.array(
            F.struct(F.lit("stock_quantity").alias("series"),
                     F.col("mean_stock").cast("double").alias("value")),
            F.struct(F.lit("recommended_reorder").alias("series"),
                     F.col("recommended_reorder").cast("double").alias("value")),
        )))
