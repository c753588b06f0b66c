"""The star schema: fact_inventory, dim_products, dim_dates and unit totals.

A fact row pairs one perishable sales row with one perishable inventory row of
the same product (product is the only join key, so the join fans out), left
joined to every weather row dated on the sales receipt day, and labelled with a
spoilage risk.

Because the weather condition only involves sales columns, the fact is built as
``(sales LEFT JOIN weather) JOIN inventory``, which equals the textbook order
and lets filters on stock or risk (alerts) run before the large join.

Aggregates over the fact never need the fan-out itself. Every fact row of a
sales-weather row ``sw`` of product ``p`` repeats ``sw`` once per inventory row
of ``p``, so a sum over the fact is a sum over sales-weather rows weighted by a
per-product inventory aggregate (``inventory_by_product``). ``weighted_fact``
joins the two small tables; no fact row is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain import config
from coldchain.functions.risk import stock_risk, waste_risk
from coldchain.operators.skew import salted_join

FACT_COLUMNS = ("product_id", "category", "date_received", "stock_quantity", "units_sold",
                "weather_temp", "weather_humidity", "predicted_waste_risk")


def sales_with_weather(sales: DataFrame, weather: DataFrame | None,
                       on: str = "date_received") -> DataFrame:
    """Perishable sales rows left-joined to every weather row whose date equals
    ``on``; an unmatched or null date gives null weather and a date present in
    two weather files gives two rows. Adds ``predicted_waste_risk``.

    Weather is daily climate data of bounded size; Spark plans the join as a
    broadcast only when the table's measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
    otherwise.
    """
    s = sales.select("product_id", "category", "date_received", "stock_quantity")
    if weather is None or "date" not in weather.columns:
        return s.withColumn("predicted_waste_risk", stock_risk("stock_quantity"))
    w = weather.select(F.col("date").alias("_w_date"),
                       F.col("meantemp").alias("weather_temp"),
                       F.col("humidity").alias("weather_humidity"))
    joined = s.join(w, s[on] == w["_w_date"], "left").drop("_w_date")
    return joined.withColumn("predicted_waste_risk", waste_risk("weather_temp", "weather_humidity"))


def inventory_units(inventory: DataFrame) -> DataFrame:
    """The two inventory columns the fact needs."""
    return inventory.select("product_id", "units_sold")


def fact_inventory(sales_weather: DataFrame, inventory: DataFrame,
                   max_hot_keys: int = 1000, also: tuple = ()) -> DataFrame:
    """One fact row per (sales-weather row, inventory row) of equal product_id.

    The inventory side is the large one; its hot products are salted
    (``salted_join``). Columns of the receipts named in ``also`` are kept."""
    inv = inventory_units(inventory)
    joined = salted_join(inv, sales_weather, "product_id", "inner", max_hot_keys)
    cols = [c for c in (*FACT_COLUMNS, *also) if c in joined.columns]
    return joined.select(*cols)


def stock_only_fact(sales: DataFrame, inventory: DataFrame, max_hot_keys: int = 1000) -> DataFrame:
    """The fact without weather: risk from stock alone (stock < 5 is High)."""
    sw = sales_with_weather(sales, None)
    inv = inventory_units(inventory)
    joined = salted_join(inv, sw, "product_id", "inner", max_hot_keys)
    return joined.select("product_id", "category", "date_received", "stock_quantity",
                         "units_sold", "predicted_waste_risk")


def low_stock_alerts(fact: DataFrame, below: int = config.LOW_STOCK_BELOW) -> DataFrame:
    """Fact rows with stock under ``below`` and High risk; null stock excluded,
    repeated rows kept."""
    return fact.where((F.col("stock_quantity") < below) & (F.col("predicted_waste_risk") == "High"))


def alert_rows(sales_weather: DataFrame, inventory: DataFrame,
               below: int = config.LOW_STOCK_BELOW, max_hot_keys: int = 1000) -> DataFrame:
    """Alerts computed without building the whole fact: the alert condition only
    involves sales and weather columns, so it filters the sales side first and
    only matching receipts meet the inventory."""
    return fact_inventory(low_stock_alerts(sales_weather, below), inventory, max_hot_keys)


def dim_products(sales: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, unit_price) of perishable
    sales, taken before any join. Not unique by product."""
    cols = [c for c in ("product_id", "product_name", "category", "unit_price") if c in sales.columns]
    return sales.select(*cols).distinct()


def dim_dates(fact: DataFrame) -> DataFrame:
    """Distinct receipt dates of the fact, named ``date``; a null date is kept."""
    return fact.select(F.col("date_received").alias("date")).distinct()


def product_unit_totals(fact: DataFrame) -> DataFrame:
    """Sum of units sold per product over fact rows (null when all are null)."""
    return fact.groupBy("product_id").agg(F.sum("units_sold").alias("total_units_sold"))


# ---------------------------------------------------------------------------
# Aggregates over the fact without the fan-out.

def inventory_by_product(inventory: DataFrame) -> DataFrame:
    """Per product: inventory rows, sum and count of non-null units sold."""
    return inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("inv_rows"),
        F.sum("units_sold").alias("inv_units_sum"),
        F.count("units_sold").alias("inv_units_n"),
    )


def weighted_fact(sales_weather: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sales-weather rows that have at least one inventory row, each carrying the
    product's inventory aggregate. A row stands for ``inv_rows`` fact rows whose
    units sold sum to ``inv_units_sum`` (``inv_units_n`` of them non-null).

    Both inputs of the join are one row per product or per receipt, so the hot
    product costs one row here instead of one per inventory reading.
    """
    return sales_weather.join(inventory_by_product(inventory), "product_id", "inner")


def weighted_dim_dates(weighted: DataFrame) -> DataFrame:
    return dim_dates(weighted)


def weighted_unit_totals(weighted: DataFrame) -> DataFrame:
    """``product_unit_totals`` from the weighted fact."""
    return weighted.groupBy("product_id").agg(
        F.when(F.sum("inv_units_n") > 0, F.sum("inv_units_sum")).cast("bigint").alias("total_units_sold"))


def weighted_reorder_inputs(weighted: DataFrame) -> DataFrame:
    """Per product: sums and non-null counts of stock, units sold and temperature
    over fact rows, as ``recommend_reorders_from_sums`` expects."""
    w = F.col("inv_rows")
    return weighted.groupBy("product_id").agg(
        F.sum(F.col("stock_quantity") * w).alias("sum_stock"),
        F.sum(F.when(F.col("stock_quantity").isNotNull(), w).otherwise(0)).alias("n_stock"),
        F.sum("inv_units_sum").alias("sum_units"),
        F.sum("inv_units_n").alias("n_units"),
        F.sum(F.col("weather_temp") * w).alias("sum_temp"),
        F.sum(F.when(F.col("weather_temp").isNotNull(), w).otherwise(0)).alias("n_temp"),
    )


def fact_reorder_inputs(fact: DataFrame) -> DataFrame:
    """The same sums and counts over materialised fact rows (a stored fact or
    loaded records); null product ids are dropped."""
    return fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("stock_quantity").alias("sum_stock"),
        F.count("stock_quantity").alias("n_stock"),
        F.sum("units_sold").alias("sum_units"),
        F.count("units_sold").alias("n_units"),
        F.sum("weather_temp").alias("sum_temp"),
        F.count("weather_temp").alias("n_temp"),
    )
