"""Reports over the inventory history, the sales feed, weather and landed files.

Each job takes ``(spark, source_dir)`` and returns a DataFrame; only
``current_store_stock`` stores a table (a merged snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldchain.functions.dates import parse_mdy_date
from coldchain.operators import clean
from coldchain.operators import inventory as inv
from coldchain.operators.ordering import position_aligned_pairs, rank_aligned_fact, with_row_id
from coldchain.plans.context import context
from coldchain.plans.reference_sql import PERISHABLE_LIST, iso_date, mdy_date
from coldchain.sources.lake import merge_latest_by_key


def store_daily_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.store_daily_units(context(spark, source_dir).inventory())


def product_sell_through(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.product_sell_through(context(spark, source_dir).inventory())


def forecast_error_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.forecast_error_by_product(context(spark, source_dir).inventory())


def forecast_error_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error and bias per store, to find stores whose demand forecasts
    drift."""
    return inv.forecast_error_by_product(context(spark, source_dir).inventory(), by="store_id")


def late_inventory_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.late_inventory_rows(context(spark, source_dir).inventory())


def conflicting_inventory_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.conflicting_inventory_readings(context(spark, source_dir).inventory())


def current_store_stock(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Merge the latest reading per store and product into the
    ``current_store_stock`` snapshot: new keys are inserted, a key is updated
    only by a newer day. Returns the stored snapshot."""
    ctx = context(spark, source_dir, store)
    latest = inv.latest_stock(ctx.inventory())
    return merge_latest_by_key(spark, latest, ctx.path("current_store_stock"),
                               ["store_id", "product_id"], "as_of")


def top_inventory_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.top_inventory_products(context(spark, source_dir).inventory())


def sales_date_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.sales_date_quality(context(spark, source_dir).sales())


def weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.weather_gaps(context(spark, source_dir).weather())


def unmatched_inventory_products(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = context(spark, source_dir)
    return inv.unmatched_inventory_products(ctx.inventory(), ctx.sales())


def category_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = context(spark, source_dir)
    return inv.category_mismatch(ctx.inventory(), ctx.sales())


def approx_distinct_products_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.approx_distinct_products_per_store(context(spark, source_dir).inventory())


def units_sold_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.units_sold_quantiles_by_category(context(spark, source_dir).inventory())


def smoothed_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.smoothed_demand_forecast(context(spark, source_dir).inventory())


def weekly_category_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.weekly_category_units(context(spark, source_dir).inventory())


def drop_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.drop_arrival_lag(context(spark, source_dir).drops())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds) stating what each job returns.

_INV_DATE = iso_date("date")
_FILE_DAY = iso_date(r"regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.[A-Za-z]+$', 1)")

STORE_DAILY_UNITS_SQL = f"""
SELECT store_id, {_INV_DATE} AS date, count(*) AS readings,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       coalesce(sum(inventory_level), 0)::BIGINT AS inventory_level
FROM store_inventory GROUP BY ALL"""

PRODUCT_SELL_THROUGH_SQL = """
SELECT product_id, count(*) AS readings, sum(units_sold)::BIGINT AS units_sold,
       sum(inventory_level)::BIGINT AS inventory_level,
       CASE WHEN sum(inventory_level) <> 0 THEN sum(units_sold) / sum(inventory_level) END::DOUBLE
         AS sell_through
FROM store_inventory WHERE units_sold IS NOT NULL AND inventory_level IS NOT NULL
GROUP BY product_id"""

FORECAST_ERROR_SQL = """
SELECT product_id, count(*) AS readings, avg(abs(demand_forecast - units_sold)) AS mean_abs_error,
       avg(demand_forecast - units_sold) AS bias
FROM store_inventory WHERE units_sold IS NOT NULL AND demand_forecast IS NOT NULL
GROUP BY product_id"""

FORECAST_ERROR_BY_STORE_SQL = FORECAST_ERROR_SQL.replace("product_id", "store_id")

LATE_INVENTORY_ROWS_SQL = f"""
WITH t AS (SELECT file_name, {_INV_DATE} AS d, {_FILE_DAY} AS file_day FROM store_inventory)
SELECT file_name, any_value(file_day) AS file_day, count(*) AS rows,
       count(*) FILTER (WHERE d < file_day) AS late_rows,
       max(CASE WHEN d < file_day THEN date_diff('day', d, file_day) END)::INT AS max_days_late
FROM t GROUP BY file_name"""

CONFLICTING_READINGS_SQL = """
WITH per_row AS (SELECT *, count(*) AS copies FROM store_inventory GROUP BY ALL)
SELECT date, store_id, product_id, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM per_row GROUP BY date, store_id, product_id HAVING sum(copies) > 1"""

CURRENT_STORE_STOCK_SQL = f"""
WITH t AS (SELECT store_id, product_id, {_INV_DATE} AS d, inventory_level FROM store_inventory),
latest AS (SELECT store_id, product_id, max(d) AS as_of FROM t WHERE d IS NOT NULL GROUP BY ALL)
SELECT l.store_id, l.product_id, l.as_of, max(t.inventory_level) AS inventory_level,
       count(*) AS readings_on_day
FROM latest l JOIN t ON t.store_id = l.store_id AND t.product_id = l.product_id AND t.d = l.as_of
GROUP BY ALL"""

TOP_INVENTORY_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS rows FROM store_inventory GROUP BY product_id)
SELECT row_number() OVER (ORDER BY rows DESC, product_id)::INT AS rank, product_id, rows,
       rows / (SELECT count(*) FROM store_inventory) AS share
FROM c ORDER BY rows DESC, product_id LIMIT 10"""

SALES_DATE_QUALITY_SQL = f"""
SELECT catagory, count(*) AS rows, count(*) FILTER (WHERE date_received IS NULL) AS null_dates,
       count(*) FILTER (WHERE date_received IS NOT NULL AND {mdy_date('date_received')} IS NULL)
         AS bad_dates,
       count(*) FILTER (WHERE {mdy_date('date_received')} IS NOT NULL) AS parsed
FROM grocery_sales GROUP BY catagory"""

WEATHER_GAPS_SQL = f"""
WITH d AS (SELECT {_INV_DATE} AS day FROM weather_readings),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS missing_date
        FROM d)
SELECT missing_date FROM cal WHERE missing_date NOT IN (SELECT day FROM d WHERE day IS NOT NULL)"""

UNMATCHED_INVENTORY_PRODUCTS_SQL = """
SELECT product_id, count(*) AS readings, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM store_inventory
WHERE product_id NOT IN (SELECT product_id FROM grocery_sales WHERE product_id IS NOT NULL)
GROUP BY product_id"""

CATEGORY_MISMATCH_SQL = """
SELECT s.product_id, s.catagory AS sales_category, i.category AS store_category, count(*) AS pairs
FROM grocery_sales s JOIN store_inventory i ON s.product_id = i.product_id
WHERE s.catagory IS DISTINCT FROM i.category
GROUP BY ALL"""

WEEKLY_CATEGORY_UNITS_SQL = f"""
WITH t AS (SELECT category, store_id, units_sold, {_INV_DATE} AS d FROM store_inventory
           WHERE category IN {PERISHABLE_LIST})
SELECT category, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS readings,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, count(DISTINCT store_id) AS stores
FROM t WHERE d IS NOT NULL GROUP BY ALL"""

SMOOTHED_DEMAND_FORECAST_SQL = f"""
WITH RECURSIVE daily AS (
  SELECT store_id, product_id, {_INV_DATE} AS d, sum(units_sold) AS x
  FROM store_inventory WHERE units_sold IS NOT NULL AND {_INV_DATE} IS NOT NULL GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY d) AS t FROM daily),
smooth AS (
  SELECT store_id, product_id, t, d, x::DOUBLE AS level FROM numbered WHERE t = 1
  UNION ALL
  SELECT n.store_id, n.product_id, n.t, n.d, 0.3 * n.x + 0.7 * s.level
  FROM smooth s JOIN numbered n
    ON n.store_id = s.store_id AND n.product_id = s.product_id AND n.t = s.t + 1)
SELECT store_id, product_id, max(t)::BIGINT AS days, max(d) AS last_date,
       arg_max(level, t) AS forecast
FROM smooth GROUP BY store_id, product_id"""

DROP_ARRIVAL_LAG_SQL = f"""
SELECT file_name, {_FILE_DAY} AS file_day, count(*) AS deliveries, min(landed_at) AS first_landed_at,
       date_diff('microsecond', CAST({_FILE_DAY} AS TIMESTAMP), min(landed_at)) / 3.6e9 AS lag_hours
FROM inventory_drops GROUP BY file_name"""


def global_row_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inventory row numbered 1..N in one global order: date, then every
    other column in table order, ascending, nulls first."""
    inventory = context(spark, source_dir).inventory()
    return with_row_id(inventory, inventory.columns)


def rank_aligned_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fallback fact for feeds without usable product ids: perishable sales,
    inventory and filled weather paired by their rank on each table's first
    column."""
    ctx = context(spark, source_dir)
    return rank_aligned_fact(clean.perishable_sales(ctx.sales()),
                             clean.perishable_inventory(ctx.inventory()),
                             clean.clean_weather(ctx.weather()))


def position_aligned_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales and inventory row, paired by ``position`` because product ids can't be
    matched: sales by receipt date, inventory by chunk file, then by all columns. Cut to
    the shorter side; all columns stay as they are."""
    ctx = context(spark, source_dir)
    sales, inventory = ctx.sales(), ctx.inventory()
    dated = sales.withColumn("_received", parse_mdy_date("date_received"))
    return position_aligned_pairs(dated, inventory, ["_received", *sales.columns], ["file_name", *inventory.columns],
                                  prefix="inventory_").drop("_received")


_INVENTORY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "date", "store_id", "product_id", "category", "region", "inventory_level", "units_sold",
    "units_ordered", "demand_forecast", "price", "discount", "weather_condition",
    "holiday_promotion", "competitor_pricing", "seasonality", "file_name"))

GLOBAL_ROW_NUMBERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_INVENTORY_ORDER}) AS row_id, * FROM store_inventory"""


_SALES_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    mdy_date("date_received"), "product_id", "product_name", "catagory", "supplier_id", "stock_quantity", "reorder_level",
    "unit_price", "date_received", "expiration_date", "warehouse_location", "status"))

POSITION_ALIGNED_SQL = f"""
WITH s AS (SELECT row_number() OVER (ORDER BY {_SALES_ORDER}) AS position, * FROM grocery_sales),
i AS (SELECT row_number() OVER (ORDER BY file_name, {_INVENTORY_ORDER}) AS position,
             * RENAME (product_id AS inventory_product_id) FROM store_inventory)
SELECT * FROM s JOIN i USING (position)"""
