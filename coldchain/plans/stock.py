"""Jobs that decide about stock: waste by lot, replenishment, transfers and supplier orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldchain.operators import clean, stock
from coldchain.operators import inventory as inv
from coldchain.plans.context import context
from coldchain.plans.reference_sql import REORDERS_CTE, STAR_WITH, SALES_CTE, iso_date
from coldchain.plans.reports import SMOOTHED_DEMAND_FORECAST_SQL, CURRENT_STORE_STOCK_SQL
from coldchain.plans.star import StarInputs, product_reorders
from coldchain.sources.lake import write_and_read


def spoilage_by_lot(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each perishable lot when demand uses up the first to expire first."""
    ctx = context(spark, source_dir)
    return stock.spoilage_by_lot(clean.perishable_sales(ctx.sales()), ctx.inventory())


def store_replenishment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each store should order of each product."""
    inventory = context(spark, source_dir).inventory()
    return stock.store_replenishment(inv.latest_stock(inventory), inv.smoothed_demand_forecast(inventory))


def store_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units to move between stores before anything is ordered."""
    inventory = context(spark, source_dir).inventory()
    return stock.store_transfers(inv.latest_stock(inventory), inv.smoothed_demand_forecast(inventory))


def low_stock_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long stores stayed low on a product, over the whole inventory history."""
    return stock.low_stock_spells(context(spark, source_dir).inventory())


def product_history(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The product dimension with its history, stored as ``product_history``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, stock.product_history(clean.perishable_sales(ctx.sales())), ctx.path("product_history"))


def supplier_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines for the suppliers, from the reorder recommendations."""
    inputs = StarInputs(context(spark, source_dir))
    return stock.supplier_orders(product_reorders(inputs), inputs.sales)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds) stating what each job returns.

_STOCK = f"""
WITH stock AS ({CURRENT_STORE_STOCK_SQL}),
forecasts AS ({SMOOTHED_DEMAND_FORECAST_SQL})"""

STORE_REPLENISHMENT_SQL = _STOCK + """
SELECT store_id, product_id, as_of, inventory_level, forecast,
       CASE WHEN inventory_level IS NOT NULL AND forecast IS NOT NULL
            THEN greatest(ceil(forecast - 0.000001 - inventory_level), 0)::BIGINT END AS order_units
FROM stock LEFT JOIN forecasts USING (store_id, product_id)"""

# Every single unit of surplus and shortage gets its number.
STORE_TRANSFERS_SQL = _STOCK + """,
known AS (SELECT product_id, store_id, inventory_level AS level, greatest(forecast, 0) AS forecast
          FROM stock JOIN forecasts USING (store_id, product_id)
          WHERE inventory_level IS NOT NULL AND forecast IS NOT NULL),
spare AS (SELECT product_id, store_id, row_number() OVER (PARTITION BY product_id ORDER BY store_id, k) AS n
          FROM (SELECT *, unnest(range(greatest(floor(level + 0.000001 - forecast), 0)::BIGINT)) AS k FROM known)),
short AS (SELECT product_id, store_id, row_number() OVER (PARTITION BY product_id ORDER BY store_id, k) AS n
          FROM (SELECT *, unnest(range(greatest(ceil(forecast - 0.000001 - level), 0)::BIGINT)) AS k FROM known))
SELECT product_id, spare.store_id AS from_store, short.store_id AS to_store, count(*) AS units
FROM spare JOIN short USING (product_id, n) GROUP BY ALL"""

LOW_STOCK_SPELLS_SQL = f"""
WITH daily AS (
  SELECT store_id, product_id, {iso_date('date')} AS day, max(inventory_level) AS level FROM store_inventory
  WHERE {iso_date('date')} IS NOT NULL AND inventory_level IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER pair - row_number() OVER alike AS spell, lead(day) OVER pair AS next_day FROM daily
  WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY day),
         alike AS (PARTITION BY store_id, product_id, level < 50 ORDER BY day))
SELECT store_id, product_id, min(day) AS first_low, max(day) AS last_low, count(*) AS readings,
       min(level) AS lowest_level, arg_max_null(next_day, day) AS recovered_on
FROM placed WHERE level < 50 GROUP BY store_id, product_id, spell"""

PRODUCT_HISTORY_SQL = f"""
WITH {SALES_CTE},
states AS (
  SELECT product_id, date_received, product_name, category, unit_price FROM sales
  QUALIFY row_number() OVER (PARTITION BY product_id, date_received ORDER BY product_name NULLS LAST,
                             category NULLS LAST, unit_price NULLS LAST) = 1),
changes AS (
  SELECT * FROM states WINDOW days AS (PARTITION BY product_id ORDER BY date_received NULLS FIRST)
  QUALIFY row_number() OVER days = 1 OR product_name IS DISTINCT FROM lag(product_name) OVER days
       OR category IS DISTINCT FROM lag(category) OVER days OR unit_price IS DISTINCT FROM lag(unit_price) OVER days)
SELECT product_id, date_received AS valid_from, lead(date_received) OVER days - 1 AS valid_to,
       product_name, category, unit_price, lead(date_received) OVER days IS NULL AS is_current
FROM changes WINDOW days AS (PARTITION BY product_id ORDER BY date_received NULLS FIRST)"""

SUPPLIER_ORDERS_SQL = STAR_WITH.rstrip() + "," + REORDERS_CTE.format(source="fact") + r""",
latest AS (
  SELECT product_id, supplier_id, TRY_CAST(regexp_extract(unit_price, '^(\$|USD )?([0-9]+(\.[0-9]+)?)$', 2) AS DOUBLE) AS unit_price
  FROM sales QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY date_received DESC NULLS LAST, supplier_id NULLS LAST, sales.unit_price NULLS LAST) = 1)
SELECT supplier_id, product_id, recommended_reorder AS order_units, unit_price, recommended_reorder * unit_price AS line_value
FROM reorders LEFT JOIN latest USING (product_id) WHERE recommended_reorder > 0"""
