"""Shared building blocks of the reference SQL kept beside each job.

Each job module defines, next to its jobs, a constant ``<JOB>_SQL``: standard
SQL over the raw feed tables (as views named after the feeds) that states what
the job returns. Tests run it in DuckDB and compare with the Spark job. These
are the common table expressions those statements share: cleaned sales,
inventory and weather, the fact and the product dimension.
"""

PERISHABLE_LIST = "('Fruits & Vegetables', 'Dairy', 'Seafood', 'Groceries')"

MDY_DATE = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)
ISO_DATE = (
    "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    "THEN TRY_CAST({c} AS DATE) END"
)


def mdy_date(c: str) -> str:
    return MDY_DATE.format(c=c)


def iso_date(c: str) -> str:
    return ISO_DATE.format(c=c)


SALES_CTE = f"""
sales AS (
  SELECT product_id, product_name, catagory AS category, supplier_id, stock_quantity,
         reorder_level, unit_price, {mdy_date('date_received')} AS date_received,
         expiration_date, warehouse_location, status
  FROM grocery_sales WHERE catagory IN {PERISHABLE_LIST})"""

INVENTORY_CTE = f"""
inventory AS (
  SELECT * REPLACE ({iso_date('date')} AS date)
  FROM store_inventory WHERE category IN {PERISHABLE_LIST})"""

WEATHER_CTE = f"""
weather_typed AS (
  SELECT {iso_date('date')} AS date,
         CASE WHEN isnan(meantemp) THEN NULL ELSE meantemp END AS meantemp,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         wind_speed, meanpressure, source_file,
         CASE source_file WHEN 'weather_train.csv' THEN 0 WHEN 'weather_test.csv' THEN 1 ELSE 2 END
           AS file_rank
  FROM weather_readings),
weather AS (
  SELECT date,
         last_value(meantemp IGNORE NULLS) OVER w AS meantemp,
         last_value(humidity IGNORE NULLS) OVER w AS humidity,
         wind_speed, meanpressure, source_file
  FROM weather_typed
  WINDOW w AS (ORDER BY file_rank, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

RISK = ("CASE WHEN {t} > 25 AND {h} > 80 THEN 'High' "
        "WHEN {t} > 20 AND {h} > 70 THEN 'Medium' ELSE 'Low' END")

FACT_CTE = f"""
fact AS (
  SELECT s.product_id, s.category, s.date_received, s.stock_quantity, i.units_sold,
         w.meantemp AS weather_temp, w.humidity AS weather_humidity,
         {RISK.format(t='w.meantemp', h='w.humidity')} AS predicted_waste_risk
  FROM sales s
  JOIN inventory i ON s.product_id = i.product_id
  LEFT JOIN weather w ON w.date = s.date_received),
dim_products AS (
  SELECT DISTINCT product_id, product_name, category, unit_price FROM sales)"""

STAR_WITH = "WITH " + ",".join([SALES_CTE, INVENTORY_CTE, WEATHER_CTE, FACT_CTE]) + "\n"

REORDERS_CTE = """
reorder_sums AS (
  SELECT product_id,
         sum(stock_quantity)::HUGEINT AS ss, count(stock_quantity)::HUGEINT AS ns,
         sum(units_sold)::HUGEINT AS su, count(units_sold)::HUGEINT AS nu,
         sum(weather_temp) AS st, count(weather_temp) AS nt
  FROM {source} WHERE product_id IS NOT NULL GROUP BY product_id),
reorders AS (
  SELECT product_id,
         CASE WHEN ns > 0 THEN ss / ns END::DOUBLE AS mean_stock,
         CASE WHEN nu > 0 THEN su / nu END::DOUBLE AS mean_units_sold,
         CASE WHEN nt > 0 THEN st / nt END::DOUBLE AS mean_temp,
         CASE WHEN ns = 0 OR nu = 0 THEN NULL
              WHEN su * ns - ss * nu > 0 THEN ((su * ns - ss * nu) + nu * ns - 1) // (nu * ns)
              ELSE 0 END::BIGINT AS recommended_reorder,
         CASE WHEN ns = 0 OR nu = 0 THEN 'no_data' WHEN nt = 0 THEN 'no_cost'
              WHEN st / nt < 0 THEN 'unbounded' ELSE 'optimal' END AS reorder_status
  FROM reorder_sums)"""


def tenure_bin_sql(col: str = "card_tenure", bins: int = 10) -> str:
    terms = " + ".join(
        f"CASE WHEN {col} > lo + {i} * ((hi - lo) / {bins}) THEN 1 ELSE 0 END" for i in range(1, bins))
    return f"CASE WHEN lo = hi THEN {(bins + 1) // 2} ELSE 1 + {terms} END"
