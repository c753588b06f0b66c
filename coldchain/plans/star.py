"""Star-schema jobs: the fact, its dimensions, and everything derived from it.

Row-level outputs (the fact, alerts, dashboard rows) join receipts to inventory
with hot products salted. Aggregates over the fact (reorders, risk summaries,
unit totals, KPIs, the quality gate) use the weighted form of the fact and never
materialise the fan-out (see ``coldchain.operators.star``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain import config
from coldchain.functions.text import blank_nulls
from coldchain.operators import clean, quality, reorder, star, views
from coldchain.plans.context import JobContext, context
from coldchain.plans.reference_sql import REORDERS_CTE, STAR_WITH
from coldchain.sources.files import write_csv
from coldchain.sources.lake import replace_table, write_and_read
from coldchain.sources.tables import read_table, read_table_if_present


class StarInputs:
    """The cleaned inputs of the star schema, built lazily from the feeds."""

    def __init__(self, ctx: JobContext, with_weather: bool = True):
        self.ctx = ctx
        self.sales = clean.perishable_sales(ctx.sales())
        self.inventory = clean.perishable_inventory(ctx.inventory())
        self.weather = clean.clean_weather(ctx.weather()) if with_weather else None
        self.sales_weather = star.sales_with_weather(self.sales, self.weather)

    def fact(self) -> DataFrame:
        return star.fact_inventory(self.sales_weather, self.inventory)

    def weighted(self) -> DataFrame:
        return star.weighted_fact(self.sales_weather, self.inventory)

    def dim_products(self) -> DataFrame:
        return star.dim_products(self.sales)

    def alerts(self) -> DataFrame:
        return star.alert_rows(self.sales_weather, self.inventory)


def build_star_schema(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Build and store the fact (``fact_inventory``), ``dim_products``,
    ``dim_dates`` and per-product unit totals (``product_unit_totals``), each
    replacing the previous table. Returns the stored fact.

    The dimensions of the fact are read back from the stored fact rather than
    recomputed from the feeds.
    """
    ctx = context(spark, source_dir, store)
    inputs = StarInputs(ctx)
    fact = write_and_read(spark, inputs.fact(), ctx.path("fact_inventory"))
    write_and_read(spark, inputs.dim_products(), ctx.path("dim_products"))
    write_and_read(spark, star.dim_dates(fact), ctx.path("dim_dates"))
    write_and_read(spark, star.product_unit_totals(fact), ctx.path("product_unit_totals"))
    return fact


def stock_only_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact without weather, labelled by the stock-only risk rule."""
    inputs = StarInputs(context(spark, source_dir), with_weather=False)
    return star.stock_only_fact(inputs.sales, inputs.inventory)


def dim_products(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Distinct product attributes of perishable sales, stored as ``dim_products``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, StarInputs(ctx).dim_products(), ctx.path("dim_products"))


def dim_dates(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Distinct receipt dates of the fact, stored as ``dim_dates``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, star.weighted_dim_dates(StarInputs(ctx).weighted()),
                          ctx.path("dim_dates"))


def product_unit_totals(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Units sold per product over the fact (the run's ``optimized`` section)."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, star.weighted_unit_totals(StarInputs(ctx).weighted()),
                          ctx.path("product_unit_totals"))


def recommend_reorders(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Per-product reorder recommendations over the fact, stored as
    ``optimized_reorders`` (replacing the previous run's rows)."""
    ctx = context(spark, source_dir, store)
    sums = star.weighted_reorder_inputs(StarInputs(ctx).weighted())
    return write_and_read(spark, reorder.recommend_reorders_from_sums(sums),
                          ctx.path("optimized_reorders"))


def refresh_alerts(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Fact rows with stock under 50 and High risk; the ``alerts`` table is
    cleared and rewritten (an empty result leaves an empty table)."""
    ctx = context(spark, source_dir, store)
    path = ctx.path("alerts")
    replace_table(StarInputs(ctx).alerts(), path)
    return read_table(spark, path)


def validate_fact(spark: SparkSession, source_dir: str, store: str | None = None,
                  raise_on_failure: bool = False) -> DataFrame:
    """Quality report of the stored fact (``fact_inventory``, built first if there is
    none), stored as ``quality_report``. With ``raise_on_failure`` a failed gate raises
    ``QualityCheckFailed``."""
    ctx = context(spark, source_dir, store)
    fact = read_table_if_present(spark, ctx.path("fact_inventory"))
    if fact is None:
        fact = build_star_schema(spark, source_dir, store)
    report = write_and_read(spark, quality.validate_fact(fact), ctx.path("quality_report"))
    quality.enforce(report, raise_on_failure)
    return report


def reorder_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reorder units and their cost (units weighted by mean temperature) per sales
    category, over products with an optimal reorder; others are counted as uncosted.
    A product of several categories belongs to the first by code point."""
    inputs = StarInputs(context(spark, source_dir))
    categories = inputs.weighted().groupBy("product_id").agg(F.min("category").alias("category"))
    optimal = F.col("reorder_status") == "optimal"
    cost = F.when(optimal, F.col("recommended_reorder") * F.col("mean_temp"))
    return product_reorders(inputs).join(categories, "product_id").groupBy("category").agg(
        F.count("*").alias("products"),
        F.coalesce(F.sum("recommended_reorder"), F.lit(0)).cast("bigint").alias("reorder_units"),
        F.coalesce(F.sum(cost), F.lit(0.0)).cast("double").alias("reorder_cost"),
        F.count_if(~optimal).alias("uncosted_products"))


def category_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales category: fact rows by risk level, alert rows and products."""
    w = StarInputs(context(spark, source_dir)).weighted()
    n = F.col("inv_rows")
    risk = F.col("predicted_waste_risk")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return w.groupBy("category").agg(
        F.sum(n).cast("bigint").alias("fact_rows"),
        rows_where(risk == "High").alias("high_rows"),
        rows_where(risk == "Medium").alias("medium_rows"),
        rows_where(risk == "Low").alias("low_rows"),
        rows_where((risk == "High") & (F.col("stock_quantity") < config.LOW_STOCK_BELOW)).alias("alert_rows"),
        F.count_distinct("product_id").alias("products"),
    )


def risk_mix_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, units sold and low-stock rows per receipt date and risk."""
    w = StarInputs(context(spark, source_dir)).weighted()
    n = F.col("inv_rows")
    return w.groupBy("date_received", "predicted_waste_risk").agg(
        F.sum(n).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("inv_units_sum"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(F.col("stock_quantity") < config.LOW_STOCK_BELOW, n)), F.lit(0))
        .cast("bigint").alias("low_stock_rows"),
    )


def products_without_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact products none of whose rows has a temperature."""
    w = StarInputs(context(spark, source_dir)).weighted()
    n = F.col("inv_rows")
    agg = w.groupBy("product_id").agg(
        F.sum(n).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("date_received").isNull(), n)), F.lit(0)).cast("bigint")
        .alias("null_date_rows"),
        F.count("weather_temp").alias("_with_temp"))
    return agg.where(F.col("_with_temp") == 0).drop("_with_temp")


def inventory_dashboard_view(spark: SparkSession, source_dir: str,
                             levels=config.RISK_LEVELS) -> DataFrame:
    """Fact rows named by product and kept when their risk is in ``levels``."""
    inputs = StarInputs(context(spark, source_dir))
    levels = list(levels)
    sw = inputs.sales_weather.where(F.col("predicted_waste_risk").isin(levels)) if levels \
        else inputs.sales_weather.limit(0)
    # Receipts get their names before each meets all inventory rows of its product.
    named = views.with_product_names(sw, inputs.dim_products())
    return star.fact_inventory(named, inputs.inventory, also=("product_name",)).select(
        "product_name", "stock_quantity", "units_sold", "predicted_waste_risk")


def inventory_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the default dashboard view, from the weighted fact."""
    inputs = StarInputs(context(spark, source_dir))
    return views.weighted_inventory_kpis(inputs.weighted(), inputs.dim_products())


def product_reorders(inputs: StarInputs) -> DataFrame:
    return reorder.recommend_reorders_from_sums(star.weighted_reorder_inputs(inputs.weighted()))


def reorder_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reorder recommendations with product names."""
    inputs = StarInputs(context(spark, source_dir))
    return views.reorder_view(product_reorders(inputs), inputs.dim_products())


def reorder_chart_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean stock and recommended reorder of the first ten named reorder rows."""
    inputs = StarInputs(context(spark, source_dir))
    return views.reorder_chart_data(views.reorder_view(product_reorders(inputs), inputs.dim_products()))


def alerts_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts named by product."""
    inputs = StarInputs(context(spark, source_dir))
    named = views.with_product_names(star.low_stock_alerts(inputs.sales_weather), inputs.dim_products())
    return star.fact_inventory(named, inputs.inventory, also=("product_name",)).select(
        "product_name", "stock_quantity", "predicted_waste_risk")


def blank_null_fact_export(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The fact exported as headered CSV text with missing values written as
    empty strings (``fact_export_csv``). Returns the exported text rows."""
    ctx = context(spark, source_dir, store)
    fact = StarInputs(ctx).fact()
    path = ctx.path("fact_export_csv")
    text = blank_nulls(fact.withColumn("date_received", F.date_format("date_received", "yyyy-MM-dd")))
    write_csv(text, path)
    # Read back as text: an empty field stays an empty string.
    schema = ", ".join(f"`{c}` string" for c in text.columns)
    return (spark.read.option("header", True).option("nullValue", "\u0000")
            .option("emptyValue", "").schema(schema).csv(path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds) stating what each job returns.


FACT_INVENTORY_SQL = STAR_WITH + "SELECT * FROM fact"

STOCK_ONLY_FACT_SQL = STAR_WITH + """
SELECT s.product_id, s.category, s.date_received, s.stock_quantity, i.units_sold,
       CASE WHEN s.stock_quantity < 5 THEN 'High' ELSE 'Low' END AS predicted_waste_risk
FROM sales s JOIN inventory i ON s.product_id = i.product_id"""

DIM_PRODUCTS_SQL = STAR_WITH + "SELECT * FROM dim_products"

DIM_DATES_SQL = STAR_WITH + "SELECT DISTINCT date_received AS date FROM fact"

PRODUCT_UNIT_TOTALS_SQL = STAR_WITH + """
SELECT product_id, sum(units_sold)::BIGINT AS total_units_sold FROM fact GROUP BY product_id"""

RECOMMENDED_REORDERS_SQL = (STAR_WITH.rstrip() + "," + REORDERS_CTE.format(source="fact")
                            + "\nSELECT * FROM reorders")

ALERTS_SQL = STAR_WITH + """
SELECT * FROM fact WHERE stock_quantity < 50 AND predicted_waste_risk = 'High'"""

FACT_QUALITY_REPORT_SQL = STAR_WITH + """
SELECT 'column_exists' AS expectation, 'product_id' AS column_name, count(*) AS row_count,
       0::BIGINT AS unexpected_count, true AS success FROM fact
UNION ALL
SELECT 'not_null', 'stock_quantity', count(*), count(*) FILTER (WHERE stock_quantity IS NULL),
       count(*) FILTER (WHERE stock_quantity IS NULL) = 0 FROM fact"""

CATEGORY_RISK_SUMMARY_SQL = STAR_WITH + """
SELECT category, count(*) AS fact_rows,
       count(*) FILTER (WHERE predicted_waste_risk = 'High') AS high_rows,
       count(*) FILTER (WHERE predicted_waste_risk = 'Medium') AS medium_rows,
       count(*) FILTER (WHERE predicted_waste_risk = 'Low') AS low_rows,
       count(*) FILTER (WHERE predicted_waste_risk = 'High' AND stock_quantity < 50) AS alert_rows,
       count(DISTINCT product_id) AS products
FROM fact GROUP BY category"""

RISK_MIX_BY_DAY_SQL = STAR_WITH + """
SELECT date_received, predicted_waste_risk, count(*) AS fact_rows,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       count(*) FILTER (WHERE stock_quantity < 50) AS low_stock_rows
FROM fact GROUP BY date_received, predicted_waste_risk"""

PRODUCTS_WITHOUT_WEATHER_SQL = STAR_WITH + """
SELECT product_id, count(*) AS fact_rows,
       count(*) FILTER (WHERE date_received IS NULL) AS null_date_rows
FROM fact GROUP BY product_id HAVING count(weather_temp) = 0"""

INVENTORY_DASHBOARD_VIEW_SQL = STAR_WITH + """
SELECT d.product_name, f.stock_quantity, f.units_sold, f.predicted_waste_risk
FROM fact f LEFT JOIN dim_products d ON f.product_id = d.product_id"""

INVENTORY_KPIS_SQL = STAR_WITH + """
SELECT coalesce(sum(f.stock_quantity), 0)::BIGINT AS total_stock,
       round_even(avg(f.units_sold), 2) AS avg_units_sold,
       count(*) FILTER (WHERE f.predicted_waste_risk = 'High') AS high_risk_rows
FROM fact f LEFT JOIN dim_products d ON f.product_id = d.product_id"""

REORDER_VIEW_SQL = (STAR_WITH.rstrip() + "," + REORDERS_CTE.format(source="fact") + """
SELECT r.product_id, d.product_name, r.mean_stock, r.recommended_reorder
FROM reorders r LEFT JOIN dim_products d ON r.product_id = d.product_id""")

REORDER_CHART_DATA_SQL = (STAR_WITH.rstrip() + "," + REORDERS_CTE.format(source="fact") + """,
named AS (
  SELECT r.product_id, d.product_name, r.mean_stock, r.recommended_reorder
  FROM reorders r LEFT JOIN dim_products d ON r.product_id = d.product_id
  ORDER BY r.product_id NULLS FIRST, d.product_name NULLS FIRST LIMIT 10),
numbered AS (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST)::INT AS position, *
  FROM named)
SELECT position, product_id, product_name, 'stock_quantity' AS series, mean_stock AS value FROM numbered
UNION ALL
SELECT position, product_id, product_name, 'recommended_reorder', recommended_reorder::DOUBLE FROM numbered""")

ALERTS_VIEW_SQL = STAR_WITH + """
SELECT d.product_name, f.stock_quantity, f.predicted_waste_risk
FROM fact f LEFT JOIN dim_products d ON f.product_id = d.product_id
WHERE f.stock_quantity < 50 AND f.predicted_waste_risk = 'High'"""
