"""Whole runs: the daily insights over a stored fact, the nightly refresh, the
short ingestion run, and the command-line export of a result bundle.

Stages run in order in one application; a failing stage raises and stops the
run. Every table is overwritten (or merged by key), so rerunning a run on the
same input leaves the same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain import config
from coldchain.operators import quality, reorder, star
from coldchain.plans import feeds
from coldchain.plans.context import context
from coldchain.plans.reference_sql import REORDERS_CTE, STAR_WITH, tenure_bin_sql
from coldchain.plans.star import StarInputs, build_star_schema
from coldchain.sources import bundles as bundle_io
from coldchain.sources.lake import append_table, overwrite_counting, overwrite_table, replace_table
from coldchain.sources.tables import read_table, read_table_if_present
from coldchain.streaming import jobs as streams

STORED_TABLES = ("fact_inventory", "dim_products", "dim_dates", "optimized_reorders", "alerts",
                 "quality_report", "inventory_events", "promotions_weekly")


def insights_over_fact(spark: SparkSession, fact: DataFrame, store: str,
                       raise_on_failure: bool = False) -> DataFrame:
    """Recompute reorders (``optimized_reorders``), replace ``alerts`` and store
    the quality report (``quality_report``) from one stored fact. Returns one
    row of sizes and the quality verdict."""
    root = store.rstrip("/")
    overwrite_table(reorder.recommend_reorders(fact), f"{root}/optimized_reorders")
    reorders = read_table(spark, f"{root}/optimized_reorders")
    replace_table(star.low_stock_alerts(fact), f"{root}/alerts")
    alert_rows = read_table(spark, f"{root}/alerts").count()
    overwrite_table(quality.validate_fact(fact), f"{root}/quality_report")
    passed = quality.enforce(read_table(spark, f"{root}/quality_report"), raise_on_failure)
    summary = reorder.reorder_summary(reorders)
    return summary.select(
        "reorder_rows", "reorders_positive", "reorder_units",
        F.lit(alert_rows).cast("bigint").alias("alert_rows"),
        F.lit(passed).alias("quality_passed"))


def daily_insights(spark: SparkSession, source_dir: str, store: str | None = None,
                   raise_on_failure: bool = False) -> DataFrame:
    """Build and store the fact, then run reorders, alerts and the quality gate
    over the stored fact."""
    ctx = context(spark, source_dir, store)
    fact = build_star_schema(spark, source_dir, ctx.store)
    return insights_over_fact(spark, fact, ctx.store, raise_on_failure)


def _row_count(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    df = read_table_if_present(spark, path, fmt)
    return 0 if df is None else df.count()


def nightly_refresh(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Publish the raw feeds, ingest new chunk files as events, clean the feeds,
    build the star schema and run the daily insights. Returns the row count of
    each stored output after the run."""
    ctx = context(spark, source_dir, store)
    feeds.publish_raw_tables(spark, source_dir, ctx.store)
    streams.stream_inventory_drops(spark, source_dir, ctx.store)
    feeds.preprocess_feeds(spark, source_dir, ctx.store)
    daily_insights(spark, source_dir, ctx.store)
    paths = {name: ctx.path(name) for name in STORED_TABLES}
    paths["inventory_events"] = ctx.path("stream/inventory_events")
    rows = [(name, _row_count(spark, path, "json" if name == "inventory_events" else "parquet"))
            for name, path in paths.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def ingest_and_reorder(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Publish the raw feeds, send chunk-file events, then recompute reorders from
    whatever fact is stored (none stored gives no reorders). Returns one row per
    step with the rows it produced."""
    ctx = context(spark, source_dir, store)
    published = feeds.publish_raw_tables(spark, source_dir, ctx.store)
    events = streams.stream_inventory_drops(spark, source_dir, ctx.store)
    fact = read_table_if_present(spark, ctx.path("fact_inventory"))
    if fact is None:
        fact = spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(star.FACT_COLUMNS, (
                "string", "string", "date", "bigint", "bigint", "double", "double", "string"))))
    reorder_rows = overwrite_counting(reorder.recommend_reorders(fact), ctx.path("optimized_reorders"))
    published_rows = published.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    return spark.createDataFrame(
        [("publish_raw_tables", int(published_rows)), ("stream_inventory_drops", events.count()),
         ("recommend_reorders", reorder_rows)],
        "step string, row_count bigint")


def export_result_bundle(spark: SparkSession, source_dir: str, store: str | None = None,
                         append_fact_to: str | None = None) -> DataFrame:
    """Build the star schema and export it as one result bundle
    (``result_bundle/<section>`` JSON records plus a status). When sales,
    inventory and weather are all absent the bundle has status ``fallback`` and
    empty sections. With ``append_fact_to`` the fact is also appended to that
    store. Returns the status and the records per section."""
    ctx = context(spark, source_dir, store)
    try:
        spark.read.format("binaryFile").load(source_dir)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input folder not found: {source_dir}") from exc
    present = [ctx.feed_if_present(n) is not None for n in (config.SALES, config.INVENTORY, config.WEATHER)]
    out = ctx.path("result_bundle")
    if not any(present):
        return bundle_io.write_bundle(spark, {}, out, "fallback")
    inputs = StarInputs(ctx)
    fact = inputs.fact()
    sections = {
        "fact": fact.select(
            F.col("product_id").alias("Product_ID"), F.col("date_received").alias("Date_Received"),
            F.col("stock_quantity").alias("Stock_Quantity"), F.col("units_sold").alias("Units_Sold"),
            F.col("weather_temp").alias("Weather_Temp"), F.col("weather_humidity").alias("Weather_Humidity"),
            "predicted_waste_risk"),
        "dim_products": inputs.dim_products().select(
            F.col("product_id").alias("Product_ID"), F.col("product_name").alias("Product_Name"),
            F.col("category").alias("Category"), F.col("unit_price").alias("Unit_Price")),
        "dim_dates": star.weighted_dim_dates(inputs.weighted()).select(F.col("date").alias("Date")),
        "optimized": star.weighted_unit_totals(inputs.weighted()).select(
            F.col("product_id").alias("Product_ID"), F.col("total_units_sold").alias("Total_Units_Sold")),
    }
    result = bundle_io.write_bundle(spark, sections, out, "ok")
    if append_fact_to:
        append_table(fact, append_fact_to)
    return result


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds) stating what each job returns.

DAILY_INSIGHTS_SQL = (STAR_WITH.rstrip() + "," + REORDERS_CTE.format(source="fact") + """
SELECT (SELECT count(*) FROM reorders) AS reorder_rows,
       (SELECT count(*) FROM reorders WHERE recommended_reorder > 0) AS reorders_positive,
       (SELECT coalesce(sum(recommended_reorder), 0)::BIGINT FROM reorders) AS reorder_units,
       (SELECT count(*) FROM fact WHERE stock_quantity < 50 AND predicted_waste_risk = 'High') AS alert_rows,
       (SELECT count(*) FILTER (WHERE stock_quantity IS NULL) = 0 FROM fact) AS quality_passed""")

EXPORTED_BUNDLE_SQL = STAR_WITH + """
SELECT 'ok' AS status, (SELECT count(*) FROM fact) AS fact_records,
       (SELECT count(*) FROM dim_products) AS dim_product_records,
       (SELECT count(DISTINCT date_received) + max(CASE WHEN date_received IS NULL THEN 1 ELSE 0 END)
        FROM fact) AS dim_date_records,
       (SELECT count(DISTINCT product_id) FROM fact) AS optimized_records"""

NIGHTLY_REFRESH_SQL = (STAR_WITH.rstrip() + "," + REORDERS_CTE.format(source="fact") + f""",
promo AS (SELECT * FROM card_promotions WHERE card_tenure IS NOT NULL),
r AS (SELECT min(card_tenure) AS lo, max(card_tenure) AS hi FROM promo),
binned AS (SELECT ({tenure_bin_sql()}) AS synthetic_week FROM promo, r)
SELECT 'fact_inventory' AS table_name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'dim_dates', (SELECT count(DISTINCT date_received)
                               + max(CASE WHEN date_received IS NULL THEN 1 ELSE 0 END) FROM fact)
UNION ALL SELECT 'optimized_reorders', (SELECT count(*) FROM reorders)
UNION ALL SELECT 'alerts', (SELECT count(*) FROM fact
                            WHERE stock_quantity < 50 AND predicted_waste_risk = 'High')
UNION ALL SELECT 'quality_report', 2
UNION ALL SELECT 'inventory_events', (SELECT count(DISTINCT file_name) FROM inventory_drops
                                      WHERE starts_with(file_name, 'inventory_chunk_'))
UNION ALL SELECT 'promotions_weekly', (SELECT count(DISTINCT synthetic_week) FROM binned)""")
