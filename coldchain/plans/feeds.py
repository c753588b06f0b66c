"""Jobs that clean and publish the raw feeds.

Each job takes ``(spark, source_dir)`` and an optional ``store``; it writes the
table its name describes (replacing the previous one) and returns the stored
table, or a small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coldchain import config
from coldchain.operators import clean, promotions
from coldchain.plans.context import context
from coldchain.plans.reference_sql import INVENTORY_CTE, SALES_CTE, WEATHER_CTE, tenure_bin_sql
from coldchain.sources.files import read_chunks, write_daily_chunks
from coldchain.sources.lake import overwrite_counting, publish_tables, write_and_read

ROWS_COMPARED_AT_ONCE = 200_000  # source rows of one task when stored chunks are compared with their source


def perishable_sales(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Perishable sales rows with ``category`` renamed and receipt dates parsed,
    stored as ``perishable_sales``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, clean.perishable_sales(ctx.sales()), ctx.path("perishable_sales"))


def _write_inventory_chunks(ctx) -> DataFrame:
    chunks = clean.perishable_inventory(ctx.inventory())
    path = ctx.path("inventory_chunks")
    write_daily_chunks(chunks, path, by="date")
    # With its schema, a table without any day reads as empty.
    return ctx.spark.read.schema(chunks.schema).parquet(path)


def daily_inventory_chunks(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Perishable inventory stored as one chunk per day (``date=`` folders);
    returns rows per day, counted from the stored chunks."""
    ctx = context(spark, source_dir, store)
    return clean.rows_per_day(_write_inventory_chunks(ctx))


def inventory_chunk_round_trip(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Store perishable inventory as headered CSV, one chunk per day, read the chunks
    back and compare whole rows.

    Returns per day (``chunk_date``) the rows on both sides and those without an equal
    row on the other: ``missing_rows`` were not stored as they are, ``extra_rows`` have no
    source. CSV does not tell null from empty text, so the two are equal.
    """
    ctx = context(spark, source_dir, store)
    source = clean.perishable_inventory(ctx.inventory())
    path = ctx.path("inventory_csv_chunks")
    write_daily_chunks(source, path, by="date", fmt="csv")
    # Without any perishable row there is no chunk to read.
    stored = read_chunks(spark, path, "*.csv", source.schema, required=False)

    def side(rows, stored):
        texts = {f.name for f in source.schema if f.dataType == StringType()}
        return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in source.columns],
                           F.lit(stored).alias("_stored"))

    # Both sides are dealt out before they are counted, into parts that grow in number and not in
    # size: counting where the rows are read would hold nearly all rows of a large file at once.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-source.count() // ROWS_COMPARED_AT_ONCE))
    rows = side(source, False).unionAll(side(stored, True)).repartition(parts, *source.columns).groupBy(*source.columns).agg(
        F.count_if(~F.col("_stored")).alias("_source"), F.count_if("_stored").alias("_found"))
    lost = F.col("_source") - F.col("_found")
    return rows.groupBy(F.col("date").alias("chunk_date")).agg(
        F.sum("_source").alias("source_rows"), F.sum("_found").alias("stored_rows"),
        F.sum(F.greatest(lost, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-lost, F.lit(0))).alias("extra_rows"))


def clean_weather(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Both weather files with temperature and humidity forward-filled, stored as
    ``weather_clean``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, clean.clean_weather(ctx.weather()), ctx.path("weather_clean"))


def combine_weather_files(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Training and test weather files stacked, every row kept, stored as
    ``weather_combined``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, clean.combine_weather_files(ctx.weather()),
                          ctx.path("weather_combined"))


def promotions_by_tenure_bin(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Promotion responses per card-tenure bin, stored as ``promotions_weekly``."""
    ctx = context(spark, source_dir, store)
    return write_and_read(spark, promotions.promotions_by_tenure_bin(ctx.promotions()),
                          ctx.path("promotions_weekly"))


def promotion_response_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Response rate per geographic group and tenure bin."""
    return promotions.response_by_group(context(spark, source_dir).promotions())


def preprocess_feeds(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Run the four cleaning steps, writing each output, and report its size:
    ``output``, ``row_count`` and, for inventory, ``chunk_count`` (distinct
    non-null days written)."""
    ctx = context(spark, source_dir, store)
    sales_rows = overwrite_counting(clean.perishable_sales(ctx.sales()), ctx.path("perishable_sales"))
    chunks = _write_inventory_chunks(ctx)
    inv = chunks.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("date").alias("days")).first()
    weather_rows = overwrite_counting(clean.clean_weather(ctx.weather()), ctx.path("weather_clean"))
    promo_rows = overwrite_counting(promotions.promotions_by_tenure_bin(ctx.promotions()),
                                    ctx.path("promotions_weekly"))
    return spark.createDataFrame(
        [("sales", sales_rows, None), ("inventory", inv["n"], inv["days"]),
         ("weather", weather_rows, None), ("promotions", promo_rows, None)],
        "output string, row_count bigint, chunk_count bigint")


def load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the cleaned outputs and the number of distinct inventory
    days, each an aggregate computed on the cluster."""
    ctx = context(spark, source_dir)
    sales_rows = clean.perishable_sales(ctx.sales()).count()
    inv = clean.perishable_inventory(ctx.inventory()).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("date").alias("days")).first()
    weather_rows = clean.clean_weather(ctx.weather()).count()
    bins = promotions.promotions_by_tenure_bin(ctx.promotions()).count()
    return spark.createDataFrame(
        [(sales_rows, inv["n"], inv["days"], weather_rows, bins)],
        "sales_rows bigint, inventory_rows bigint, inventory_days bigint, "
        "weather_rows bigint, promotion_bins bigint")


def publish_raw_tables(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Copy the raw sales, weather and promotion feeds unchanged to the lake
    (``<store>/lake/<feed>``), overwriting; a missing feed is reported and
    skipped."""
    ctx = context(spark, source_dir, store)
    tables = {name: ctx.feed_if_present(name)
              for name in (config.SALES, config.WEATHER, config.PROMOTIONS)}
    return publish_tables(spark, tables, ctx.path("lake"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds) stating what each job returns.

_WITH = "WITH " + ",".join([SALES_CTE, INVENTORY_CTE, WEATHER_CTE]) + "\n"

PERISHABLE_SALES_SQL = _WITH + "SELECT * FROM sales"

INVENTORY_ROWS_PER_DAY_SQL = _WITH + "SELECT date AS chunk_date, count(*) AS rows FROM inventory GROUP BY date"

INVENTORY_CHUNK_ROUND_TRIP_SQL = _WITH + """
SELECT date AS chunk_date, count(*) AS source_rows, count(*) AS stored_rows, 0 AS missing_rows, 0 AS extra_rows
FROM inventory GROUP BY date"""

CLEAN_WEATHER_SQL = _WITH + "SELECT * FROM weather"

COMBINED_WEATHER_SQL = """
SELECT date, meantemp, humidity, wind_speed, meanpressure FROM weather_readings
WHERE source_file = 'weather_train.csv'
UNION ALL
SELECT date, meantemp, humidity, wind_speed, meanpressure FROM weather_readings
WHERE source_file = 'weather_test.csv'"""

_BINNED = f"""
WITH p AS (SELECT * FROM card_promotions WHERE card_tenure IS NOT NULL),
r AS (SELECT min(card_tenure) AS lo, max(card_tenure) AS hi FROM p),
binned AS (SELECT p.*, ({tenure_bin_sql()})::INT AS synthetic_week FROM p, r)
"""

PROMOTIONS_BY_TENURE_BIN_SQL = _BINNED + """
SELECT synthetic_week, coalesce(sum(resp), 0)::BIGINT AS resp,
       coalesce(sum(num_promoted), 0)::BIGINT AS num_promoted, avg(avg_bal) AS avg_bal
FROM binned GROUP BY synthetic_week"""

PROMOTION_RESPONSE_BY_GROUP_SQL = _BINNED + """
SELECT geo_group, synthetic_week, count(*) AS holders, count(*) FILTER (WHERE resp = 1) AS responders,
       count(*) FILTER (WHERE resp = 1) / count(*) AS response_rate
FROM binned GROUP BY geo_group, synthetic_week"""

LOAD_COUNTS_SQL = _WITH.rstrip() + "," + _BINNED.replace("WITH ", "", 1) + """
SELECT (SELECT count(*) FROM sales) AS sales_rows,
       (SELECT count(*) FROM inventory) AS inventory_rows,
       (SELECT count(DISTINCT date) FROM inventory) AS inventory_days,
       (SELECT count(*) FROM weather) AS weather_rows,
       (SELECT count(DISTINCT synthetic_week) FROM binned) AS promotion_bins"""

PREPROCESS_FEEDS_SQL = _WITH.rstrip() + "," + _BINNED.replace("WITH ", "", 1) + """
SELECT 'sales' AS output, (SELECT count(*) FROM sales) AS row_count, NULL::BIGINT AS chunk_count
UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(DISTINCT date) FROM inventory)
UNION ALL SELECT 'weather', (SELECT count(*) FROM weather), NULL
UNION ALL SELECT 'promotions', (SELECT count(DISTINCT synthetic_week) FROM binned), NULL"""

PUBLISHED_TABLES_SQL = """
SELECT 'grocery_sales' AS table_name, true AS published, (SELECT count(*) FROM grocery_sales) AS row_count
UNION ALL SELECT 'weather_readings', true, (SELECT count(*) FROM weather_readings)
UNION ALL SELECT 'card_promotions', true, (SELECT count(*) FROM card_promotions)"""
