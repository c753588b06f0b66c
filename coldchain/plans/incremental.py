"""Daily refresh that adds a day's inventory files to the stored fact instead of rebuilding it.

A fact row pairs one receipt with one inventory reading, so new readings only add rows to
the fact and to the alerts. Reorders come from sums per product, and sums over old and new
readings add up; only products with new readings get new ones. All tables of a refresh
appear together, as one version of a store that is labelled with the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.functions.dates import file_day
from coldchain.operators import clean, reorder, star
from coldchain.plans.context import context
from coldchain.plans.reference_sql import INVENTORY_CTE, REORDERS_CTE, SALES_CTE, WEATHER_CTE, iso_date
from coldchain.session import ensure_checkpoint_dir
from coldchain.sources.versions import VersionedStore

CHANGES_SCHEMA = ("product_id string, previous_reorder bigint, previous_status string, "
                  "recommended_reorder bigint, reorder_status string")


def refreshed_store(spark: SparkSession, source_dir: str, store: str | None = None) -> VersionedStore:
    """The store that ``incremental_refresh`` keeps: ``fact_inventory``, ``alerts``, ``reorders``
    and the ``reorder_sums`` behind them. Receipts and weather are part of every stored row, so
    each state of these two feeds has a store of its own."""
    ctx = context(spark, source_dir, store)
    sums = [feed.select(F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)")), F.count("*")).first()
            for feed in (ctx.sales(), ctx.weather())]
    return VersionedStore(spark, ctx.path("incremental/" + "-".join(str(n or 0) for row in sums for n in row)))


def add_readings(store: VersionedStore, sales_weather: DataFrame, inventory: DataFrame, label: str) -> int:
    """Add the fact rows and alerts of new ``inventory`` readings, and bring the reorders of
    their products up to date. Returns the new version."""
    sums = star.weighted_reorder_inputs(star.weighted_fact(sales_weather, inventory)).checkpoint()
    if "reorder_sums" in store.tables():
        earlier = store.read("reorder_sums").join(sums.select("product_id"), "product_id", "left_semi")
        both = earlier.unionByName(sums)
        sums = both.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in both.columns if c != "product_id"]).checkpoint()
    return store.merge(
        sums.select("product_id"), {"reorder_sums": sums, "reorders": reorder.recommend_reorders_from_sums(sums)}, label,
        append={"fact_inventory": star.fact_inventory(sales_weather, inventory),
                "alerts": star.alert_rows(sales_weather, inventory)})


def incremental_refresh(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Apply the newest day's inventory files to the stored tables, once, and return the
    products whose recommendation this changed, with the earlier one.

    A reading belongs to the day that ends its file's name. Days that the store has not seen
    are added first, in one go; readings of files without a day come with the first load. A day
    counts as complete when it is applied: later files of that day are not looked for. A
    rerun changes no table and returns the same rows.
    """
    ensure_checkpoint_dir(spark)
    ctx, refreshed = context(spark, source_dir, store), refreshed_store(spark, source_dir, store)
    dated = ctx.inventory().withColumn("_day", F.when(F.col("file_name").endswith(".csv"), file_day("file_name")))
    files = dated.groupBy("file_name").agg(F.first("_day").alias("_day"))
    latest = [r["_day"] for r in files.where("_day is not null").select("_day").distinct().orderBy(F.desc("_day")).take(2)]
    newest, before = [*latest, None, None][:2]
    applied = {r["label"]: r["version"] for r in refreshed.log().select("label", "version").collect()}
    last = max(applied, default=None)

    sales_weather = star.sales_with_weather(clean.perishable_sales(ctx.sales()), clean.clean_weather(ctx.weather()))
    if str(newest) not in applied:
        sales_weather = sales_weather.checkpoint()  # receipts meet the readings several times
    readings = clean.perishable_inventory(dated)
    day, until = F.col("_day"), F.lit(newest or dt.date.max)
    # No day is later than the newest, so the end of a file's name tells its readings from all others.
    is_newest = F.coalesce(F.col("file_name").endswith(f"{newest}.csv"), F.lit(False))
    if last is None:
        add_readings(refreshed, sales_weather, readings.where(~is_newest), str(before or ""))
    elif before and last < str(before):
        since = day > F.lit(last).try_cast("date") if last else day.isNotNull()
        add_readings(refreshed, sales_weather, readings.where(since & (day < until)), str(before))
    if newest is None:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    version = applied.get(str(newest)) or add_readings(refreshed, sales_weather, readings.where(is_newest), str(newest))
    return changed_reorders(refreshed.read("reorders", version - 1), refreshed.read("reorders", version))


def changed_reorders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products whose reorder or its status differs, or that had no recommendation before."""
    before = before.select("product_id", F.col("recommended_reorder").alias("previous_reorder"),
                           F.col("reorder_status").alias("previous_status"))
    same = (F.col("previous_reorder").eqNullSafe(F.col("recommended_reorder"))
            & F.col("previous_status").eqNullSafe(F.col("reorder_status")))
    return after.join(before, "product_id", "left").where(~same).select(
        "product_id", "previous_reorder", "previous_status", "recommended_reorder", "reorder_status")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect over the raw feeds): reorders over all readings against
# those over readings older than the newest day.

_FILE_DAY = iso_date(r"regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1)")


def _reorders_over(readings: str) -> str:
    return f"(WITH {REORDERS_CTE.format(source=readings).strip()} SELECT * FROM reorders)"


CHANGED_REORDERS_SQL = f"""
WITH {SALES_CTE}, {INVENTORY_CTE}, {WEATHER_CTE},
newest AS (SELECT max({_FILE_DAY}) AS day FROM store_inventory),
fact AS (
  SELECT s.product_id, s.stock_quantity, i.units_sold, w.meantemp AS weather_temp,
         coalesce({_FILE_DAY} = (SELECT day FROM newest), false) AS is_new
  FROM sales s JOIN inventory i ON s.product_id = i.product_id LEFT JOIN weather w ON w.date = s.date_received),
old_fact AS (SELECT * FROM fact WHERE NOT is_new),
after AS {_reorders_over("fact")},
before AS {_reorders_over("old_fact")}
SELECT a.product_id, b.recommended_reorder AS previous_reorder, b.reorder_status AS previous_status,
       a.recommended_reorder, a.reorder_status
FROM after a LEFT JOIN before b ON a.product_id = b.product_id
WHERE a.recommended_reorder IS DISTINCT FROM b.recommended_reorder
   OR a.reorder_status IS DISTINCT FROM b.reorder_status"""
