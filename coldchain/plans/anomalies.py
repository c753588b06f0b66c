"""Checking the raw feeds for impossible numbers before the daily run uses them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from coldchain import config
from coldchain.operators.anomalies import numeric_values, usual_ranges
from coldchain.plans.context import context
from coldchain.sources.tables import read_feed
from coldchain.sources.versions import VersionedStore

CODES = ("customer_id", "resp", "holiday_promotion")  # numbers that measure nothing


def measured_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, (LongType, DoubleType)) and f.name not in CODES]


def feed_anomalies(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Set rows with numbers far outside their column's usual range aside for review.

    Each such row is kept as JSON with its feed, column and value in the table ``rows`` of the
    store ``anomalies``, whose earlier versions remain; the feeds stay as they are. Returns
    per ``feed`` and ``column_name`` the values, their quartiles and how many are anomalies.
    """
    keys = ["feed", "column_name"]
    feeds = {feed: read_feed(spark, source_dir, feed) for feed in config.FEED_COLUMNS}
    columns = {feed: measured_columns(table.schema) for feed, table in feeds.items()}

    def values(feed, *more):
        return numeric_values(feeds[feed], columns[feed], F.lit(feed).alias("feed"), *more)

    ranges = usual_ranges(reduce(DataFrame.unionByName, map(values, feeds)), keys).checkpoint()
    outside = [values(feed, F.struct("*").alias("row")).join(F.broadcast(ranges), keys)
               .where("value < lowest or value > highest").select(*keys, "value", F.to_json("row").alias("row"))
               for feed in feeds]
    anomalies = VersionedStore(spark, context(spark, source_dir, store).path("anomalies"))
    anomalies.replace({"rows": reduce(DataFrame.unionByName, outside)})
    counts = anomalies.read("rows").groupBy(*keys).agg(F.count("*").alias("anomalies"))
    listed = spark.createDataFrame([(feed, c) for feed in feeds for c in columns[feed]], "feed string, column_name string")
    return (listed.join(ranges, keys, "left").join(counts, keys, "left").fillna(0, ["value_count", "anomalies"])
            .select(*keys, "value_count", "lower_quartile", "upper_quartile", "anomalies"))


def _listed(feed: str, columns: str) -> str:
    return (f"SELECT '{feed}' AS feed, column_name, value FROM (SELECT {columns} FROM {feed}) "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))")


FEED_ANOMALIES_SQL = f"""
WITH listed AS (
  {_listed("grocery_sales", "stock_quantity::DOUBLE AS stock_quantity, reorder_level::DOUBLE AS reorder_level")}
  UNION ALL {_listed("store_inventory", "inventory_level::DOUBLE AS inventory_level, units_sold::DOUBLE AS units_sold, "
                     "units_ordered::DOUBLE AS units_ordered, demand_forecast, price, discount::DOUBLE AS discount, "
                     "competitor_pricing")}
  UNION ALL {_listed("weather_readings", "meantemp, humidity, wind_speed, meanpressure")}
  UNION ALL {_listed("card_promotions", "card_tenure, risk_score, num_promoted::DOUBLE AS num_promoted, avg_bal")}),
ranked AS (
  SELECT feed, column_name, value, row_number() OVER (PARTITION BY feed, column_name ORDER BY value) AS place,
         count(*) OVER (PARTITION BY feed, column_name) AS n
  FROM listed WHERE value IS NOT NULL AND NOT isnan(value)),
quartiles AS (
  SELECT feed, column_name, min(value) FILTER (4 * place >= n) AS low, min(value) FILTER (4 * place >= 3 * n) AS high
  FROM ranked GROUP BY ALL),
counted AS (
  SELECT feed, column_name, count(*) AS value_count, any_value(low) AS low, any_value(high) AS high,
         count(*) FILTER (value < low - 3 * (high - low) - 0.000001 OR value > high + 3 * (high - low) + 0.000001) AS anomalies
  FROM ranked JOIN quartiles USING (feed, column_name) GROUP BY ALL)
SELECT feed, column_name, coalesce(value_count, 0)::BIGINT AS value_count, low AS lower_quartile,
       high AS upper_quartile, coalesce(anomalies, 0)::BIGINT AS anomalies
FROM (SELECT DISTINCT feed, column_name FROM listed) LEFT JOIN counted USING (feed, column_name)
"""
