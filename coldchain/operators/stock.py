"""What to do about stock: lots that spoil, stores that run low, and orders to place.

Demand and stock are summed up per product (or store and product) and day before anything
else, so that a hot product is never more than one row per day of the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from coldchain import config
from coldchain.functions.dates import parse_iso_date, parse_mdy_date

# Forecasts are sums of rounded numbers: this much above a whole unit orders no further one.
FORECAST_MARGIN = 1e-6


def units_taken(received: np.ndarray, expires: np.ndarray, stock: np.ndarray,
                days: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Units that daily demand takes from each lot of one product.

    Lots come in the order in which demand uses them up, the same on every day. So each lot
    in turn meets what its predecessors have left of the demand while it is open, the
    earliest days first, until it is empty.
    """
    left, taken = np.array(units, np.int64), np.zeros(len(stock), np.int64)
    begins, ends = np.searchsorted(days, received), np.searchsorted(days, expires, side="right")
    for lot, (begin, end) in enumerate(zip(begins, ends)):
        if begin < end:
            total = np.minimum(np.cumsum(left[begin:end]), stock[lot])
            left[begin:end] -= np.diff(total, prepend=0)
            taken[lot] = total[-1]
    return taken


@F.pandas_udf(ArrayType(LongType()))
def _taken(received: pd.Series, expires: pd.Series, stock: pd.Series, days: pd.Series, units: pd.Series) -> pd.Series:
    return pd.Series([units_taken(*product) for product in zip(received, expires, stock, days, units)], dtype=object)


def spoilage_by_lot(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """How much of each lot store demand uses up before it expires.

    ``sales`` are cleaned receipts. A lot is what was received of a product on one day with
    one expiration date; receipts without either date are left out. Day by day, the units
    sold of a product in all stores come from its open lots, the first to expire first, then
    the first received. Missing and negative numbers count as 0. ``expired`` tells whether
    the lot expires by the last day of the inventory, so that ``units_left`` is waste.

    A product's lots and days of demand lie in one row, which the calendar bounds.
    """
    def amount(column):
        return F.sum(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)))

    last_day = inventory.agg(F.max(parse_iso_date("date"))).first()[0]
    lots = (sales.select("product_id", "date_received", parse_mdy_date("expiration_date").alias("expiration_date"), "stock_quantity")
            .where("date_received is not null and expiration_date is not null")
            .groupBy("product_id", "date_received", "expiration_date").agg(amount("stock_quantity").alias("stock")))
    lots = lots.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
        F.unix_date("expiration_date").alias("expires"), F.unix_date("date_received").alias("received"), "stock"))).alias("lots"))
    demand = (inventory.select("product_id", F.unix_date(parse_iso_date("date")).alias("day"), "units_sold").where("day is not null")
              .groupBy("product_id", "day").agg(amount("units_sold").alias("units")).where("units > 0")
              .groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("day", "units"))).alias("demand")))
    nothing = F.array().cast("array<struct<day: int, units: bigint>>")
    met = lots.join(demand, "product_id", "left").withColumn("demand", F.coalesce("demand", nothing))
    met = met.select("product_id", "lots", _taken("lots.received", "lots.expires", "lots.stock", "demand.day", "demand.units").alias("taken"))
    each = met.select("product_id", F.inline(F.arrays_zip("lots", "taken"))).select("product_id", "lots.*", "taken")
    expires = F.date_from_unix_date("expires")
    return each.select(
        "product_id", F.date_from_unix_date("received").alias("date_received"), expires.alias("expiration_date"),
        F.col("stock").alias("stock_quantity"), F.col("taken").alias("units_taken"),
        (F.col("stock") - F.col("taken")).alias("units_left"),
        F.coalesce(expires <= F.lit(last_day).cast("date"), F.lit(False)).alias("expired"))


def store_replenishment(stock: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Units each store should order of each product: the least that lifts its latest stock to
    its own forecast of the next day. Null where stock or forecast is unknown."""
    short = F.ceil(F.col("forecast") - FORECAST_MARGIN - F.col("inventory_level"))
    return stock.join(forecasts.select("store_id", "product_id", "forecast"), ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "as_of", "inventory_level", "forecast",
        F.when(short.isNotNull(), F.greatest(short, F.lit(0))).cast("long").alias("order_units"))


def store_transfers(stock: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Units to move between stores so that one's surplus of a product covers another's shortage.

    Both sides are laid end to end in the order of their stores, and units at the same
    place go together. Each place where a store's units end closes a run that
    has one sender and one receiver; whichever of the two doesn't end there ends next.
    """
    forecast = F.greatest("forecast", F.lit(0.0))
    known = stock.join(forecasts, ["store_id", "product_id"]).where("inventory_level is not null and forecast is not null")
    balance = known.select(
        "product_id", "store_id",
        F.greatest(F.ceil(forecast - FORECAST_MARGIN - F.col("inventory_level")), F.lit(0)).alias("short"),
        F.greatest(F.floor(F.col("inventory_level") + FORECAST_MARGIN - forecast), F.lit(0)).alias("spare"))
    in_order = Window.partitionBy("product_id").orderBy("store_id")
    ends = balance.where("short > 0 or spare > 0").select(
        "product_id", F.when(F.col("spare") > 0, F.col("store_id")).alias("from_store"),
        F.when(F.col("short") > 0, F.col("store_id")).alias("to_store"),
        F.when(F.col("spare") > 0, F.sum("spare").over(in_order)).otherwise(F.sum("short").over(in_order)).alias("end"))
    # Backwards, the store that ends next is the last one seen.
    backwards = Window.partitionBy("product_id").orderBy(F.desc("end"), "from_store", "to_store")
    runs = ends.select("product_id", *[F.last(c, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
                                       for c in ("from_store", "to_store")],
                       (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).cast("long").alias("units"))
    return runs.where("units > 0 and from_store is not null and to_store is not null")


def low_stock_spells(inventory: DataFrame, below: int = config.LOW_STOCK_BELOW) -> DataFrame:
    """Runs of successive readings with low stock, per store and product.

    A day's level is the largest reported for it. Days without one neither end nor lengthen a
    spell. ``recovered_on`` is the next day with a level, null while there is none.
    """
    daily = (inventory.select("store_id", "product_id", parse_iso_date("date").alias("day"), "inventory_level")
             .where("day is not null and inventory_level is not null")
             .groupBy("store_id", "product_id", "day").agg(F.max("inventory_level").alias("level")))
    by_day = Window.partitionBy("store_id", "product_id").orderBy("day")
    marked = daily.select("*", F.lead("day").over(by_day).alias("next_day"),
                          F.count_if(F.col("level") >= below).over(by_day).alias("recoveries"))
    return marked.where(F.col("level") < below).groupBy("store_id", "product_id", "recoveries").agg(
        F.min("day").alias("first_low"), F.max("day").alias("last_low"), F.count("*").alias("readings"),
        F.min("level").alias("lowest_level"), F.max_by("next_day", "day").alias("recovered_on")).drop("recoveries")


def product_history(sales: DataFrame) -> DataFrame:
    """Which name, category and price a product had when, from its cleaned receipts.

    Each product and receipt day has one state: the least name, category and price together,
    nulls last. A missing day comes before all others. Equal neighbouring states are one
    period, so every product has one current row, and periods neither overlap nor leave gaps.
    """
    attributes = ("product_name", "category", "unit_price")
    ranked = F.struct(*[part for c in attributes for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])
    states = sales.groupBy("product_id", "date_received").agg(F.min(ranked).alias("state"))
    by_day = Window.partitionBy("product_id").orderBy(F.col("date_received").asc_nulls_first())
    changes = states.withColumn("before", F.lag("state").over(by_day)).where("not state <=> before")
    following = F.lead("date_received").over(by_day)
    return changes.select("product_id", F.col("date_received").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
                          *[F.col(f"state.{c}").alias(c) for c in attributes], following.isNull().alias("is_current"))


def supplier_orders(reorders: DataFrame, sales: DataFrame) -> DataFrame:
    """Recommended reorders as order lines for the supplier of each product's latest receipt.

    Of several receipts on that day the least supplier and price count, nulls last. A price is a
    number alone or after ``$`` or ``USD``; lines without supplier or price stay, with nulls.
    """
    latest = sales.groupBy("product_id").agg(F.min(F.struct(
        F.col("date_received").isNull(), (-F.unix_date("date_received")).alias("age"),
        F.col("supplier_id").isNull(), "supplier_id", F.col("unit_price").isNull(), "unit_price")).alias("receipt"))
    price = F.regexp_extract("receipt.unit_price", r"^(?:\$|USD )?([0-9]+(?:\.[0-9]+)?)$", 1).try_cast("double")
    lines = reorders.where("recommended_reorder > 0").join(latest, "product_id", "left")
    return lines.select(F.col("receipt.supplier_id").alias("supplier_id"), "product_id", F.col("recommended_reorder").alias("order_units"),
                        price.alias("unit_price"), (F.col("recommended_reorder") * price).alias("line_value"))
