"""Analytics over the store inventory history, the sales feed and landed files.

All of these are aggregations. Where two large inputs meet (inventory against
sales), each side is first reduced to one row per key it is joined on, so the
join handles small tables and hot products cost one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain import config
from coldchain.functions.dates import file_day, parse_iso_date, parse_mdy_date, week_start


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def store_daily_units(inventory: DataFrame) -> DataFrame:
    """Per store and ISO day: readings, units sold and stock held (sums of
    non-null values, 0 when none). Late rows count under their own date."""
    return inventory.groupBy("store_id", parse_iso_date("date").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        _sum0("units_sold").alias("units_sold"),
        _sum0("inventory_level").alias("inventory_level"),
    )


def product_sell_through(inventory: DataFrame) -> DataFrame:
    """Per product: share of held stock that sold, over readings where both
    units sold and level are known; null when the level sum is 0."""
    kept = inventory.where(F.col("units_sold").isNotNull() & F.col("inventory_level").isNotNull())
    agg = kept.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("inventory_level").alias("inventory_level"),
    )
    return agg.withColumn("sell_through", F.when(
        F.col("inventory_level") != 0, F.col("units_sold") / F.col("inventory_level")).cast("double"))


def forecast_error_by_product(inventory: DataFrame, by: str = "product_id") -> DataFrame:
    """Per product (or per ``by``): mean absolute error and bias of the store
    demand forecast against units sold, over readings where both are known."""
    kept = inventory.where(F.col("units_sold").isNotNull() & F.col("demand_forecast").isNotNull())
    err = F.col("demand_forecast") - F.col("units_sold")
    return kept.groupBy(by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(err).alias("bias"),
    )


def late_inventory_rows(inventory: DataFrame) -> DataFrame:
    """Per chunk file: rows, rows dated before the file's day, and the largest
    lateness in days (null if none)."""
    df = inventory.select("file_name", parse_iso_date("date").alias("_d"),
                          file_day("file_name").alias("file_day"))
    late = F.col("_d") < F.col("file_day")
    return df.groupBy("file_name").agg(
        F.first("file_day").alias("file_day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("file_day", "_d"))).cast("int").alias("max_days_late"),
    )


def conflicting_inventory_readings(inventory: DataFrame) -> DataFrame:
    """Store, product and day readings reported more than once, with the number
    of distinct full rows (nulls equal) and whether they conflict.

    Exact copies are first collapsed into one row with a count, so a heavily
    repeated reading is reduced map-side before any shuffle of the key."""
    key = ["date", "store_id", "product_id"]
    per_row = inventory.groupBy(*inventory.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return (per_key.where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Per store and product, from readings with a parseable ISO day: the latest
    day, the largest non-null level on that day and the number of readings on
    that day. Reduced per day first, then per key with ``max_by``."""
    df = inventory.select("store_id", "product_id", parse_iso_date("date").alias("_d"),
                          "inventory_level").where(F.col("_d").isNotNull())
    per_day = df.groupBy("store_id", "product_id", "_d").agg(
        F.max("inventory_level").alias("_level"), F.count(F.lit(1)).alias("_n"))
    latest = per_day.groupBy("store_id", "product_id").agg(
        F.max("_d").alias("as_of"),
        F.max_by(F.struct("_level", "_n"), "_d").alias("_v"))
    return latest.select("store_id", "product_id", "as_of",
                         F.col("_v._level").alias("inventory_level"),
                         F.col("_v._n").alias("readings_on_day"))


def top_inventory_products(inventory: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most readings (ties by product id) and their
    share of all readings. The total is a count computed on the cluster."""
    total = inventory.count()
    counts = inventory.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def sales_date_quality(sales: DataFrame) -> DataFrame:
    """Per raw category value (null its own group): rows, missing receipt dates,
    unreadable ones and parsed ones."""
    parsed = parse_mdy_date("date_received")
    return sales.groupBy("catagory").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date_received").isNull()).alias("null_dates"),
        F.count_if(F.col("date_received").isNotNull() & parsed.isNull()).alias("bad_dates"),
        F.count_if(parsed.isNotNull()).alias("parsed"),
    )


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Calendar days between the first and last weather day with no reading in
    either file. The calendar is generated from the two-date range, so its size
    is the span in days."""
    days = weather.select(parse_iso_date("date").alias("missing_date")).where(
        F.col("missing_date").isNotNull())
    calendar = days.agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi")) \
        .where(F.col("lo").isNotNull()) \
        .select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return calendar.join(days.distinct(), "missing_date", "left_anti")


def unmatched_inventory_products(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Inventory product ids that match no sales product id, with their readings
    and units sold. Inventory is reduced to one row per product before the
    anti-join."""
    per_product = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("readings"), _sum0("units_sold").alias("units_sold"))
    sold = sales.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return per_product.join(sold, "product_id", "left_anti")


def category_mismatch(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Products whose store category differs from the sales category (or exactly
    one is null), with the number of joined row pairs. Each side is counted per
    (product, category) first and the pair count is the product of counts."""
    inv = inventory.groupBy("product_id", F.col("category").alias("store_category")).agg(
        F.count(F.lit(1)).alias("_i"))
    sal = sales.groupBy("product_id", F.col("catagory").alias("sales_category")).agg(
        F.count(F.lit(1)).alias("_s"))
    pairs = sal.join(inv, "product_id", "inner").where(
        ~F.col("sales_category").eqNullSafe(F.col("store_category")))
    return pairs.groupBy("product_id", "sales_category", "store_category").agg(
        F.sum(F.col("_i") * F.col("_s")).cast("bigint").alias("pairs"))


def approx_distinct_products_per_store(inventory: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per store: a HyperLogLog++ estimate of distinct product ids (relative
    standard deviation ``rsd``) and the exact row count. Sketches merge map-side,
    so a store with most of the rows is no bottleneck."""
    return inventory.groupBy("store_id").agg(
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("approx_products"),
        F.count(F.lit(1)).alias("readings"),
    )


def units_sold_quantiles_by_category(inventory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per reported category (null its own group): readings with units sold and
    approximate median and 90th percentile (rank error about n / accuracy)."""
    kept = inventory.where(F.col("units_sold").isNotNull())
    q = F.percentile_approx("units_sold", [0.5, 0.9], accuracy)
    return kept.groupBy("category").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "category", "readings",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))


def smoothed_demand_forecast(inventory: DataFrame, alpha: float = config.SMOOTHING_ALPHA) -> DataFrame:
    """Next-day demand per store and product by exponential smoothing.

    ``x_1..x_m`` are daily sums of non-null units sold (days with at least one
    value), ``L_1 = x_1`` and ``L_t = alpha*x_t + (1-alpha)*L_(t-1)``. The
    recursion unrolls to a weighted sum ``L_m = sum_t w_t x_t`` with
    ``w_1 = (1-alpha)^(m-1)`` and ``w_t = alpha (1-alpha)^(m-t)``, so the
    forecast is one aggregate once each day knows its position ``t``. The window
    that numbers days runs per store and product over at most one row per day.
    """
    daily = (inventory.where(F.col("units_sold").isNotNull())
             .select("store_id", "product_id", parse_iso_date("date").alias("_d"), "units_sold")
             .where(F.col("_d").isNotNull())
             .groupBy("store_id", "product_id", "_d").agg(F.sum("units_sold").alias("_x")))
    key = Window.partitionBy("store_id", "product_id")
    numbered = daily.select(
        "*",
        F.row_number().over(key.orderBy("_d")).alias("_t"),
        F.count(F.lit(1)).over(key).alias("_m"))
    decay = 1.0 - alpha
    weight = F.when(F.col("_t") == 1, F.pow(F.lit(decay), F.col("_m") - 1)).otherwise(
        F.lit(alpha) * F.pow(F.lit(decay), F.col("_m") - F.col("_t")))
    return numbered.groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("_d").alias("last_date"),
        F.sum(weight * F.col("_x")).alias("forecast"),
    )


def weekly_category_units(inventory: DataFrame,
                          categories=config.PERISHABLE_CATEGORIES) -> DataFrame:
    """Units sold per perishable category and Monday-starting week, with the
    number of distinct stores."""
    df = (inventory.where(F.col("category").isin(list(categories)))
          .select("category", "store_id", "units_sold", parse_iso_date("date").alias("_d"))
          .where(F.col("_d").isNotNull()))
    return df.groupBy("category", week_start("_d").alias("week_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        _sum0("units_sold").alias("units_sold"),
        F.count_distinct("store_id").alias("stores"),
    )


def drop_arrival_lag(drops: DataFrame) -> DataFrame:
    """Per landed file name: its day, deliveries, first landing time and the
    hours from the start of its day to the first landing."""
    agg = drops.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"))
    day = file_day("file_name")
    lag = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")),
                           F.col("first_landed_at")) / F.lit(3.6e9)
    return agg.select("file_name", day.alias("file_day"), "deliveries", "first_landed_at",
                      lag.cast("double").alias("lag_hours"))
