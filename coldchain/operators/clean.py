"""Cleaning the raw feeds: perishable filtering, date parsing, weather stacking
and forward filling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain import config
from coldchain.functions.dates import parse_iso_date, parse_mdy_date


def normalize_columns(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Rename known raw headers (``catagory``, ``Product ID`` ...) to the names the
    jobs use. A rename is skipped when its target already exists."""
    aliases = config.COLUMN_ALIASES if aliases is None else aliases
    renames = {}
    present = set(df.columns)
    for old, new in aliases.items():
        if old in present and old != new and new not in present and new not in renames.values():
            renames[old] = new
    return df.withColumnsRenamed(renames) if renames else df


def select_available(df: DataFrame, cols, strict: bool = False) -> DataFrame:
    """Project ``cols``; all of them when ``strict``, else whichever exist."""
    if strict:
        return df.select(*cols)
    return df.select(*[c for c in cols if c in df.columns])


def filter_perishables(df: DataFrame, col: str = "category",
                       categories=config.PERISHABLE_CATEGORIES) -> DataFrame:
    """Keep rows whose category equals one of ``categories`` exactly; null is
    dropped. The ``isin`` filter is pushed into the Parquet scan."""
    return df.where(F.col(col).isin(list(categories)))


def perishable_sales(sales: DataFrame) -> DataFrame:
    """Raw sales rows of perishable categories, with ``catagory`` renamed
    ``category`` and ``date_received`` parsed from month/day/year text (bad text
    gives null). Repeated rows stay; ``unit_price`` stays text."""
    cat = "catagory" if "catagory" in sales.columns else "category"
    kept = filter_perishables(sales, cat)
    cols = []
    for c in sales.columns:
        if c == cat:
            cols.append(F.col(c).alias("category"))
        elif c == "date_received":
            cols.append(parse_mdy_date(c).alias("date_received"))
        else:
            cols.append(F.col(c))
    return kept.select(*cols)


def perishable_inventory(inventory: DataFrame) -> DataFrame:
    """Inventory rows of perishable categories (exact match), every column kept,
    ``date`` parsed as an ISO day (bad text gives null)."""
    kept = filter_perishables(inventory, "category")
    return kept.withColumn("date", parse_iso_date("date"))


def rows_per_day(inventory_chunks: DataFrame, by: str = "date") -> DataFrame:
    """Rows per distinct day (a null day counted as its own chunk)."""
    return inventory_chunks.groupBy(F.col(by).alias("chunk_date")).agg(F.count(F.lit(1)).alias("rows"))


def weather_file_rank(col: str = "source_file"):
    """0 for the training file, 1 for the test file, 2 for anything else."""
    files = list(config.WEATHER_FILES)
    expr = F.when(F.col(col) == files[0], 0)
    for i, name in enumerate(files[1:], start=1):
        expr = expr.when(F.col(col) == name, i)
    return expr.otherwise(len(files))


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union-all aligned by column name; duplicates kept, missing columns null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def combine_weather_files(weather: DataFrame,
                          files=config.WEATHER_FILES) -> DataFrame:
    """Stack the weather files as separate inputs, by column name, keeping every
    row; the source column is dropped and values are not touched."""
    cols = [c for c in weather.columns if c != "source_file"]
    parts = [weather.where(F.col("source_file") == f).select(*cols) for f in files]
    return union_tables(*parts)


def forward_fill(df: DataFrame, order_by, cols, bucket=None) -> DataFrame:
    """Replace nulls in ``cols`` by the column's last non-null value in the global
    order ``order_by``; leading nulls stay null.

    A plain ``last(ignorenulls)`` window over the whole table would move every row
    to one task. Instead rows are bucketed by ``bucket`` (a column expression that
    never decreases along ``order_by``, e.g. the month): the fill runs within each
    bucket in parallel, each bucket's last non-null value is computed as a
    one-row-per-bucket summary, the carry-in from earlier buckets comes from a
    window over that small summary, and it is joined back by bucket. With
    ``bucket=None`` the whole table is one bucket.
    """
    order_by = [F.col(c) if isinstance(c, str) else c for c in order_by]
    bucket = F.lit(0) if bucket is None else bucket
    data = df.withColumn("_ff_bucket", bucket)
    in_bucket = Window.partitionBy("_ff_bucket").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    order_struct = F.struct(*order_by)
    summary = data.groupBy("_ff_bucket").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_ff_last_{c}")
        for c in cols
    ])
    before = Window.orderBy("_ff_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_ff_bucket", *[
        F.last(f"_ff_last_{c}", ignorenulls=True).over(before).alias(f"_ff_carry_{c}")
        for c in cols
    ])
    filled = data.select("*", *[
        F.last(F.col(c), ignorenulls=True).over(in_bucket).alias(f"_ff_in_{c}") for c in cols
    ])
    # The summary has one row per bucket, so its size is bounded by the bucket
    # count, not by the data.
    joined = filled.join(F.broadcast(carry), "_ff_bucket", "left")
    return joined.select(*[
        F.coalesce(F.col(f"_ff_in_{c}"), F.col(f"_ff_carry_{c}")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def clean_weather(weather: DataFrame) -> DataFrame:
    """Both weather files, dates parsed, meantemp and humidity forward-filled.

    Order: training-file rows before test-file rows, each by date. NaN counts as
    missing. Missing days are not added and a day in both files stays twice.
    Buckets for the fill are (file, month).
    """
    typed = weather.select(
        parse_iso_date("date").alias("date"),
        F.when(~F.isnan("meantemp"), F.col("meantemp")).alias("meantemp"),
        F.when(~F.isnan("humidity"), F.col("humidity")).alias("humidity"),
        "wind_speed", "meanpressure", "source_file",
        weather_file_rank().alias("_file_rank"),
    )
    bucket = F.col("_file_rank") * 1000000 + F.coalesce(
        F.year("date") * 100 + F.month("date"), F.lit(0))
    filled = forward_fill(typed, ["_file_rank", "date"], ["meantemp", "humidity"], bucket)
    return filled.drop("_file_rank")
