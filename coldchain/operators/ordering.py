"""Global row numbers and the positional fallback joins built on them.

``row_number()`` over an unpartitioned window sends the whole table to one
task. ``with_row_id`` numbers rows 1..N in a global order without that:

1. Range-partition the rows on the order key (Spark samples the key to pick
   balanced boundaries) and sort within each partition. A last tiebreaker from
   the scan position keeps even a huge group of identical rows splittable.
2. Tag each row with its partition and its position inside it, and store the
   rows (``store_rows``) so the tags can never change between the two
   uses below (recomputation after a lost executor included).
3. Count rows per partition: one row per partition, a table bounded by the
   partition count, so broadcasting its running offsets is safe.
4. ``row_id = offset(partition) + position + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.functions.risk import waste_risk
from coldchain.session import store_rows

GROUPS_IN_ONE_TASK = 100_000  # values of an order column that are summed up in order by one task
_PARTITION_BITS = 33  # monotonically_increasing_id = partition << 33 | position


def with_row_id(df: DataFrame, order_by=None, partitions: int | None = None,
                name: str = "row_id") -> DataFrame:
    """``df`` with ``name`` = 1-based position in the order ``order_by``
    (ascending, nulls first; default: every column in table order). Rows equal
    in every order column get consecutive numbers in no promised order."""
    spark = df.sparkSession
    order_by = list(order_by or df.columns)
    if partitions is None:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_rid_tie")]
    tagged = store_rows(df.withColumn("_rid_tie", F.monotonically_increasing_id())
                        .repartitionByRange(partitions, *keys)
                        .sortWithinPartitions(*keys)
                        .withColumn("_rid_part", F.spark_partition_id())
                        .withColumn("_rid_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_rid_part").agg(F.count(F.lit(1)).alias("_rid_n"))
    before = Window.orderBy("_rid_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rid_part", F.coalesce(F.sum("_rid_n").over(before), F.lit(0))
                            .alias("_rid_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_rid_part")
    local = F.col("_rid_pos") - F.shiftleft(F.col("_rid_part").cast("bigint"), _PARTITION_BITS)
    row_id = (F.col("_rid_offset") + local + 1).cast("bigint")
    return numbered.select(row_id.alias(name), *[F.col(c) for c in df.columns])


def rank_aligned_fact(sales: DataFrame, inventory: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Fallback fact when product ids cannot be matched: each table is numbered
    by its first column (remaining columns break ties); sales rows pair with the
    inventory row of equal number (inner) and the weather row of equal number
    (left)."""
    s = with_row_id(sales, [sales.columns[0]] + sales.columns[1:]).select(
        "row_id", "product_id", "category", "date_received", "stock_quantity")
    i = with_row_id(inventory, [inventory.columns[0]] + inventory.columns[1:]).select(
        "row_id", "units_sold")
    joined = s.join(i, "row_id", "inner")
    if weather is None:
        return joined.withColumn("weather_temp", F.lit(None).cast("double")) \
            .withColumn("weather_humidity", F.lit(None).cast("double")) \
            .withColumn("predicted_waste_risk", waste_risk())
    w = with_row_id(weather, [weather.columns[0]] + weather.columns[1:]).select(
        "row_id", F.col("meantemp").alias("weather_temp"), F.col("humidity").alias("weather_humidity"))
    return joined.join(w, "row_id", "left").withColumn("predicted_waste_risk", waste_risk())


def leading_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows that can be among the first ``n`` when ``key`` is the first order column: those
    with its lowest values, up to the one that completes ``n`` rows. With very many
    different values all rows stay."""
    groups = df.groupBy(F.col(key).alias("key")).count()
    if groups.count() > GROUPS_IN_ONE_TASK:
        return df
    ends = groups.select("key", F.sum("count").over(Window.orderBy(F.col("key").asc_nulls_first())).alias("end"))
    last = ends.where(F.col("end") >= n).orderBy("end").first()
    if last is None:
        return df
    return df.where(F.col(key).isNull() if last["key"] is None else F.col(key).isNull() | (F.col(key) <= F.lit(last["key"])))


def position_aligned_pairs(left: DataFrame, right: DataFrame, left_order=None, right_order=None,
                           prefix: str = "right_") -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` (each in its
    given order, default all columns), cut to the shorter side, as ``position`` and both
    sides' columns. Columns of ``right`` that clash with ``left`` get ``prefix``."""
    clash = set(left.columns)
    sizes = left.count(), right.count()
    # Rows past the end of the shorter side have no partner, so most of them are not even sorted.
    if sizes[0] > sizes[1]:
        left = leading_rows(left, (left_order or left.columns)[0], sizes[1])
    elif sizes[1] > sizes[0]:
        right = leading_rows(right, (right_order or right.columns)[0], sizes[0])
    paired = F.col("position") <= min(sizes)
    lnum = with_row_id(left, left_order, name="position")
    rnum = with_row_id(right, right_order, name="position").withColumnsRenamed(
        {c: f"{prefix}{c}" for c in right.columns if c in clash})
    return lnum.where(paired).join(rnum.where(paired), "position", "inner")
