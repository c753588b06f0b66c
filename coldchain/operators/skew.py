"""Joins that stay balanced when one key holds a large share of the rows.

The fact joins product receipts to every inventory reading of the same product,
and one product can own a large share of all readings. A plain shuffle join
sends all rows of a key to one task. ``salted_join`` finds the hot keys first
and spreads only their rows over several tasks:

1. Count rows per key on the large side (a partial aggregate, so each map task
   ships one row per key it saw) and keep keys holding more than
   ``1 / max_hot_keys`` of all rows. At most ``max_hot_keys`` keys can pass that
   bar, so the hot-key table has a proven size bound and is broadcast.
2. Each hot key gets ``ceil(rows / (total / max_hot_keys))`` salts, so no salted
   piece holds more than ``1 / max_hot_keys`` of the rows. Large-side rows of a
   hot key take a salt from their position in the scan (copies of one row are
   spread too); the small side's rows of a hot key are repeated once per salt.
   Cold keys keep salt 0 and are not repeated.
3. Join on ``(key, salt)``.

Adaptive skew-join handling (``spark.sql.adaptive.skewJoin.enabled``) remains on
as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, max_hot_keys: int = 1000) -> DataFrame:
    """Keys holding more than ``1 / max_hot_keys`` of ``df``'s rows, with the
    number of salts each needs. At most ``max_hot_keys`` rows by construction."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.count()
    threshold = max(total / max_hot_keys, 1.0)
    return (counts.where(F.col("_rows") > threshold)
            .select(key, F.ceil(F.col("_rows") / F.lit(threshold)).cast("int").alias("_salts")))


def salted_join(large: DataFrame, small: DataFrame, key: str, how: str = "inner",
                max_hot_keys: int = 1000) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` salted.

    ``how`` is ``inner`` or ``left`` (rows of ``large`` kept). Null keys never
    match. The result has ``large``'s columns followed by ``small``'s.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(large, key, max_hot_keys))
    salted_large = (large.join(hot, key, "left")
                    .withColumn("_salt", F.pmod(F.monotonically_increasing_id(),
                                                F.coalesce(F.col("_salts"), F.lit(1))).cast("int"))
                    .drop("_salts"))
    salted_small = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salts"))
    joined = salted_large.join(salted_small, [key, "_salt"], how)
    return joined.drop("_salt")
