"""Card-promotion summaries over equal-width card-tenure bins.

The bins ("synthetic weeks") are ten equal widths over the observed tenure
range, closed on the right. The range is a two-number aggregate computed on the
cluster; only those two numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain import config
from coldchain.functions.bins import equal_width_bin


def tenure_range(promotions: DataFrame, col: str = "card_tenure"):
    row = promotions.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def with_tenure_bin(promotions: DataFrame, bins: int = config.TENURE_BINS,
                    col: str = "card_tenure") -> DataFrame:
    """Rows with non-null tenure, labelled ``synthetic_week`` 1..bins."""
    kept = promotions.where(F.col(col).isNotNull())
    lo, hi = tenure_range(kept, col)
    if lo is None:
        return kept.withColumn("synthetic_week", F.lit(None).cast("int"))
    label = equal_width_bin(F.col(col), F.lit(float(lo)), F.lit(float(hi)), bins)
    return kept.withColumn("synthetic_week", label)


def promotions_by_tenure_bin(promotions: DataFrame, bins: int = config.TENURE_BINS) -> DataFrame:
    """Per non-empty bin: sum of responses, sum of times promoted (0 when all
    null) and mean balance of non-null balances."""
    binned = with_tenure_bin(promotions, bins)
    return binned.groupBy("synthetic_week").agg(
        F.coalesce(F.sum("resp"), F.lit(0)).cast("bigint").alias("resp"),
        F.coalesce(F.sum("num_promoted"), F.lit(0)).cast("bigint").alias("num_promoted"),
        F.avg("avg_bal").alias("avg_bal"),
    )


def response_by_group(promotions: DataFrame, bins: int = config.TENURE_BINS) -> DataFrame:
    """Response rate per geographic group and tenure bin."""
    binned = with_tenure_bin(promotions, bins)
    return binned.groupBy("geo_group", "synthetic_week").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count_if(F.col("resp") == 1).alias("responders"),
    ).withColumn("response_rate", F.col("responders") / F.col("holders"))
