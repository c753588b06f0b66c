"""Equal-width binning closed on the right, as ``pandas.cut`` labels it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equal_width_bin(value, lo, hi, bins: int = 10) -> Column:
    """Label 1..bins of ``value`` over ``[lo, hi]`` split into equal widths.

    The label is 1 plus the number of inner edges ``lo + i*w`` (i = 1..bins-1,
    ``w = (hi - lo) / bins``) strictly below the value, so bins are closed on the
    right and ``lo`` falls in bin 1. When ``lo == hi`` every value is in the
    middle bin (``ceil(bins / 2)``). A null value stays null.
    """
    v = _col(value)
    lo = _col(lo)
    hi = _col(hi)
    width = (hi - lo) / bins
    label = F.lit(1)
    for i in range(1, bins):
        label = label + F.when(v > lo + F.lit(i) * width, 1).otherwise(0)
    middle = (bins + 1) // 2
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(lo == hi, F.lit(middle))
            .otherwise(label).cast("int"))
