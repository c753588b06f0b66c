"""Numeric coercion and the exact reorder formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so comparisons such as ``temp > 25`` treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_double(c) -> Column:
    """Text or numbers to double; empty, unparseable and NaN values give null."""
    c = _col(c)
    text = F.trim(c.cast("string"))
    return nan_to_null(F.when(text != "", text.try_cast("double")))


def to_long(c) -> Column:
    """Text or numbers to bigint; empty or unparseable values give null."""
    c = _col(c)
    text = F.trim(c.cast("string"))
    return F.when(text != "", text.try_cast("bigint"))


def exact_reorder_quantity(sum_stock, n_stock, sum_demand, n_demand) -> Column:
    """Least whole ``q >= 0`` with ``q + S >= D`` where S and D are means.

    ``S = sum_stock / n_stock`` and ``D = sum_demand / n_demand``. The quantity
    is ``max(0, ceil(D - S))`` computed on integers, not on double means, so
    ``7/3 - 4/3`` orders 1, not 2: with ``num = sum_D * n_S - sum_S * n_D`` and
    ``den = n_D * n_S`` it is ``ceil(num / den)`` when ``num > 0``, else 0.
    Null when either mean is undefined.
    """
    dec = "decimal(38,0)"
    num = (_col(sum_demand).cast(dec) * _col(n_stock).cast(dec)
           - _col(sum_stock).cast(dec) * _col(n_demand).cast(dec))
    den = _col(n_demand).cast(dec) * _col(n_stock).cast(dec)
    # ceil(num / den) for num > 0 as an exact integer division: the dividend
    # is made a multiple of den first, so the decimal quotient is exact.
    up = num + den - 1
    quotient = ((up - F.pmod(up, den)) / den).cast("bigint")
    defined = (_col(n_stock) > 0) & (_col(n_demand) > 0)
    return (F.when(~defined, F.lit(None).cast("bigint"))
            .when(num > 0, quotient)
            .otherwise(F.lit(0).cast("bigint")))
