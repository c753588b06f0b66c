"""Spoilage-risk rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldchain import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def waste_risk(temp="weather_temp", humidity="weather_humidity",
               high=(config.HIGH_RISK_TEMP, config.HIGH_RISK_HUMIDITY),
               medium=(config.MEDIUM_RISK_TEMP, config.MEDIUM_RISK_HUMIDITY)) -> Column:
    """``High`` if temp > high[0] and humidity > high[1]; else ``Medium`` if
    temp > medium[0] and humidity > medium[1]; else ``Low``.

    Bounds are strict. A null (or NaN) reading makes the comparisons null, which
    falls through to ``Low``.
    """
    t = _col(temp)
    h = _col(humidity)
    t = F.when(~F.isnan(t), t)
    h = F.when(~F.isnan(h), h)
    return (F.when((t > high[0]) & (h > high[1]), F.lit("High"))
            .when((t > medium[0]) & (h > medium[1]), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def stock_risk(stock="stock_quantity", high_below=config.STOCK_ONLY_HIGH_BELOW) -> Column:
    """Risk when no weather is available: ``High`` if stock < ``high_below``
    (stock 0 included), else ``Low``; null stock is ``Low``."""
    return F.when(_col(stock) < high_below, F.lit("High")).otherwise(F.lit("Low"))
