"""Column expressions built from Spark's built-in functions (no UDFs)."""

from coldchain.functions.dates import (
    file_day, format_iso, parse_iso_date, parse_mdy_date, week_start,
)
from coldchain.functions.numeric import (
    exact_reorder_quantity, nan_to_null, to_double, to_long,
)
from coldchain.functions.risk import stock_risk, waste_risk
from coldchain.functions.bins import equal_width_bin
from coldchain.functions.text import blank_nulls

__all__ = [
    "file_day", "format_iso", "parse_iso_date", "parse_mdy_date", "week_start",
    "exact_reorder_quantity", "nan_to_null", "to_double", "to_long",
    "stock_risk", "waste_risk", "equal_width_bin", "blank_nulls",
]
