"""Date parsing and rendering.

Feeds carry dates as text. Parsing is strict: a value must match the layout
exactly (a regular-expression guard) and name a real calendar day
(``try_to_date`` or ``try_cast``), otherwise it becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with a 1- or 2-digit month and day and a 4-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# yyyy-MM-dd.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A chunk or result file name ends with its day: yyyy-MM-dd.ext
FILE_DAY_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.[A-Za-z]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_date(c) -> Column:
    """Sales receipt dates such as ``8/6/2022`` or ``08/06/2022``.

    Text of any other shape (spaces, ISO, ``n/a``) or an impossible day such as
    ``2/30/2023`` gives null.
    """
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))


def parse_iso_date(c) -> Column:
    """ISO ``yyyy-MM-dd`` days; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN), c.try_cast("date"))


def file_day(c) -> Column:
    """The day that ends a file name like ``inventory_chunk_12_2022-01-13.csv``."""
    return parse_iso_date(F.regexp_extract(_col(c), FILE_DAY_PATTERN, 1))


def week_start(c) -> Column:
    """The Monday on or before a date."""
    c = _col(c)
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dow + 5) % 7.
    return F.date_sub(c, ((F.dayofweek(c) + 5) % 7).cast("int"))


def format_iso(c) -> Column:
    """Render a date as ``yyyy-MM-dd`` text for export."""
    return F.date_format(_col(c), "yyyy-MM-dd")
