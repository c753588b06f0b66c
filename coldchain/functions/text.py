"""Text rendering for exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blank_nulls(df: DataFrame, cols=None) -> DataFrame:
    """Render columns as text with missing values written as empty strings.

    For export only: it turns numbers into text, which hides them from null
    checks, so stored tables keep their typed columns.
    """
    cols = list(cols or df.columns)
    return df.select(*[
        (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in cols else F.col(c))
        for c in df.columns
    ])
