"""ISO-8601 calendar parts of timestamps (session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions._cols import ColumnOrName, col


def iso_year(ts: ColumnOrName) -> Column:
    """ISO week-numbering year: 2021-01-03 belongs to 2020, 2024-12-30 to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), col(ts)).cast("int")


def iso_week(ts: ColumnOrName) -> Column:
    """ISO week 1-53 (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(col(ts)).cast("int")


def week_label(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Readable week label such as 2024-S05."""
    return F.concat(col(year).cast("string"), F.lit("-S"), F.lpad(col(week).cast("string"), 2, "0"))
