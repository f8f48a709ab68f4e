"""Names derived from recording paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacewise.functions._cols import ColumnOrName, col


def file_stem(source_file: ColumnOrName = "source_file") -> Column:
    """File name after the last '/' without its last extension (x.fit.gz -> x.fit)."""
    base = F.regexp_extract(col(source_file), r"([^/]*)$", 1)
    return F.regexp_replace(base, r"^(.+)\.[^.]*$", "$1")


def base_name(source_file: ColumnOrName = "source_file") -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col(source_file), r"([^/]*)$", 1)


def athlete_of(source_file: ColumnOrName = "source_file") -> Column:
    """Athlete id from the folder name of ``ATHLETE/NAME`` (NULL if not a number)."""
    return F.split(col(source_file), "/").getItem(0).try_cast("long")
