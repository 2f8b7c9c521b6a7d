"""Small Column and DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_at(value: str) -> Column:
    """A UTC timestamp literal; comparisons against it push down to Parquet."""
    return F.lit(value).cast("timestamp")


def date_at(value: str) -> Column:
    """A date literal."""
    return F.lit(value).cast("date")


def in_year(col: str | Column, year: int) -> Column:
    """Half-open range for one calendar year, written so the scan can skip files."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_at(f"{year}-01-01")) & (c < ts_at(f"{year + 1}-01-01"))


def on_dates(col: str | Column, lo: str | None, hi: str | None) -> Column:
    """Inclusive range of UTC dates on a timestamp column, as a pushable range.

    A missing bound is open.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= ts_at(lo))
    if hi is not None:
        cond = cond & (c < F.date_add(date_at(hi), 1).cast("timestamp"))
    return cond
