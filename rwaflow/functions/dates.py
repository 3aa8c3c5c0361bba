"""Maturities in years (days / 365)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.0


def years_between(end: Column, start: Column) -> Column:
    """(end - start) in days / 365; NULL when either date is NULL; negative when end precedes start."""
    return F.datediff(end, start) / F.lit(DAYS_PER_YEAR)


def years_between_or_zero(end: Column, start: Column) -> Column:
    """As years_between, but 0 when both dates are NULL."""
    return F.when(end.isNull() & start.isNull(), F.lit(0.0)).otherwise(years_between(end, start))
