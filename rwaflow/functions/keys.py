"""Concatenated lookup keys as the parameter maps store them (codes joined with no separator)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_key(*parts: Column) -> Column:
    """Parts joined directly; NULL when any part is NULL."""
    return F.concat(*parts)


def loose_key(*parts: Column) -> Column:
    """Non-NULL parts joined directly; empty text when every part is NULL."""
    return F.concat_ws("", *parts)


def left_trimmed_key(*parts: Column) -> Column:
    """The loose key without leading white space."""
    return F.regexp_replace(loose_key(*parts), r"^\s+", "")


def trimmed_key(*parts: Column) -> Column:
    """The loose key with surrounding spaces removed."""
    return F.trim(loose_key(*parts))
