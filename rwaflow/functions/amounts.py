"""Amount text: missing tokens, parsing, defaults and lenient sums, all as native column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rwaflow.schemas import MONEY

# Cell texts that the source systems use for "no value" in amount columns.
MISSING_TOKENS = ("", " ", "NA", "N/A")

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_missing_token(c: Column) -> Column:
    """True when the text is exactly one of the missing tokens; false for NULL and anything else."""
    return F.coalesce(c.isin(*MISSING_TOKENS), F.lit(False))


def parse_number(c: Column, dtype=MONEY) -> Column:
    """The decimal value of a text after trimming spaces, or NULL when it is not a decimal number."""
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(dtype))


def amount_columns(raw: Column, name: str) -> dict[str, Column]:
    """The landing rule for one amount: `name` holds the value, `name_is_na` marks unusable text.

    NULL text gives NULL with is_na false; an empty text, a token or any text that is not a decimal
    number gives NULL with is_na true.
    """
    value = parse_number(raw)
    return {name: value, f"{name}_is_na": raw.isNotNull() & value.isNull()}


def zero_if_null(c: Column) -> Column:
    """NULL becomes 0 (netting amounts and other sums that must not turn NULL)."""
    return F.coalesce(c, F.lit(0).cast(MONEY))


def lenient_sum(*cols: Column) -> Column:
    """Sum of the non-NULL parts; 0 when every part is NULL."""
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0).cast(MONEY)) for c in cols]).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
