"""Month-by-month account histories held as arrays of amount text.

The tests behind the transactor flags count cells per account with higher-order array functions, so the
whole history is evaluated inside one generated expression per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rwaflow.functions.amounts import parse_number


def month_array(names: list[str]) -> Column:
    return F.array(*[F.col(n) for n in names])


def count_numeric_cells(cells: Column) -> Column:
    """Cells whose text contains at least one digit (NULL counts 0)."""
    return F.size(F.filter(cells, lambda x: F.coalesce(x.rlike("[0-9]"), F.lit(False))))


def count_negative_cells(cells: Column) -> Column:
    """Cells that are NULL, not a decimal number after trimming, or below 0. Zero does not count."""
    return F.size(F.filter(cells, lambda x: F.coalesce(parse_number(x) < 0, F.lit(True))))


def _declines(a: Column, b: Column) -> Column:
    # a / b < 1 with b != 0, written without division so it is exact for decimals.
    return F.coalesce(((b > 0) & (a < b)) | ((b < 0) & (a > b)), F.lit(False))


def count_declines(cells: Column) -> Column:
    """Month pairs (previous b, current a) where both are numbers, b != 0 and a / b < 1."""
    nums = F.transform(cells, lambda x: parse_number(x))
    n = F.size(nums)
    pairs = F.zip_with(F.slice(nums, 2, n - 1), F.slice(nums, 1, n - 1), lambda a, b: _declines(a, b))
    return F.size(F.filter(pairs, lambda p: p))


def paid_covers_due(due: Column, paid: Column) -> Column:
    """True when every month has a digit in both cells and both parse with paid - due >= 0."""
    def month_ok(d: Column, p: Column) -> Column:
        has_digits = F.coalesce(d.rlike("[0-9]") & p.rlike("[0-9]"), F.lit(False))
        covered = F.coalesce(parse_number(p) - parse_number(d) >= 0, F.lit(False))
        return has_digits & covered

    return F.forall(F.zip_with(due, paid, month_ok), lambda ok: ok)
