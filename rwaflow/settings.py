"""Choices in the classification rules that a bank may want to make differently."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleSettings:
    """The defaults reproduce the established calculation.

    Mind the currency mismatch: the workbook's multiplier (0.15) lowers the weight of loans in another currency than the
    borrower's income, whereas the Basel standard raises it by a multiplier of 1.5, up to a weight of 1.5.
    """

    retail_with_original: bool = True  # the retail amount also counts the outstanding in the original currency
    retail_excluded: tuple[str, ...] = ("Income CRE", "General CRE", "General RRE", "ADC")  # manual classes without one
    provision_bands: int | None = 2  # how many of the workbook's bands are tried; None: all
    lc_term_cutoff: float = 12.0  # years of original maturity from which a letter of credit is long
    lc_products: tuple[str, ...] = ("LC",)  # product types whose conversion factor depends on the term
    mismatch_multiplier: float | None = None  # None: the workbook's
    mismatch_cap: float | None = None  # None: the workbook's


DEFAULTS = RuleSettings()
